-- The ten team names with most distinct matches in the lineup rows.
WITH p AS (
  SELECT TRY_CAST(regexp_extract(source_file, '(?:^|/)([0-9]+)\.json$', 1) AS BIGINT) AS match_id,
         team_name FROM raw_lineups WHERE len(lineup) > 0
), c AS (SELECT team_name, count(DISTINCT match_id) AS n FROM p GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, team_name NULLS LAST) AS INTEGER) AS rank,
       team_name, CAST(n AS BIGINT) AS matches
FROM c ORDER BY n DESC, team_name NULLS LAST LIMIT 10
