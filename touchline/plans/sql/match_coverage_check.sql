-- Match ids missing from at least one of the match, event and lineup sources.
WITH ids AS (
  SELECT match_id, 1 AS m, 0 AS e, 0 AS l FROM raw_matches
  UNION ALL
  SELECT TRY_CAST(regexp_extract(source_file, '(?:^|/)([0-9]+)\.json$', 1) AS BIGINT), 0, 1, 0 FROM raw_events
  UNION ALL
  SELECT TRY_CAST(regexp_extract(source_file, '(?:^|/)([0-9]+)\.json$', 1) AS BIGINT), 0, 0, 1 FROM raw_lineups
), per AS (
  SELECT match_id, max(m) = 1 AS in_matches, max(e) = 1 AS in_events, max(l) = 1 AS in_lineups
  FROM ids WHERE match_id IS NOT NULL GROUP BY match_id
)
SELECT * FROM per WHERE NOT (in_matches AND in_events AND in_lineups)
