-- Distinct matches per competition and country, top 20.
WITH m AS (
  SELECT * FROM raw_matches
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC NULLS LAST) = 1
), c AS (
  SELECT competition.competition_name AS competition_name, competition.country_name AS country_name,
         count(DISTINCT match_id) AS n FROM m GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, competition_name NULLS LAST, country_name NULLS LAST)
            AS INTEGER) AS rank, competition_name, country_name, CAST(n AS BIGINT) AS matches
FROM c ORDER BY n DESC, competition_name NULLS LAST, country_name NULLS LAST LIMIT 20
