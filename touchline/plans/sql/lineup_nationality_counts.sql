-- The ten most frequent player nationalities in the lineup rows.
WITH p AS (SELECT unnest(lineup) AS p FROM raw_lineups),
c AS (SELECT p.country.name AS country_name, count(*) AS n FROM p GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, country_name NULLS LAST) AS INTEGER) AS rank,
       country_name, CAST(n AS BIGINT) AS count
FROM c ORDER BY n DESC, country_name NULLS LAST LIMIT 10
