-- The ten most frequent event types of the bronze events (NULL last on ties).
WITH c AS (
  SELECT type.name AS event_type_name, count(*) AS n FROM raw_events
  WHERE corrupt_record IS NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, event_type_name NULLS LAST) AS INTEGER) AS rank,
       event_type_name, CAST(n AS BIGINT) AS count
FROM c ORDER BY n DESC, event_type_name NULLS LAST LIMIT 10
