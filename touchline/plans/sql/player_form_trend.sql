-- Shots, goals and xG of each player over each match and the four before it.
WITH ev AS (
  SELECT * FROM (
    SELECT TRY_CAST(regexp_extract(source_file, '(?:^|/)([0-9]+)\.json$', 1) AS BIGINT) AS match_id,
           id, type.name AS event_type, player.id AS player_id, shot.statsbomb_xg AS xg, shot.outcome.name AS outcome
    FROM raw_events WHERE corrupt_record IS NULL) e
  WHERE match_id IS NOT NULL AND player_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, id) = 1
), m AS (
  SELECT match_id, match_date FROM raw_matches
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC NULLS LAST) = 1
), per AS (
  SELECT ev.match_id, player_id, m.match_date,
         count(*) FILTER (WHERE event_type = 'Shot') AS shots,
         count(*) FILTER (WHERE event_type = 'Shot' AND outcome = 'Goal') AS goals,
         coalesce(sum(coalesce(xg, 0)) FILTER (WHERE event_type = 'Shot'), 0) AS xg
  FROM ev JOIN m USING (match_id) GROUP BY ev.match_id, player_id, m.match_date
)
SELECT CAST(player_id AS INTEGER) AS player_id, match_id, match_date,
       CAST(count(*) OVER w AS INTEGER) AS matches, CAST(sum(shots) OVER w AS BIGINT) AS shots,
       CAST(sum(goals) OVER w AS BIGINT) AS goals, CAST(sum(xg) OVER w AS DOUBLE) AS xg
FROM per
WINDOW w AS (PARTITION BY player_id ORDER BY match_date, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
