-- Shots, goals, xG and located touches per match and player.
WITH ev AS (
  SELECT * FROM (
    SELECT TRY_CAST(regexp_extract(source_file, '(?:^|/)([0-9]+)\.json$', 1) AS BIGINT) AS match_id,
           id AS event_id, period, minute, type.name AS event_type, team.id AS team_id,
           player.id AS player_id, player.name AS player_name, location,
           shot.statsbomb_xg AS xg, shot.outcome.name AS outcome, pass.end_location AS pass_end
    FROM raw_events WHERE corrupt_record IS NULL) e
  WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, event_id) = 1
)
SELECT match_id, CAST(player_id AS INTEGER) AS player_id,
       CAST(count(*) FILTER (WHERE event_type = 'Shot') AS BIGINT) AS shots,
       CAST(count(*) FILTER (WHERE event_type = 'Shot' AND outcome = 'Goal') AS BIGINT) AS goals,
       CAST(coalesce(sum(coalesce(xg, 0)) FILTER (WHERE event_type = 'Shot'), 0) AS DOUBLE) AS xg,
       CAST(count(*) FILTER (WHERE len(location) >= 2) AS BIGINT) AS touches
FROM ev WHERE player_id IS NOT NULL GROUP BY match_id, player_id
