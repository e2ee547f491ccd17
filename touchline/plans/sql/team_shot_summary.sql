-- Shots, goals, xG and xG per shot per match and team, over the shot map.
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
SELECT match_id, CAST(team_id AS INTEGER) AS team_id, CAST(count(*) AS BIGINT) AS shots,
       CAST(count(*) FILTER (WHERE outcome = 'Goal') AS BIGINT) AS goals, sum(xg) AS xg,
       sum(xg) / count(*) AS xg_per_shot
FROM ev WHERE event_type = 'Shot' AND len(location) >= 2 AND xg IS NOT NULL
GROUP BY match_id, team_id
