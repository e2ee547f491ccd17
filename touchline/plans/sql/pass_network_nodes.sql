-- Key passers (10+ passes in regular time) per match and team.
WITH ev AS (
  SELECT * FROM (
    SELECT TRY_CAST(regexp_extract(source_file, '(?:^|/)([0-9]+)\.json$', 1) AS BIGINT) AS match_id,
           id AS event_id, period, minute, type.name AS event_type, team.id AS team_id,
           player.id AS player_id, player.name AS player_name, location,
           shot.statsbomb_xg AS xg, shot.outcome.name AS outcome, pass.end_location AS pass_end
    FROM raw_events WHERE corrupt_record IS NULL) e
  WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, event_id) = 1
), names AS (
  SELECT match_id, player_id, max(player_name) AS player_name FROM ev
  WHERE player_id IS NOT NULL GROUP BY match_id, player_id
), p AS (
  SELECT match_id, team_id, player_id, count(*) AS n, avg(location[1]) AS ax, avg(location[2]) AS ay
  FROM ev WHERE event_type = 'Pass' AND period <= 2 AND location[1] IS NOT NULL
    AND pass_end[1] IS NOT NULL AND player_id IS NOT NULL
  GROUP BY match_id, team_id, player_id HAVING count(*) >= 10
)
SELECT p.match_id, CAST(team_id AS INTEGER) AS team_id, CAST(p.player_id AS INTEGER) AS player_id,
       names.player_name, CAST(n AS BIGINT) AS pass_count, ax AS avg_x, ay AS avg_y
FROM p LEFT JOIN names USING (match_id, player_id)
