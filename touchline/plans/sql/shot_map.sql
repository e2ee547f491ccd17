-- Located shots with xG, goal flag and plot coordinates, the away side mirrored.
WITH ev AS (
  SELECT * FROM (
    SELECT TRY_CAST(regexp_extract(source_file, '(?:^|/)([0-9]+)\.json$', 1) AS BIGINT) AS match_id,
           id AS event_id, period, minute, type.name AS event_type, team.id AS team_id,
           player.id AS player_id, player.name AS player_name, location,
           shot.statsbomb_xg AS xg, shot.outcome.name AS outcome, pass.end_location AS pass_end
    FROM raw_events WHERE corrupt_record IS NULL) e
  WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, event_id) = 1
), m AS (
  SELECT match_id, away_team.away_team_id AS away_id FROM raw_matches
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC NULLS LAST) = 1
)
SELECT ev.match_id, event_id, CAST(team_id AS INTEGER) AS team_id, CAST(player_id AS INTEGER) AS player_id,
       CAST(period AS INTEGER) AS period, CAST(minute AS INTEGER) AS minute,
       location[1] AS x, location[2] AS y, xg, coalesce(outcome = 'Goal', false) AS is_goal,
       CASE WHEN coalesce(team_id = m.away_id, false) THEN 120 - location[1] ELSE location[1] END AS plot_x,
       CASE WHEN coalesce(team_id = m.away_id, false) THEN 80 - location[2] ELSE location[2] END AS plot_y,
       1400 * xg AS weight
FROM ev LEFT JOIN m USING (match_id)
WHERE event_type = 'Shot' AND len(location) >= 2 AND xg IS NOT NULL
