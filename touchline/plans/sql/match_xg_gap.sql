-- Per match: home and away xG, their gap and the team that created more.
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
  SELECT match_id, home_team.home_team_id AS home_id, away_team.away_team_id AS away_id FROM raw_matches
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC NULLS LAST) = 1
), t AS (
  SELECT match_id, team_id, sum(xg) AS xg FROM ev
  WHERE event_type = 'Shot' AND len(location) >= 2 AND xg IS NOT NULL GROUP BY match_id, team_id
), g AS (
  SELECT t.match_id, m.home_id, m.away_id,
         coalesce(sum(xg) FILTER (WHERE team_id = m.home_id), 0) AS home_xg,
         coalesce(sum(xg) FILTER (WHERE team_id = m.away_id), 0) AS away_xg
  FROM t JOIN m USING (match_id) GROUP BY t.match_id, m.home_id, m.away_id
)
SELECT match_id, CAST(home_xg AS DOUBLE) AS home_xg, CAST(away_xg AS DOUBLE) AS away_xg,
       CAST(abs(home_xg - away_xg) AS DOUBLE) AS xg_gap,
       CAST(CASE WHEN home_xg > away_xg THEN home_id ELSE away_id END AS BIGINT) AS higher_xg_team_id
FROM g
