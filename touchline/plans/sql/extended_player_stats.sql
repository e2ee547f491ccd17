-- Passes, shots, goals, conversion and last match date per player (opponent
-- NULL) and per player and opponent, over events of listed players.
WITH ev AS (
  SELECT * FROM (
    SELECT TRY_CAST(regexp_extract(source_file, '(?:^|/)([0-9]+)\.json$', 1) AS BIGINT) AS match_id,
           id, type.name AS event_type, player.id AS player_id, shot.outcome.name AS outcome
    FROM raw_events WHERE corrupt_record IS NULL) e
  WHERE match_id IS NOT NULL AND player_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, id) = 1
), teams AS (
  SELECT TRY_CAST(regexp_extract(source_file, '(?:^|/)([0-9]+)\.json$', 1) AS BIGINT) AS match_id,
         team_id, lineup FROM raw_lineups
), listed AS (
  SELECT DISTINCT match_id, team_id, p.player_id AS player_id FROM (
    SELECT match_id, team_id, unnest(lineup) AS p FROM teams WHERE match_id IS NOT NULL) x
  WHERE p.player_id IS NOT NULL
), opp AS (
  SELECT DISTINCT l.match_id, l.player_id, o.team_id AS opponent_team_id
  FROM listed l JOIN (SELECT DISTINCT match_id, team_id FROM teams WHERE match_id IS NOT NULL) o
    ON l.match_id = o.match_id AND l.team_id <> o.team_id
), m AS (
  SELECT match_id, match_date FROM raw_matches
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC NULLS LAST) = 1
), mine AS (
  SELECT ev.*, m.match_date FROM ev LEFT JOIN m USING (match_id)
  WHERE (match_id, player_id) IN (SELECT match_id, player_id FROM listed)
), totals AS (
  SELECT player_id, CAST(NULL AS BIGINT) AS opponent_team_id, count(*) FILTER (WHERE event_type = 'Pass') AS passes,
         count(*) FILTER (WHERE event_type = 'Shot') AS shots,
         count(*) FILTER (WHERE event_type = 'Shot' AND outcome = 'Goal') AS goals, max(match_date) AS last_match_date
  FROM mine GROUP BY player_id
  UNION ALL
  SELECT player_id, opponent_team_id, count(*) FILTER (WHERE event_type = 'Pass'),
         count(*) FILTER (WHERE event_type = 'Shot'),
         count(*) FILTER (WHERE event_type = 'Shot' AND outcome = 'Goal'), max(match_date)
  FROM mine JOIN opp USING (match_id, player_id) GROUP BY player_id, opponent_team_id
)
SELECT CAST(player_id AS INTEGER) AS player_id, CAST(opponent_team_id AS INTEGER) AS opponent_team_id,
       CAST(passes AS BIGINT) AS passes, CAST(shots AS BIGINT) AS shots, CAST(goals AS BIGINT) AS goals,
       CASE WHEN shots > 0 THEN 100.0 * goals / shots END AS conversion_pct, last_match_date
FROM totals
