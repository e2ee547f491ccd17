-- Per final outcome: states and mean score difference, home xG, away xG (2 decimals).
WITH m AS (
  SELECT * FROM raw_matches
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC NULLS LAST) = 1
), scored AS (
  SELECT match_id, home_team.home_team_id AS home_id, away_team.away_team_id AS away_id,
         CASE WHEN home_score > away_score THEN 'home_win' WHEN home_score = away_score THEN 'draw'
              ELSE 'away_win' END AS final_outcome
  FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL
), ev AS (
  SELECT * FROM (
    SELECT TRY_CAST(regexp_extract(source_file, '(?:^|/)([0-9]+)\.json$', 1) AS BIGINT) AS match_id,
           id, minute, type.name AS event_type, team.id AS team_id,
           shot.statsbomb_xg AS xg, shot.outcome.name AS outcome
    FROM raw_events WHERE corrupt_record IS NULL) e
  WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, id) = 1
), shots AS (
  SELECT match_id, minute, team_id, coalesce(xg, 0) AS xg, coalesce(outcome = 'Goal', false) AS goal
  FROM ev WHERE event_type = 'Shot' AND minute IS NOT NULL
), states AS (
  SELECT s.match_id, g.minute, s.final_outcome,
         count(*) FILTER (WHERE sh.goal AND sh.team_id = s.home_id)
           - count(*) FILTER (WHERE sh.goal AND sh.team_id = s.away_id) AS diff,
         coalesce(sum(sh.xg) FILTER (WHERE sh.team_id = s.home_id), 0) AS hx,
         coalesce(sum(sh.xg) FILTER (WHERE sh.team_id = s.away_id), 0) AS ax
  FROM scored s CROSS JOIN range(0, 96) g(minute)
  LEFT JOIN shots sh ON sh.match_id = s.match_id AND sh.minute <= g.minute
  GROUP BY s.match_id, g.minute, s.final_outcome
)
SELECT final_outcome, CAST(count(*) AS BIGINT) AS samples,
       CAST(round(CAST(CAST(avg(diff) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_score_diff,
       CAST(round(CAST(CAST(avg(hx) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_home_xg,
       CAST(round(CAST(CAST(avg(ax) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_away_xg
FROM states GROUP BY final_outcome
