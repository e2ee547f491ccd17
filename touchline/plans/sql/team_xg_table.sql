-- Per competition, season and team: scored matches and, per match, xG for and
-- against, their difference and goals for and against.
WITH m AS (
  SELECT * FROM raw_matches
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC NULLS LAST) = 1
), scored AS (
  SELECT match_id, competition.competition_name AS competition_name,
         TRY_CAST(regexp_extract(source_file, '(?:^|/)([0-9]+)\.json$', 1) AS INTEGER) AS season_id,
         home_team.home_team_id AS home_id, away_team.away_team_id AS away_id, home_score, away_score
  FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL
), ev AS (
  SELECT * FROM (
    SELECT TRY_CAST(regexp_extract(source_file, '(?:^|/)([0-9]+)\.json$', 1) AS BIGINT) AS match_id,
           id, type.name AS event_type, team.id AS team_id, shot.statsbomb_xg AS xg
    FROM raw_events WHERE corrupt_record IS NULL) e
  WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, id) = 1
), per_team AS (
  SELECT match_id, team_id, sum(coalesce(xg, 0)) AS xg FROM ev WHERE event_type = 'Shot' GROUP BY ALL
), sides AS (
  SELECT match_id, competition_name, season_id, home_id AS team_id, away_id AS opp, home_score AS gf, away_score AS ga FROM scored
  UNION ALL
  SELECT match_id, competition_name, season_id, away_id, home_id, away_score, home_score FROM scored
), j AS (
  SELECT s.*, coalesce(f.xg, 0) AS xf, coalesce(a.xg, 0) AS xa FROM sides s
  LEFT JOIN per_team f ON f.match_id = s.match_id AND f.team_id = s.team_id
  LEFT JOIN per_team a ON a.match_id = s.match_id AND a.team_id = s.opp
)
SELECT competition_name, season_id, CAST(team_id AS INTEGER) AS team_id, CAST(count(*) AS BIGINT) AS matches,
       sum(xf) / count(*) AS xg_for_per_match, sum(xa) / count(*) AS xg_against_per_match,
       (sum(xf) - sum(xa)) / count(*) AS xg_diff_per_match,
       sum(gf) / count(*) AS goals_for_per_match, sum(ga) / count(*) AS goals_against_per_match
FROM j GROUP BY competition_name, season_id, team_id
