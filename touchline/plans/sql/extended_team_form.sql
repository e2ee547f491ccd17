-- Last-5 and last-10 rates, goal averages, home and away win rates over the
-- last 10 of each, and the current streak, per team over all scored matches.
WITH m AS (
  SELECT * FROM raw_matches
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC NULLS LAST) = 1
), tm AS (
  SELECT match_id, match_date, home_team.home_team_id AS team_id, true AS is_home,
         home_score AS gf, away_score AS ga FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT match_id, match_date, away_team.away_team_id, false, away_score, home_score
  FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL
), r AS (
  SELECT *, CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS res,
         row_number() OVER (PARTITION BY team_id ORDER BY match_date DESC, match_id DESC) AS rn,
         row_number() OVER (PARTITION BY team_id, is_home ORDER BY match_date DESC, match_id DESC) AS vn
  FROM tm
), s AS (
  SELECT *, first_value(res) OVER (PARTITION BY team_id ORDER BY rn) AS newest FROM r
)
SELECT CAST(team_id AS INTEGER) AS team_id,
       avg(CASE WHEN res = 'W' THEN 1.0 ELSE 0.0 END) FILTER (WHERE rn <= 5) AS last5_win_rate,
       avg(CASE WHEN res = 'W' THEN 1.0 ELSE 0.0 END) FILTER (WHERE rn <= 10) AS last10_win_rate,
       avg(gf) FILTER (WHERE rn <= 10) AS last10_goals_for_avg,
       avg(ga) FILTER (WHERE rn <= 10) AS last10_goals_against_avg,
       CAST(sum(gf - ga) FILTER (WHERE rn <= 10) AS INTEGER) AS last10_goal_diff,
       avg(CASE WHEN res = 'W' THEN 1.0 ELSE 0.0 END) FILTER (WHERE is_home AND vn <= 10) AS home_win_rate,
       avg(CASE WHEN res = 'W' THEN 1.0 ELSE 0.0 END) FILTER (WHERE NOT is_home AND vn <= 10) AS away_win_rate,
       max(newest) AS streak_type,
       CAST(coalesce(min(rn) FILTER (WHERE res <> newest) - 1, count(*)) AS INTEGER) AS streak_length
FROM s GROUP BY team_id
