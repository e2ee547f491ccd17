-- Points from each team's five previous scored matches before every match.
WITH m AS (
  SELECT * FROM raw_matches
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC NULLS LAST) = 1
), tm AS (
  SELECT match_id, match_date, home_team.home_team_id AS team_id, home_score AS gf, away_score AS ga
  FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT match_id, match_date, away_team.away_team_id, away_score, home_score
  FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL
), pts AS (
  SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS p FROM tm
)
SELECT match_id, CAST(team_id AS INTEGER) AS team_id,
       CAST(coalesce(sum(p) OVER w, 0) AS INTEGER) AS form_pts,
       CAST(count(p) OVER w AS INTEGER) AS prior_matches
FROM pts
WINDOW w AS (PARTITION BY team_id ORDER BY match_date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
