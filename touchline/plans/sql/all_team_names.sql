-- Distinct team names across both sides of the head-to-head table.
WITH m AS (
  SELECT * FROM raw_matches
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC NULLS LAST) = 1
), p AS (
  SELECT match_id, match_date, home_team.home_team_id AS a, home_team.home_team_name AS a_name,
         away_team.away_team_id AS b, away_team.away_team_name AS b_name
  FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT match_id, match_date, away_team.away_team_id, away_team.away_team_name,
         home_team.home_team_id, home_team.home_team_name
  FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL
), newest AS (
  SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY a, b ORDER BY match_date DESC, match_id DESC) = 1
)
SELECT DISTINCT a_name AS team_name FROM newest
UNION
SELECT DISTINCT b_name FROM newest
