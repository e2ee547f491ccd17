-- Goals per meeting and each side's longest run of consecutive wins, per
-- ordered team pair (gaps and islands over meetings in date order).
WITH m AS (
  SELECT * FROM raw_matches
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC NULLS LAST) = 1
), p AS (
  SELECT match_id, match_date, home_team.home_team_id AS a, away_team.away_team_id AS b,
         home_score AS ag, away_score AS bg FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT match_id, match_date, away_team.away_team_id, home_team.home_team_id, away_score, home_score
  FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL
), r AS (
  SELECT *, CASE WHEN ag > bg THEN 'A' WHEN ag = bg THEN 'D' ELSE 'B' END AS res,
         row_number() OVER (PARTITION BY a, b ORDER BY match_date, match_id) AS i FROM p
), g AS (
  SELECT *, i - row_number() OVER (PARTITION BY a, b, res ORDER BY match_date, match_id) AS grp FROM r
), runs AS (
  SELECT a, b, res, grp, count(*) AS len FROM g GROUP BY a, b, res, grp
), totals AS (
  SELECT a, b, sum(ag + bg) / count(*) AS gpm FROM p GROUP BY a, b
)
SELECT CAST(t.a AS INTEGER) AS team_a_id, CAST(t.b AS INTEGER) AS team_b_id, CAST(gpm AS DOUBLE) AS goals_per_meeting,
       CAST(coalesce(max(len) FILTER (WHERE res = 'A'), 0) AS INTEGER) AS team_a_longest_win_streak,
       CAST(coalesce(max(len) FILTER (WHERE res = 'B'), 0) AS INTEGER) AS team_b_longest_win_streak
FROM totals t LEFT JOIN runs USING (a, b) GROUP BY t.a, t.b, gpm
