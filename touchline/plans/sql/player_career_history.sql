-- Career totals of every player after each of their match days.
WITH ev AS (
  SELECT DISTINCT ON (match_id, id)
         TRY_CAST(regexp_extract(source_file, '(^|/)([0-9]+)\.json$', 2) AS BIGINT) AS match_id, id,
         player.id AS player_id, type.name = 'Shot' AS is_shot, shot.outcome.name AS outcome,
         coalesce(shot.statsbomb_xg, 0) AS xg
  FROM raw_events WHERE corrupt_record IS NULL
), dates AS (
  SELECT match_id, match_date FROM raw_matches
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) = 1
), days AS (
  SELECT player_id, match_date AS valid_from, count(DISTINCT match_id) AS m,
         count_if(is_shot) AS s, count_if(is_shot AND outcome = 'Goal') AS g,
         coalesce(sum(xg) FILTER (is_shot), 0) AS x
  FROM ev JOIN dates USING (match_id) WHERE player_id IS NOT NULL GROUP BY ALL
)
SELECT player_id, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current,
       sum(m) OVER w AS total_matches, sum(s) OVER w AS total_shots, sum(g) OVER w AS total_goals,
       sum(x) OVER w AS total_xg
FROM days WINDOW w AS (PARTITION BY player_id ORDER BY valid_from)
