-- Shots faced by each player while in goal, and what came of them.
WITH ev AS (
  SELECT TRY_CAST(regexp_extract(source_file, '(^|/)([0-9]+)\.json$', 2) AS BIGINT) AS match_id, *
  FROM raw_events WHERE corrupt_record IS NULL
), shots AS (
  SELECT DISTINCT ON (match_id, id) match_id, id, team.id AS team_id, period, minute * 60 + second AS clock,
         shot.outcome.name AS outcome, coalesce(shot.statsbomb_xg, 0) AS xg
  FROM ev WHERE match_id IS NOT NULL AND type.name = 'Shot' AND period BETWEEN 1 AND 4
), listed AS (
  SELECT TRY_CAST(regexp_extract(source_file, '(^|/)([0-9]+)\.json$', 2) AS BIGINT) AS match_id, team_id,
         unnest(lineup) AS p
  FROM raw_lineups
), spells AS (
  SELECT match_id, team_id, player_id, s.from_period AS fp, s.to_period AS tp,
         CAST(split_part(s."from", ':', 1) AS INT) * 60 + CAST(split_part(s."from", ':', 2) AS INT) AS fc,
         CAST(split_part(s."to", ':', 1) AS INT) * 60 + CAST(split_part(s."to", ':', 2) AS INT) AS tc
  FROM (SELECT match_id, team_id, p.player_id AS player_id, unnest(p.positions) AS s FROM listed)
  WHERE s.position = 'Goalkeeper' AND player_id IS NOT NULL AND match_id IN (SELECT match_id FROM ev)
), faced AS (
  SELECT DISTINCT k.match_id, k.player_id, s.id, s.outcome, s.xg
  FROM spells k JOIN shots s ON s.match_id = k.match_id AND s.team_id <> k.team_id
  WHERE (fp IS NULL OR fc IS NULL OR s.period > fp OR (s.period = fp AND s.clock >= fc))
    AND (tp IS NULL OR tc IS NULL OR s.period < tp OR (s.period = tp AND s.clock < tc))
), per_match AS (
  SELECT k.match_id, k.player_id, count(f.id) AS shots, count_if(f.outcome LIKE 'Saved%') AS saves,
         count_if(f.outcome = 'Goal') AS goals, coalesce(sum(f.xg), 0) AS xg
  FROM (SELECT DISTINCT match_id, player_id FROM spells) k LEFT JOIN faced f USING (match_id, player_id)
  GROUP BY ALL
)
SELECT player_id, count(*) AS matches, sum(shots) AS shots_faced, sum(saves) AS saves, sum(goals) AS goals_conceded,
       count_if(goals = 0) AS clean_sheets, sum(xg) AS xg_faced, sum(xg) - sum(goals) AS xg_prevented
FROM per_match GROUP BY player_id
