-- Located events per match, player and hexagonal cell (15 x 15 lattice).
WITH ev AS (
  SELECT * FROM (
    SELECT TRY_CAST(regexp_extract(source_file, '(?:^|/)([0-9]+)\.json$', 1) AS BIGINT) AS match_id,
           id AS event_id, period, minute, type.name AS event_type, team.id AS team_id,
           player.id AS player_id, player.name AS player_name, location,
           shot.statsbomb_xg AS xg, shot.outcome.name AS outcome, pass.end_location AS pass_end
    FROM raw_events WHERE corrupt_record IS NULL) e
  WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, event_id) = 1
), loc AS (
  SELECT match_id, player_id, location[1] / (120.0 / 15) AS u, location[2] / (80.0 / 15) AS v
  FROM ev WHERE player_id IS NOT NULL AND len(location) >= 2
), cand AS (
  SELECT *, floor(u + 0.5) AS u1, floor(v + 0.5) AS v1, floor(u) + 0.5 AS u2, floor(v) + 0.5 AS v2 FROM loc
), cell AS (
  SELECT match_id, player_id,
         CASE WHEN (u - u1) * (u - u1) + 3 * (v - v1) * (v - v1) <= (u - u2) * (u - u2) + 3 * (v - v2) * (v - v2)
              THEN u1 ELSE u2 END AS cell_u,
         CASE WHEN (u - u1) * (u - u1) + 3 * (v - v1) * (v - v1) <= (u - u2) * (u - u2) + 3 * (v - v2) * (v - v2)
              THEN v1 ELSE v2 END AS cell_v
  FROM cand
)
SELECT match_id, CAST(player_id AS INTEGER) AS player_id, CAST(cell_u AS DOUBLE) AS cell_u,
       CAST(cell_v AS DOUBLE) AS cell_v, CAST(count(*) AS BIGINT) AS touches
FROM cell GROUP BY ALL
