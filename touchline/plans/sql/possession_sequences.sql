-- Each spell of possession per match: team in possession, events, its passes,
-- clock span, its shots and xG, and whether its last event was a shot.
WITH ev AS (
  SELECT * FROM (
    SELECT TRY_CAST(regexp_extract(source_file, '(?:^|/)([0-9]+)\.json$', 1) AS BIGINT) AS match_id,
           id, possession, possession_team.id AS pt, team.id AS team_id, minute, second, period, "index" AS idx,
           type.name AS event_type, shot.statsbomb_xg AS xg
    FROM raw_events WHERE corrupt_record IS NULL) e
  WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, id) = 1
)
SELECT match_id, CAST(possession AS INTEGER) AS possession, CAST(max(pt) AS INTEGER) AS team_id,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE team_id = pt AND event_type = 'Pass') AS BIGINT) AS passes,
       CAST(min(minute * 60 + second) AS BIGINT) AS start_second,
       CAST(max(minute * 60 + second) AS BIGINT) AS end_second,
       CAST(count(*) FILTER (WHERE team_id = pt AND event_type = 'Shot') AS BIGINT) AS shots,
       CAST(coalesce(sum(coalesce(xg, 0)) FILTER (WHERE team_id = pt AND event_type = 'Shot'), 0) AS DOUBLE) AS xg,
       coalesce(arg_max(coalesce(event_type = 'Shot', false), coalesce(period, 0) * 1000000 + coalesce(idx, 0))
                FILTER (WHERE team_id = pt), false) AS ended_with_shot
FROM ev WHERE possession IS NOT NULL GROUP BY match_id, possession
