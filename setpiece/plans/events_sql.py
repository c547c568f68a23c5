"""Reference SQL of the possession, shot, passing, frame and feed-quality
outputs, for DuckDB over the delivered tables registered as views under
their own names."""

from setpiece.plans.corners_sql import CORNER_CTES

_EV = "WITH ev AS (SELECT DISTINCT * FROM match_events)\n"

POSSESSION_SUMMARY_SQL = _EV + """
, o AS (SELECT *, row_number() OVER (PARTITION BY match_id, possession ORDER BY event_index) AS a,
               row_number() OVER (PARTITION BY match_id, possession ORDER BY event_index DESC) AS z FROM ev),
agg AS (
    SELECT match_id, possession,
           max(CASE WHEN a = 1 THEN possession_team_name END) AS possession_team_name,
           max(CASE WHEN a = 1 THEN play_pattern_name END) AS play_pattern_name,
           max(CASE WHEN a = 1 THEN period END) AS period,
           max(CASE WHEN a = 1 THEN "timestamp" END) AS t0, max(CASE WHEN z = 1 THEN "timestamp" END) AS t1,
           max(CASE WHEN z = 1 THEN period END) AS p1,
           count(*) AS events, min(event_index) AS first_index, max(event_index) AS last_index,
           count(*) FILTER (WHERE type_name = 'Shot') AS shots,
           count(*) FILTER (WHERE shot_outcome_name = 'Goal') AS goals,
           coalesce(sum(shot_xg), 0) AS xg
    FROM o GROUP BY match_id, possession
)
SELECT match_id, possession, possession_team_name, play_pattern_name, period, events, first_index, last_index,
       shots, goals, xg,
       CASE WHEN period = p1 THEN
           ((CAST(substr(t1, 1, 2) AS BIGINT) * 3600000 + CAST(substr(t1, 4, 2) AS BIGINT) * 60000
             + CAST(substr(t1, 7, 2) AS BIGINT) * 1000 + CAST(substr(t1, 10, 3) AS BIGINT))
          - (CAST(substr(t0, 1, 2) AS BIGINT) * 3600000 + CAST(substr(t0, 4, 2) AS BIGINT) * 60000
             + CAST(substr(t0, 7, 2) AS BIGINT) * 1000 + CAST(substr(t0, 10, 3) AS BIGINT))) / 1000.0
       END AS duration_s
FROM agg
"""

POSSESSION_TYPE_SEQUENCE_SQL = _EV + """
SELECT match_id, possession, list(type_name ORDER BY event_index, id) AS types, CAST(count(*) AS INTEGER) AS length
FROM ev GROUP BY match_id, possession
"""

EVENT_TRANSITIONS_SQL = _EV + """
, p AS (SELECT type_name AS from_type, lead(type_name) OVER w AS to_type, lead(id) OVER w AS nxt FROM ev
        WINDOW w AS (PARTITION BY match_id, possession ORDER BY event_index, id)),
c AS (SELECT from_type, to_type, count(*) AS transitions FROM p WHERE nxt IS NOT NULL GROUP BY ALL)
SELECT from_type, to_type, transitions, transitions / sum(transitions) OVER (PARTITION BY from_type) AS share FROM c
"""

POSSESSION_SHARE_SQL = _EV + """
, owner AS (SELECT match_id, possession, arg_min(possession_team_id, event_index) AS team_id
            FROM ev GROUP BY match_id, possession),
c AS (SELECT match_id, team_id, count(*) AS possessions FROM owner GROUP BY ALL)
SELECT match_id, team_id, possessions, possessions / sum(possessions) OVER (PARTITION BY match_id) AS share FROM c
"""

MATCH_MOMENTUM_SQL = _EV + """
, c AS (SELECT match_id, CAST(floor(minute / 5) AS INTEGER) AS "window", team_id, count(*) AS events
        FROM ev GROUP BY ALL)
SELECT match_id, "window", team_id, events, events / sum(events) OVER (PARTITION BY match_id, "window") AS share FROM c
"""

CORNER_POSSESSION_XG_SQL = CORNER_CTES + """
SELECT match_id, CAST(match_id AS VARCHAR) || '_' || CAST(possession AS VARCHAR) AS possession_id,
       count(*) FILTER (WHERE pass_type_name = 'Corner') AS corners,
       count(*) FILTER (WHERE type_name = 'Shot') AS shots,
       count(*) FILTER (WHERE type_name = 'Shot' AND shot_outcome_name = 'Goal') AS goals,
       coalesce(sum(shot_xg) FILTER (WHERE type_name = 'Shot'), 0) AS xg
FROM ev GROUP BY match_id, possession
HAVING count(*) FILTER (WHERE pass_type_name = 'Corner') > 0
"""

CORNER_TO_SHOT_TIME_SQL = CORNER_CTES + """
, pairs AS (
    SELECT c.id AS corner_id, s.id AS shot_id, c."timestamp" AS t0, s."timestamp" AS t1, c.pos AS p0, s.pos AS p1,
           row_number() OVER (PARTITION BY c.id ORDER BY s.pos) AS rn
    FROM seq c JOIN seq s ON s.match_id = c.match_id AND s.possession = c.possession AND s.pos > c.pos
                          AND s.period = c.period AND s.type_name = 'Shot'
    WHERE c.pass_type_name = 'Corner'
)
SELECT corner_id, shot_id,
       ((CAST(substr(t1, 1, 2) AS BIGINT) * 3600000 + CAST(substr(t1, 4, 2) AS BIGINT) * 60000
         + CAST(substr(t1, 7, 2) AS BIGINT) * 1000 + CAST(substr(t1, 10, 3) AS BIGINT))
      - (CAST(substr(t0, 1, 2) AS BIGINT) * 3600000 + CAST(substr(t0, 4, 2) AS BIGINT) * 60000
         + CAST(substr(t0, 7, 2) AS BIGINT) * 1000 + CAST(substr(t0, 10, 3) AS BIGINT))) / 1000.0 AS seconds,
       CAST(p1 - p0 - 1 AS INTEGER) AS events_between
FROM pairs WHERE rn = 1 AND t0 IS NOT NULL AND t1 IS NOT NULL
"""

CORNER_OPENING_PATTERNS_SQL = CORNER_CTES + """
, ps AS (
    SELECT match_id, possession,
           bool_or(pos = 1 AND pass_type_name = 'Corner') AS opens,
           max(CASE WHEN pos = 2 THEN type_name END) AS t2, max(CASE WHEN pos = 3 THEN type_name END) AS t3,
           bool_or(type_name = 'Shot') AS any_shot
    FROM seq GROUP BY match_id, possession
)
SELECT t2, t3, count(*) AS possessions, count(*) FILTER (WHERE any_shot) AS with_shot,
       count(*) FILTER (WHERE any_shot) / count(*) AS shot_share
FROM ps WHERE opens GROUP BY t2, t3
"""

_SHOTS = "WITH sh AS (SELECT DISTINCT * FROM match_events WHERE type_name = 'Shot')\n"

SHOT_ZONE_MAP_SQL = _SHOTS + """
SELECT team_name, CAST(least(greatest(floor(location_x / 10), 0), 11) AS INTEGER) AS cell_x,
       CAST(least(greatest(floor(location_y / 10), 0), 7) AS INTEGER) AS cell_y,
       count(*) AS shots, count(*) FILTER (WHERE shot_outcome_name = 'Goal') AS goals,
       coalesce(sum(shot_xg), 0) AS xg
FROM sh WHERE location_x IS NOT NULL AND location_y IS NOT NULL GROUP BY ALL
"""

PLAYER_SHOOTING_SQL = _SHOTS + """
SELECT player_id, min(player_name) AS player_name, count(*) AS shots,
       count(*) FILTER (WHERE shot_outcome_name = 'Goal') AS goals, coalesce(sum(shot_xg), 0) AS xg,
       count(*) FILTER (WHERE shot_outcome_name = 'Goal') - coalesce(sum(shot_xg), 0) AS goals_minus_xg
FROM sh WHERE player_id IS NOT NULL GROUP BY player_id
"""

TEAM_MATCH_XG_SQL = _EV + """
SELECT match_id, team_id,
       count(*) FILTER (WHERE type_name = 'Shot') AS shots,
       count(*) FILTER (WHERE type_name = 'Shot' AND shot_outcome_name = 'Goal') AS goals,
       coalesce(sum(shot_xg) FILTER (WHERE type_name = 'Shot'), 0) AS xg,
       count(*) FILTER (WHERE type_name = 'Shot' AND play_pattern_name = 'From Corner') AS corner_shots,
       coalesce(sum(shot_xg) FILTER (WHERE type_name = 'Shot' AND play_pattern_name = 'From Corner'), 0) AS corner_xg
FROM ev GROUP BY match_id, team_id
"""

SHOTS_BY_PLAY_PATTERN_SQL = _SHOTS + """
, c AS (SELECT team_id, play_pattern_name, count(*) AS shots,
               count(*) FILTER (WHERE shot_outcome_name = 'Goal') AS goals, coalesce(sum(shot_xg), 0) AS xg
        FROM sh GROUP BY ALL)
SELECT team_id, play_pattern_name, shots, goals, xg, shots / sum(shots) OVER (PARTITION BY team_id) AS share FROM c
"""

SET_PIECE_XG_SHARE_SQL = _SHOTS + """
, c AS (
    SELECT match_id, team_id, count(*) AS shots, coalesce(sum(shot_xg), 0) AS xg,
           count(*) FILTER (WHERE play_pattern_name IN ('From Corner', 'From Free Kick', 'From Throw In'))
               AS set_piece_shots,
           coalesce(sum(shot_xg) FILTER (WHERE play_pattern_name IN ('From Corner', 'From Free Kick', 'From Throw In')),
                    0) AS set_piece_xg
    FROM sh GROUP BY match_id, team_id)
SELECT match_id, team_id, shots, xg, set_piece_shots, set_piece_xg,
       CASE WHEN xg > 0 THEN set_piece_xg / xg END AS set_piece_share
FROM c
"""

SHOT_PLACEMENT_GRID_SQL = _SHOTS + """
, g AS (
    SELECT CASE WHEN shot_end_location_y < 38.67 THEN 'left' WHEN shot_end_location_y < 41.33 THEN 'centre'
                ELSE 'right' END AS "column",
           CASE WHEN shot_end_location_z < 1.33 THEN 'low' ELSE 'high' END AS height, shot_outcome_name
    FROM sh
    WHERE shot_outcome_name IN ('Goal', 'Saved', 'Saved to Post', 'Post')
      AND shot_end_location_y IS NOT NULL AND shot_end_location_z IS NOT NULL
)
SELECT "column", height, count(*) AS shots, count(*) FILTER (WHERE shot_outcome_name = 'Goal') AS goals,
       count(*) FILTER (WHERE shot_outcome_name = 'Goal') / count(*) AS goal_rate
FROM g GROUP BY ALL
"""

GOAL_TIMELINE_SQL = """
WITH g AS (SELECT DISTINCT * FROM match_events WHERE type_name = 'Shot' AND shot_outcome_name = 'Goal'),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) AS rn
                       FROM football_matches) WHERE rn = 1),
s AS (SELECT g.*, CASE WHEN g.team_id = c.home_team_id THEN 'home' WHEN g.team_id = c.away_team_id THEN 'away'
                  END AS side
      FROM g LEFT JOIN cur c USING (match_id))
SELECT a.id AS goal_id, a.match_id, a.event_index, a.minute, a.team_id, a.side,
       (SELECT count(*) FROM s b WHERE b.match_id = a.match_id AND b.event_index <= a.event_index
                                  AND b.side = 'home') AS home_goals,
       (SELECT count(*) FROM s b WHERE b.match_id = a.match_id AND b.event_index <= a.event_index
                                  AND b.side = 'away') AS away_goals
FROM s a
"""

PLAYER_PASSING_SQL = """
WITH p AS (SELECT DISTINCT * FROM match_events WHERE type_name = 'Pass' AND player_id IS NOT NULL)
SELECT player_id, count(*) AS passes, count(*) FILTER (WHERE pass_outcome_name IS NULL) AS completed,
       count(*) FILTER (WHERE pass_outcome_name IS NULL) / count(*) AS completion,
       avg(pass_length) AS mean_length, count(*) FILTER (WHERE pass_type_name = 'Corner') AS corners
FROM p GROUP BY player_id
"""

PRESSURE_PASS_COMPLETION_SQL = """
WITH p AS (SELECT DISTINCT * FROM match_events WHERE type_name = 'Pass'),
c AS (
    SELECT team_id,
           count(*) FILTER (WHERE under_pressure) AS pressed_passes,
           count(*) FILTER (WHERE under_pressure AND pass_outcome_name IS NULL) AS pressed_completed,
           count(*) FILTER (WHERE NOT coalesce(under_pressure, false)) AS free_passes,
           count(*) FILTER (WHERE NOT coalesce(under_pressure, false) AND pass_outcome_name IS NULL) AS free_completed
    FROM p GROUP BY team_id
)
SELECT team_id, pressed_passes, pressed_completed,
       CASE WHEN pressed_passes > 0 THEN pressed_completed / pressed_passes END AS pressed_rate,
       free_passes, free_completed, CASE WHEN free_passes > 0 THEN free_completed / free_passes END AS free_rate
FROM c
"""

PASS_NETWORK_SQL = _EV + """
, n AS (SELECT *, lead(type_name) OVER w AS nt, lead(team_id) OVER w AS nteam, lead(player_id) OVER w AS np
        FROM ev WINDOW w AS (PARTITION BY match_id ORDER BY event_index, id))
SELECT match_id, team_id, player_id AS passer_id, np AS receiver_id, count(*) AS passes
FROM n
WHERE type_name = 'Pass' AND pass_outcome_name IS NULL AND player_id IS NOT NULL AND nt = 'Ball Receipt*'
  AND nteam = team_id AND np IS NOT NULL
GROUP BY ALL
"""

FREQUENT_PASS_ROUTES_SQL = """
WITH p AS (SELECT DISTINCT * FROM match_events WHERE type_name = 'Pass' AND location_x IS NOT NULL
           AND location_y IS NOT NULL AND pass_end_location_x IS NOT NULL AND pass_end_location_y IS NOT NULL),
r AS (SELECT CAST(least(greatest(floor(location_x / 10), 0), 11) AS INTEGER) AS from_x,
             CAST(least(greatest(floor(location_y / 10), 0), 7) AS INTEGER) AS from_y,
             CAST(least(greatest(floor(pass_end_location_x / 10), 0), 11) AS INTEGER) AS to_x,
             CAST(least(greatest(floor(pass_end_location_y / 10), 0), 7) AS INTEGER) AS to_y, count(*) AS passes
      FROM p GROUP BY ALL)
SELECT from_x, from_y, to_x, to_y, passes FROM r WHERE passes >= 0.005 * (SELECT count(*) FROM p)
"""

_CORNER_FRAMES = CORNER_CTES + """
, cf AS (SELECT DISTINCT f.* FROM freeze_frames f JOIN corner_base c ON f.event_uuid = c.corner_id)
"""

CORNER_KEEPER_POSITION_SQL = _CORNER_FRAMES + """
SELECT event_uuid AS corner_id, count(*) AS players,
       count(*) FILTER (WHERE keeper AND NOT teammate) AS keepers,
       avg(location_x) FILTER (WHERE keeper AND NOT teammate) AS keeper_x,
       avg(location_y) FILTER (WHERE keeper AND NOT teammate) AS keeper_y
FROM cf GROUP BY event_uuid
"""

FRAME_TEAM_CENTROIDS_SQL = """
SELECT event_uuid, teammate, count(*) AS players, avg(location_x) AS mean_x, avg(location_y) AS mean_y
FROM (SELECT DISTINCT * FROM freeze_frames WHERE teammate IS NOT NULL) GROUP BY event_uuid, teammate
"""

CORNER_MARKING_DISTANCE_SQL = _CORNER_FRAMES + """
, subj AS (SELECT * FROM cf WHERE teammate IS NOT NULL AND location_x > 102 AND location_y >= 18
           AND location_y <= 62 AND keeper = false)
SELECT s.event_uuid AS corner_id, s.teammate, s.location_x AS x, s.location_y AS y,
       (SELECT min(sqrt((s.location_x - o.location_x) * (s.location_x - o.location_x)
                        + (s.location_y - o.location_y) * (s.location_y - o.location_y)))
        FROM cf o WHERE o.event_uuid = s.event_uuid AND o.teammate IS NOT NULL AND o.teammate <> s.teammate)
           AS nearest_m
FROM subj s
"""

FRAME_COVERAGE_SQL = CORNER_CTES + """
, fr AS (SELECT event_uuid, count(*) AS n FROM (SELECT DISTINCT * FROM freeze_frames) GROUP BY event_uuid),
j AS (SELECT c.match_id, fr.n FROM corner_base c LEFT JOIN fr ON fr.event_uuid = c.corner_id)
SELECT match_id, count(*) AS corners, count(n) AS framed, coalesce(sum(n), 0) AS frame_rows,
       count(n) / count(*) AS framed_share
FROM j GROUP BY match_id
"""

EVENT_DELIVERY_REPORT_SQL = _EV + """
, d AS (SELECT match_id, count(*) AS delivered FROM match_events GROUP BY match_id),
g AS (
    SELECT a.match_id,
           (epoch_us(a.received_at) - epoch_us((SELECT min(b.received_at) FROM ev b
                                                WHERE b.match_id = a.match_id AND b.event_index > a.event_index)))
               / 1e6 AS gap
    FROM ev a
),
l AS (SELECT match_id, count(*) AS events, count(*) FILTER (WHERE gap > 600) AS late,
             max(gap) FILTER (WHERE gap > 600) AS max_late_s FROM g GROUP BY match_id)
SELECT match_id, delivered, events, delivered - events AS repeats, late, max_late_s FROM d JOIN l USING (match_id)
"""

CLOCK_ORDER_ANOMALIES_SQL = _EV + """
, p AS (
    SELECT a.id, a.match_id, a.period, a.event_index, a."timestamp",
           (SELECT arg_max(b."timestamp", b.event_index) FROM ev b
            WHERE b.match_id = a.match_id AND b.period = a.period AND b.event_index < a.event_index
              AND b."timestamp" IS NOT NULL) AS previous_timestamp
    FROM ev a
)
SELECT * FROM p WHERE "timestamp" IS NOT NULL AND "timestamp" < previous_timestamp
"""

MATCH_EVENT_COVERAGE_SQL = """
WITH s AS (SELECT match_id, bool_or(match_status = 'available') AS has_final FROM football_matches GROUP BY ALL),
e AS (SELECT match_id, count(DISTINCT id) AS events FROM match_events GROUP BY ALL)
SELECT coalesce(s.match_id, e.match_id) AS match_id, s.match_id IS NOT NULL AS has_sheet,
       coalesce(e.events, 0) AS events, coalesce(s.has_final, false) AS has_final
FROM s FULL OUTER JOIN e ON s.match_id = e.match_id
"""
