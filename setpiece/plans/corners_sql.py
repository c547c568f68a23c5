"""Reference SQL of the corner outputs, written for DuckDB over the four
delivered tables registered as views under their own names.

The statements restate each output's definition independently of the
DataFrame plan; tests run both and compare rows. {focal} is the focal team
as a quoted literal.
"""

from __future__ import annotations

# Shared definitions: corner-possession events, their sequence places,
# corners, picks per possession, regular takers and box counts.
CORNER_CTES = """
WITH ev AS (
    SELECT DISTINCT * FROM match_events WHERE play_pattern_name = 'From Corner'
),
seq AS (
    SELECT *, row_number() OVER (
        PARTITION BY match_id, possession ORDER BY "timestamp" ASC NULLS LAST, event_index) AS pos
    FROM ev
),
picks AS (
    SELECT match_id, possession,
           max(CASE WHEN pos = 1 THEN pass_outcome_name END) AS first_outcome,
           max(CASE WHEN pos = 2 THEN type_name END) AS t2,
           max(CASE WHEN pos = 3 THEN type_name END) AS t3
    FROM seq GROUP BY match_id, possession
),
targets AS (
    SELECT *,
           CASE WHEN t2 = 'Ball Receipt*' AND t3 = 'Pressure' THEN 4
                WHEN t2 = 'Ball Receipt*' THEN 3
                WHEN t2 = 'Pressure' THEN 4
                WHEN t2 IN ('Goal Keeper', 'Duel', 'Ball Recovery', 'Foul Committed', 'Pass', 'Clearance') THEN 2
           END AS target
    FROM picks
),
first_contact AS (
    SELECT t.match_id, t.possession,
           CAST(t.match_id AS VARCHAR) || '_' || CAST(t.possession AS VARCHAR) AS possession_id,
           CASE WHEN t.first_outcome IN ('Incomplete', 'Out') THEN 'Lost'
                WHEN t.first_outcome IS NULL THEN 'Won' END AS contact_outcome,
           s.id AS contact_id, s.player_name AS contact_player, s.team_name AS contact_team,
           s.possession_team_name AS contact_possession_team, s.type_name AS contact_type,
           s.shot_xg AS contact_xg, s.location_x AS contact_x, s.location_y AS contact_y,
           s.carry_end_location_x AS contact_carry_end_x, s.carry_end_location_y AS contact_carry_end_y,
           s.pass_end_location_x AS contact_pass_end_x, s.pass_end_location_y AS contact_pass_end_y,
           s.shot_body_part_name AS contact_shot_body_part
    FROM targets t
    LEFT JOIN seq s ON s.match_id = t.match_id AND s.possession = t.possession AND s.pos = t.target
),
last_shot AS (
    SELECT match_id, possession,
           CAST(match_id AS VARCHAR) || '_' || CAST(possession AS VARCHAR) AS possession_id,
           id AS last_shot_id, shot_outcome_name AS last_shot_outcome,
           CASE WHEN shot_outcome_name IN ('Saved', 'Post') THEN 'On Target'
                WHEN shot_outcome_name = 'Goal' THEN 'Goal'
                WHEN shot_outcome_name IN ('Off T', 'Wayward', 'Saved Off Target') THEN 'Off Target'
                WHEN shot_outcome_name = 'Blocked' THEN 'Blocked' END AS last_shot_class,
           location_x AS last_shot_x, location_y AS last_shot_y
    FROM (SELECT *, row_number() OVER (PARTITION BY match_id, possession ORDER BY pos DESC) AS rn
          FROM seq WHERE location_x > 80 AND shot_outcome_name IS NOT NULL)
    WHERE rn = 1
),
corner_base AS (
    SELECT id AS corner_id, match_id, possession,
           CAST(match_id AS VARCHAR) || '_' || CAST(possession AS VARCHAR) AS possession_id,
           period, minute,
           CASE WHEN period = 1 AND minute <= 15 THEN '0 - 15'
                WHEN period = 1 AND minute <= 30 THEN '15 - 30'
                WHEN period = 1 AND minute <= 45 THEN '30 - 45'
                WHEN period = 1 AND minute > 45 THEN '+45'
                WHEN period = 2 AND minute <= 60 THEN '45 - 60'
                WHEN period = 2 AND minute <= 75 THEN '60 - 75'
                WHEN period = 2 AND minute <= 90 THEN '75 - 90'
                WHEN period = 2 AND minute > 90 THEN '+90' END AS minute_bucket,
           possession_team_name AS possession_team, team_name AS taker_team, player_name AS taker,
           pass_body_part_name AS foot, pass_technique_name AS technique,
           location_x AS start_x, location_y AS start_y,
           pass_end_location_x AS end_x, pass_end_location_y AS end_y,
           CASE WHEN pass_length > 10 THEN 'Long' WHEN pass_length <= 10 THEN 'Short' END AS length_class,
           CASE WHEN location_y < 40 THEN 'Left' WHEN location_y >= 40 THEN 'Right' END AS side,
           CASE WHEN possession_team_name = {focal} THEN 'Offensive'
                WHEN possession_team_name <> {focal} THEN 'Defensive' END AS phase
    FROM ev WHERE pass_type_name = 'Corner'
),
taker_counts AS (
    SELECT side, taker, count(*) AS corner_count
    FROM corner_base WHERE taker_team = {focal} GROUP BY side, taker
),
regular AS (
    SELECT * FROM (
        SELECT side, taker, corner_count,
               CAST(rank() OVER (PARTITION BY side ORDER BY corner_count DESC) AS INTEGER) AS rank
        FROM taker_counts)
    WHERE rank <= 2
),
corners AS (
    SELECT b.*,
           CASE WHEN EXISTS (SELECT 1 FROM regular r
                             WHERE r.taker IS NOT DISTINCT FROM b.taker AND r.side IS NOT DISTINCT FROM b.side)
                THEN 'YES' ELSE 'NO' END AS regular_taker,
           (SELECT count(*) FROM (SELECT unnest(range(0, 11)) AS i) e WHERE b.end_x >= 80 + e.i * 4.0)
               + CASE WHEN b.end_x IS NULL THEN NULL ELSE 0 END AS zone_x,
           (SELECT count(*) FROM (SELECT unnest(range(0, 16)) AS i) e WHERE b.end_y >= e.i * (80.0 / 15))
               + CASE WHEN b.end_y IS NULL THEN NULL ELSE 0 END AS zone_y
    FROM corner_base b
),
frames AS (
    SELECT DISTINCT f.*, c.possession_team
    FROM freeze_frames f JOIN corner_base c ON f.event_uuid = c.corner_id
),
sided AS (
    SELECT *,
           CASE WHEN (possession_team = {focal}) = teammate THEN 'FOCAL'
                WHEN (possession_team = {focal}) <> teammate THEN 'OPP' END AS player_side
    FROM frames
),
box AS (
    SELECT event_uuid AS corner_id,
           count(*) FILTER (WHERE player_side = 'FOCAL') AS focal_in_box,
           count(*) FILTER (WHERE player_side = 'OPP') AS opponents_in_box
    FROM sided
    WHERE location_x > 102 AND location_y >= 18 AND location_y <= 62 AND keeper = false
    GROUP BY event_uuid
),
box_balance AS (
    SELECT c.corner_id, b.focal_in_box, b.opponents_in_box,
           CASE WHEN b.focal_in_box > b.opponents_in_box THEN 'Superiority'
                WHEN b.focal_in_box = b.opponents_in_box THEN 'Balance'
                WHEN b.focal_in_box < b.opponents_in_box THEN 'Inferiority' END AS box_balance
    FROM corner_base c LEFT JOIN box b ON b.corner_id = c.corner_id
),
flags AS (
    SELECT c.corner_id,
           CASE WHEN l.last_shot_class IS NULL THEN 'No shot' ELSE 'Shot' END AS possession_outcome,
           CASE WHEN l.last_shot_id = f.contact_id THEN 'YES'
                WHEN l.last_shot_id <> f.contact_id THEN 'NO' END AS first_contact_shot,
           CASE WHEN (l.last_shot_id = f.contact_id) AND (l.last_shot_class = 'Goal') THEN 'YES'
                WHEN NOT ((l.last_shot_id = f.contact_id) AND (l.last_shot_class = 'Goal')) THEN 'NO'
           END AS first_contact_goal
    FROM corner_base c
    JOIN first_contact f ON f.match_id = c.match_id AND f.possession = c.possession
    LEFT JOIN last_shot l ON l.match_id = c.match_id AND l.possession = c.possession
),
facts AS (
    SELECT c.corner_id, c.match_id, c.possession_id, c.period, c.minute, c.possession_team, c.taker_team,
           c.taker, c.foot, c.technique, c.start_x, c.start_y, c.end_x, c.end_y, c.length_class, c.side,
           c.regular_taker, f.contact_outcome, f.contact_player, f.contact_team, f.contact_possession_team,
           f.contact_type, f.contact_xg, f.contact_x, f.contact_y, f.contact_carry_end_x, f.contact_carry_end_y,
           f.contact_pass_end_x, f.contact_pass_end_y, f.contact_shot_body_part, c.zone_x, c.zone_y, c.phase,
           l.last_shot_class, l.last_shot_x, l.last_shot_y, g.possession_outcome, g.first_contact_shot,
           g.first_contact_goal, c.minute_bucket, 'Corner' AS set_piece,
           b.focal_in_box, b.opponents_in_box, b.box_balance
    FROM corners c
    JOIN first_contact f ON f.match_id = c.match_id AND f.possession = c.possession
    LEFT JOIN last_shot l ON l.match_id = c.match_id AND l.possession = c.possession
    JOIN flags g ON g.corner_id = c.corner_id
    JOIN box_balance b ON b.corner_id = c.corner_id
)
"""

CORNER_DELIVERY_SQL = CORNER_CTES + """
SELECT corner_id, match_id, possession_id, period, minute, minute_bucket, possession_team, taker_team, taker,
       foot, technique, start_x, start_y, end_x, end_y, length_class, side, regular_taker, phase
FROM corners
"""

REGULAR_TAKERS_SQL = CORNER_CTES + "SELECT side, taker, corner_count, rank FROM regular"

DELIVERY_ZONES_SQL = CORNER_CTES + "SELECT corner_id, end_x, end_y, zone_x, zone_y FROM corners"

CORNER_MINUTE_BUCKETS_SQL = CORNER_CTES + "SELECT corner_id, period, minute, minute_bucket FROM corner_base"

POSSESSION_FIRST_CONTACT_SQL = CORNER_CTES + """
SELECT match_id, possession_id, contact_outcome, contact_id, contact_player, contact_team,
       contact_possession_team, contact_type, contact_xg, contact_x, contact_y, contact_carry_end_x,
       contact_carry_end_y, contact_pass_end_x, contact_pass_end_y, contact_shot_body_part
FROM first_contact
"""

POSSESSION_LAST_SHOT_SQL = CORNER_CTES + """
SELECT match_id, possession_id, last_shot_id, last_shot_outcome, last_shot_class, last_shot_x, last_shot_y
FROM last_shot
"""

CORNER_BOX_BALANCE_SQL = CORNER_CTES + "SELECT corner_id, focal_in_box, opponents_in_box, box_balance FROM box_balance"

CORNER_SHOT_FLAGS_SQL = CORNER_CTES + """
SELECT corner_id, possession_outcome, first_contact_shot, first_contact_goal FROM flags
"""

CORNER_FRAMES_SQL = CORNER_CTES + """
SELECT event_uuid AS corner_id, match_id, player_side,
       CASE WHEN keeper THEN 'Keeper' WHEN actor THEN 'Taker' WHEN NOT actor THEN 'Player' END AS role,
       location_x AS x, location_y AS y,
       CASE WHEN possession_team = {focal} THEN 'FOCAL' ELSE 'OPP' END AS possession_side
FROM sided
"""

CORNER_FACTS_SQL = CORNER_CTES + "SELECT * FROM facts"

CORNER_SHOTS_SQL = CORNER_CTES + """
, attacking AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id, possession ORDER BY pos DESC) AS rn
        FROM seq WHERE location_x > 80 AND type_name = 'Shot')
    WHERE rn = 1
)
SELECT s.id AS shot_id, s.match_id,
       CAST(s.match_id AS VARCHAR) || '_' || CAST(s.possession AS VARCHAR) AS possession_id,
       s.player_id, s.player_name AS player, s.team_name AS team, s.possession_team_name AS possession_team,
       s.type_name AS event_type, s.shot_xg AS xg, s.location_x AS x, s.location_y AS y,
       s.shot_end_location_x AS end_x, s.shot_end_location_y AS end_y, s.shot_end_location_z AS end_z,
       s.shot_body_part_name AS body_part, f.first_contact_shot, f.last_shot_class, f.phase
FROM attacking s
LEFT JOIN facts f ON f.match_id = s.match_id AND f.possession_id =
    CAST(s.match_id AS VARCHAR) || '_' || CAST(s.possession AS VARCHAR)
"""

CORNER_SECOND_BALL_SQL = CORNER_CTES + """
SELECT f.match_id, f.possession_id, f.contact_id, f.contact_team, f.contact_possession_team,
       n.id AS second_ball_id, n.type_name AS second_ball_type, n.team_name AS second_ball_team,
       CASE WHEN n.team_name = f.contact_possession_team THEN 'YES'
            WHEN n.team_name <> f.contact_possession_team THEN 'NO' END AS attack_keeps_ball
FROM first_contact f
JOIN targets t ON t.match_id = f.match_id AND t.possession = f.possession
LEFT JOIN seq n ON n.match_id = f.match_id AND n.possession = f.possession AND n.pos = t.target + 1
WHERE f.contact_id IS NOT NULL
"""
