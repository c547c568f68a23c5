"""Reference SQL of the reports over corner facts and of the batch jobs, for
DuckDB over the delivered tables registered as views under their names.
{focal} is the focal team as a quoted literal."""

from setpiece.plans.corners_sql import CORNER_CTES
from setpiece.plans.matches_sql import CURRENT_CTE
from setpiece.sources.tables import EVENT_SCHEMA

_BOTH = CORNER_CTES + CURRENT_CTE.replace("WITH cur AS", ", cur AS", 1)

TAKER_CONVERSION_SQL = CORNER_CTES + """
SELECT taker_team, taker, count(*) AS corners, count(*) FILTER (WHERE contact_outcome = 'Won') AS won,
       count(*) FILTER (WHERE possession_outcome = 'Shot') AS shots,
       count(*) FILTER (WHERE last_shot_class = 'Goal') AS goals,
       CASE WHEN bool_or(regular_taker = 'YES') THEN 'YES' ELSE 'NO' END AS regular
FROM facts GROUP BY taker_team, taker
"""

TAKER_DELIVERY_SPREAD_SQL = CORNER_CTES + """
SELECT taker_team, taker, side, count(*) AS corners, avg(end_x) AS target_x, avg(end_y) AS target_y,
       sqrt(var_pop(end_x) + var_pop(end_y)) AS spread_m
FROM corners WHERE end_x IS NOT NULL AND end_y IS NOT NULL
GROUP BY taker_team, taker, side
"""

CORNER_TECHNIQUE_OUTCOMES_SQL = CORNER_CTES + """
SELECT phase, side, technique, count(*) AS corners,
       count(*) FILTER (WHERE contact_outcome = 'Won') / count(*) AS won_rate,
       count(*) FILTER (WHERE possession_outcome = 'Shot') / count(*) AS shot_rate,
       count(*) FILTER (WHERE last_shot_class = 'Goal') / count(*) AS goal_rate
FROM facts GROUP BY phase, side, technique
"""

DELIVERY_ZONE_HEATMAP_SQL = CORNER_CTES + """
SELECT phase, zone_x, zone_y, count(*) AS corners,
       count(*) FILTER (WHERE contact_team IS NOT NULL AND contact_team = taker_team) AS attacking_contacts,
       count(*) FILTER (WHERE contact_team IS NOT NULL AND contact_team <> taker_team) AS defending_contacts,
       count(*) FILTER (WHERE possession_outcome = 'Shot') AS shots
FROM facts GROUP BY phase, zone_x, zone_y
"""

BOX_BALANCE_OUTCOMES_SQL = CORNER_CTES + """
SELECT phase, box_balance, count(*) AS corners, count(*) FILTER (WHERE possession_outcome = 'Shot') AS shots,
       count(*) FILTER (WHERE last_shot_class = 'Goal') AS goals,
       avg(focal_in_box) AS mean_focal_in_box, avg(opponents_in_box) AS mean_opponents_in_box
FROM facts GROUP BY phase, box_balance
"""

MINUTE_BUCKET_OUTCOMES_SQL = CORNER_CTES + """
SELECT phase, minute_bucket, count(*) AS corners, count(*) FILTER (WHERE possession_outcome = 'Shot') AS shots,
       count(*) FILTER (WHERE last_shot_class = 'Goal') AS goals
FROM facts GROUP BY phase, minute_bucket
"""

DELIVERY_LENGTH_OUTCOMES_SQL = CORNER_CTES + """
SELECT phase, length_class, count(*) AS corners, count(*) FILTER (WHERE contact_outcome = 'Won') AS won,
       count(*) FILTER (WHERE contact_outcome = 'Lost') AS lost,
       count(*) FILTER (WHERE possession_outcome = 'Shot') AS shots,
       count(*) FILTER (WHERE first_contact_shot = 'YES') AS first_contact_shots
FROM facts GROUP BY phase, length_class
"""

TEAM_CORNER_PROFILE_SQL = CORNER_CTES + """
, teams AS (SELECT DISTINCT match_id, team_name FROM match_events),
taken AS (
    SELECT taker_team AS team, count(*) AS taken, count(*) FILTER (WHERE contact_outcome = 'Won') AS taken_won,
           count(*) FILTER (WHERE possession_outcome = 'Shot') AS taken_shots,
           count(*) FILTER (WHERE last_shot_class = 'Goal') AS taken_goals
    FROM facts WHERE taker_team IS NOT NULL GROUP BY taker_team
),
conceded AS (
    SELECT t.team_name AS team, count(*) AS conceded,
           count(*) FILTER (WHERE f.possession_outcome = 'Shot') AS conceded_shots
    FROM teams t JOIN facts f ON f.match_id = t.match_id AND f.taker_team IS DISTINCT FROM t.team_name
    GROUP BY t.team_name
)
SELECT k.team, k.taken, k.taken_won, k.taken_shots, k.taken_goals, coalesce(c.conceded, 0) AS conceded,
       coalesce(c.conceded_shots, 0) AS conceded_shots
FROM taken k LEFT JOIN conceded c USING (team)
"""

DEFENSIVE_FIRST_CONTACTS_SQL = CORNER_CTES + """
, agg AS (
    SELECT contact_player, count(*) AS contacts, count(*) FILTER (WHERE possession_outcome = 'No shot') AS no_shot
    FROM facts
    WHERE phase = 'Defensive' AND contact_team = {focal} AND contact_player IS NOT NULL
    GROUP BY contact_player
)
SELECT contact_player, contacts, no_shot, no_shot / contacts AS no_shot_share FROM agg
"""

FIRST_CONTACT_PLAYER_RANKING_SQL = CORNER_CTES + """
, agg AS (
    SELECT f.contact_team, f.contact_player, count(*) AS contacts,
           count(*) FILTER (WHERE l.last_shot_id = f.contact_id) AS shots_as_contact
    FROM first_contact f LEFT JOIN last_shot l ON l.match_id = f.match_id AND l.possession = f.possession
    WHERE f.contact_player IS NOT NULL GROUP BY f.contact_team, f.contact_player
)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY contact_team ORDER BY contacts DESC) AS INTEGER) AS rank
               FROM agg) WHERE rank <= 3
"""

MATCH_CORNER_COUNTS_SQL = _BOTH + """
, match_sides AS (
    SELECT match_id, 'home' AS side, home_team_name AS team_name,
           CASE WHEN home_score > away_score THEN 'Win' WHEN home_score < away_score THEN 'Loss'
                WHEN home_score = away_score THEN 'Draw' END AS result FROM cur
    UNION ALL
    SELECT match_id, 'away', away_team_name,
           CASE WHEN away_score > home_score THEN 'Win' WHEN away_score < home_score THEN 'Loss'
                WHEN away_score = home_score THEN 'Draw' END FROM cur
),
cc AS (SELECT match_id, taker_team, count(*) AS n FROM corner_base GROUP BY ALL)
SELECT s.match_id, s.side, s.team_name, coalesce(cc.n, 0) AS corners, s.result
FROM match_sides s LEFT JOIN cc ON cc.match_id = s.match_id AND cc.taker_team = s.team_name
"""

FOCAL_TIER_CORNER_OUTPUT_SQL = _BOTH + """
, fm AS (SELECT match_id, opponent_tier FROM summary WHERE focal_result IS NOT NULL),
pm AS (
    SELECT match_id, count(*) FILTER (WHERE phase = 'Offensive') AS cf,
           count(*) FILTER (WHERE phase = 'Offensive' AND possession_outcome = 'Shot') AS sf,
           count(*) FILTER (WHERE phase = 'Defensive') AS ca,
           count(*) FILTER (WHERE phase = 'Defensive' AND possession_outcome = 'Shot') AS sa
    FROM facts GROUP BY match_id
)
SELECT fm.opponent_tier, count(*) AS matches, coalesce(sum(cf), 0) AS corners_for, coalesce(sum(sf), 0) AS shots_for,
       coalesce(sum(ca), 0) AS corners_against, coalesce(sum(sa), 0) AS shots_against
FROM fm LEFT JOIN pm USING (match_id) GROUP BY fm.opponent_tier
"""

CLEAN_EVENTS_CTE = """
WITH clean AS (
    SELECT DISTINCT * FROM match_events
    WHERE "timestamp" IS NOT NULL AND regexp_full_match("timestamp", '[0-9]{2}:[0-5][0-9]:[0-5][0-9]\\.[0-9]{3}')
)
"""

EVENT_INGEST_SQL = CLEAN_EVENTS_CTE + "SELECT * FROM clean"

EVENT_BACKFILL_BY_MATCH_SQL = CLEAN_EVENTS_CTE + """
SELECT m.match_id, count(c.id) AS events
FROM (SELECT DISTINCT match_id FROM match_events) m LEFT JOIN clean c USING (match_id)
GROUP BY m.match_id
"""

FRAME_INGEST_SQL = "SELECT DISTINCT * FROM freeze_frames"

CORNER_REPORT_JOB_SQL = _BOTH + """
SELECT 'match_summary' AS name, count(*) AS rows FROM summary
UNION ALL SELECT 'corner_facts', count(*) FROM facts
UNION ALL SELECT 'corner_frames', count(*) FROM sided
UNION ALL SELECT 'corner_shots', (
    SELECT count(*) FROM (
        SELECT s.match_id, s.possession FROM (
            SELECT *, row_number() OVER (PARTITION BY match_id, possession ORDER BY pos DESC) AS rn
            FROM seq WHERE location_x > 80 AND type_name = 'Shot') s
        LEFT JOIN facts f ON f.match_id = s.match_id
             AND f.possession_id = CAST(s.match_id AS VARCHAR) || '_' || CAST(s.possession AS VARCHAR)
        WHERE s.rn = 1))
"""

EVENT_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) / count(*) AS null_share FROM match_events"
    for f in EVENT_SCHEMA.fields
)
