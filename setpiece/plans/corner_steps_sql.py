"""Reference SQL of the intermediate corner steps, for DuckDB over the
delivered tables registered as views. {focal} is the focal team, quoted."""

from setpiece.plans.corners_sql import CORNER_CTES
from setpiece.plans.matches_sql import CURRENT_CTE

TAKER_COUNTS_SQL = CORNER_CTES + "SELECT side, taker, corner_count FROM taker_counts"

SEQUENCE_POSITIONS_SQL = CORNER_CTES + """
SELECT CAST(match_id AS VARCHAR) || '_' || CAST(possession AS VARCHAR) AS possession_id, id, "timestamp",
       event_index, CAST(pos AS INTEGER) AS pos, type_name
FROM seq
"""

SEQUENCE_FIRST_EVENT_SQL = CORNER_CTES + """
SELECT CAST(match_id AS VARCHAR) || '_' || CAST(possession AS VARCHAR) AS possession_id, id, type_name,
       pass_type_name, pass_outcome_name
FROM seq WHERE pos = 1
"""

SEQUENCE_MIN_LENGTH_SQL = CORNER_CTES + """
SELECT CAST(match_id AS VARCHAR) || '_' || CAST(possession AS VARCHAR) AS possession_id, id, type_name,
       count(*) OVER (PARTITION BY match_id, possession) AS events
FROM ev QUALIFY count(*) OVER (PARTITION BY match_id, possession) >= 2
"""

SEQUENCE_NTH_VALUE_SQL = CORNER_CTES + """
SELECT CAST(match_id AS VARCHAR) || '_' || CAST(possession AS VARCHAR) AS possession_id,
       t2 AS second_type, t3 AS third_type
FROM picks
"""

REGION_COUNTS_SQL = CORNER_CTES + """
SELECT corner_id, 'FOCAL' AS player_side, focal_in_box AS players FROM box_balance
WHERE box_balance IS NOT NULL AND focal_in_box > 0
UNION ALL
SELECT corner_id, 'OPP', opponents_in_box FROM box_balance WHERE box_balance IS NOT NULL AND opponents_in_box > 0
"""

CONTACT_END_LOCATION_SQL = CORNER_CTES + """
SELECT possession_id, contact_id, coalesce(contact_carry_end_x, contact_pass_end_x) AS end_x,
       coalesce(contact_carry_end_y, contact_pass_end_y) AS end_y
FROM first_contact WHERE contact_id IS NOT NULL
"""

RATING_CSV_ROUND_TRIP_SQL = CURRENT_CTE + "SELECT team_name, games, points, points_per_match, goal_difference FROM ratings"
