"""Reference SQL of restated corner facts and opponent dossiers, for DuckDB."""

from setpiece.plans.corners import FACT_COLUMNS
from setpiece.plans.corners_sql import CORNER_CTES

_DIFFERING = ", ".join(f"CASE WHEN c.{name} IS DISTINCT FROM p.{name} THEN '{name}' END" for name in sorted(FACT_COLUMNS))

CORNER_FACTS_RESTATEMENT_SQL = f"""
WITH on_time AS (
    SELECT e.* FROM match_events e
    JOIN (SELECT match_id, min(received_at) AS first_at FROM match_events GROUP BY match_id) f ON f.match_id = e.match_id
    WHERE e.received_at <= f.first_at + INTERVAL 3 HOUR
),
published AS ({CORNER_CTES.replace("FROM match_events", "FROM on_time")} SELECT * FROM facts),
newest AS ({CORNER_CTES} SELECT * FROM facts),
compared AS (
    SELECT c.corner_id, c.match_id, CASE WHEN p.corner_id IS NULL THEN 'New' ELSE 'Changed' END AS change,
           CASE WHEN p.corner_id IS NULL THEN [] ELSE list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) END AS changed_columns
    FROM newest c LEFT JOIN published p ON p.corner_id = c.corner_id
)
SELECT * FROM compared WHERE change = 'New' OR len(changed_columns) > 0
"""

OPPONENT_CORNER_DOSSIERS_SQL = CORNER_CTES + """
, teams AS (SELECT DISTINCT match_id, team_name AS team FROM match_events WHERE team_name <> {focal}),
roles AS (
    SELECT t.team, CASE WHEN f.taker_team = t.team THEN 'Taking' ELSE 'Conceding' END AS role, f.*
    FROM facts f JOIN teams t ON t.match_id = f.match_id
),
zones AS (
    SELECT *, row_number() OVER (PARTITION BY team, role, side ORDER BY n DESC, zone_x, zone_y) AS place
    FROM (SELECT team, role, side, zone_x, zone_y, count(*) AS n FROM roles
          WHERE zone_x IS NOT NULL AND zone_y IS NOT NULL GROUP BY ALL)
),
ranked AS (
    SELECT team, side, taker, rank() OVER (PARTITION BY team, side ORDER BY count(*) DESC) AS place
    FROM roles WHERE role = 'Taking' GROUP BY team, side, taker
)
SELECT r.team, r.role, r.side, count(*) AS corners, count(*) FILTER (WHERE length_class = 'Short') AS short,
       count(*) FILTER (WHERE possession_outcome = 'Shot') AS shots, count(*) FILTER (WHERE last_shot_class = 'Goal') AS goals,
       CAST(any_value(z.zone_x) AS INTEGER) AS zone_x, CAST(any_value(z.zone_y) AS INTEGER) AS zone_y,
       CASE WHEN r.role = 'Taking' THEN coalesce((
           SELECT list(k.taker ORDER BY k.taker) FROM ranked k
           WHERE k.team = r.team AND k.side IS NOT DISTINCT FROM r.side AND k.place <= 2 AND k.taker IS NOT NULL), [])
       ELSE [] END AS takers
FROM roles r
LEFT JOIN zones z ON z.team = r.team AND z.role = r.role AND z.side IS NOT DISTINCT FROM r.side AND z.place = 1
GROUP BY r.team, r.role, r.side
"""
