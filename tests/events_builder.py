"""Builds match_events rows for hand-made corner possessions.

All rows are made up for the tests. A step is "Type", "Type/outcome" or
"Type/outcome@x"; "Corner" is a Pass with pass type Corner.
"""

from datetime import datetime

from setpiece.sources.tables import EVENT_SCHEMA

NAMES = [f.name for f in EVENT_SCHEMA.fields]


def event_row(**values):
    row = {n: None for n in NAMES}
    row.update(values)
    return tuple(row[n] for n in NAMES)


def possession_rows(case: str, possession: int, steps: list[str], tied: bool, match_id: int = 1,
                    team: str = "Focal FC", pattern: str = "From Corner"):
    rows = []
    for i, step in enumerate(steps, start=1):
        x = 110.0
        if "@" in step:
            step, at = step.split("@")
            x = float(at)
        kind, _, outcome = step.partition("/")
        outcome = outcome or None
        is_corner = kind == "Corner"
        type_name = "Pass" if is_corner else kind
        rows.append(event_row(
            id=f"{case}-{i}", event_index=i, match_id=match_id, period=1,
            timestamp="00:10:00.000" if tied else f"00:10:{i:02d}.000", minute=10, second=i,
            type_name=type_name, possession=possession, possession_team_id=1, possession_team_name=team,
            play_pattern_name=pattern, team_id=1, team_name=team, player_id=i, player_name=f"P{i}",
            location_x=120.0 if is_corner else x, location_y=0.1 if is_corner else 40.0,
            pass_type_name="Corner" if is_corner else None,
            pass_outcome_name=outcome if type_name == "Pass" else None,
            pass_length=25.0 if is_corner else None,
            pass_end_location_x=112.0 if is_corner else None, pass_end_location_y=40.0 if is_corner else None,
            shot_xg=0.1 if kind == "Shot" else None,
            shot_outcome_name=outcome if kind == "Shot" else None,
            received_at=datetime(2024, 1, 1, 12, 0, i),
        ))
    return rows
