"""Corners without a taker or side still belong to the regular takers when their pair ranks there."""

from setpiece.plans import corners
from setpiece.sources.tables import EVENT_SCHEMA
from tests.events_builder import possession_rows

PLACE = [f.name for f in EVENT_SCHEMA.fields].index


def test_null_taker_and_side_match_the_regular_takers(spark, tmp_path):
    rows = []
    for n in range(3):
        for row in map(list, possession_rows(f"c{n}", n + 1, ["Corner", "Clearance"], tied=False)):
            if row[PLACE("pass_type_name")] == "Corner":
                row[PLACE("player_name")] = row[PLACE("location_y")] = None
            rows.append(tuple(row))
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(f"{tmp_path}/match_events.parquet")
    flags = corners.corner_delivery(spark, str(tmp_path), focal="Focal FC").select("regular_taker").collect()
    assert [r.regular_taker for r in flags] == ["YES"] * 3
