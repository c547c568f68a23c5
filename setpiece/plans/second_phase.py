"""Second-phase threat: shots soon after a corner was first cleared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpiece.functions.text import clock_millis, valid_clock
from setpiece.operators.dedupe import distinct_events
from setpiece.sources.tables import read_events

SECOND_PHASE_MS = 15_000


def second_phase_shots(events: DataFrame, within_ms: int = SECOND_PHASE_MS) -> DataFrame:
    """Per team with a corner: its corners, those cleared, and its shots, goals and xg soon after a clearance.

    Neither step joins events by time. Within a possession each clearance
    looks back to the last corner, so another corner in between bars the
    earlier one; within a half each shot looks back to the last clearance of
    one of its team's corners. Events without a valid time have no place in
    either order.
    """
    corner = (F.col("play_pattern_name") == "From Corner") & (F.col("pass_type_name") == "Corner")
    rows = distinct_events(events.where(corner | F.col("type_name").isin("Clearance", "Shot")).select(
        "id", "match_id", "period", "possession", "timestamp", "event_index", "team_id", "type_name", "shot_outcome_name",
        "shot_xg", F.coalesce(corner, F.lit(False)).alias("is_corner")))
    timed = rows.where(valid_clock(F.col("timestamp"))).withColumn("ms", clock_millis(F.col("timestamp")))

    before = Window.partitionBy("match_id", "possession", "period").orderBy("ms", "event_index").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("is_corner"), F.struct("id", "team_id")), ignorenulls=True).over(before)
    cleared = (
        timed.where("is_corner or type_name = 'Clearance'").withColumn("corner", last)
        .where((F.col("type_name") == "Clearance") & (F.col("corner.team_id") != F.col("team_id")))
        .groupBy("match_id", "period", "corner").agg(F.min(F.struct("ms", "event_index")).alias("first"))
        .select("match_id", "period", F.col("corner.team_id").alias("team_id"), "first.ms", "first.event_index")
    )
    shots = timed.where("type_name = 'Shot'").select(
        "match_id", "period", "team_id", "ms", "event_index", (F.col("shot_outcome_name") == "Goal").alias("goal"), "shot_xg", F.lit(True).alias("shot"))
    marks = cleared.withColumns({"goal": F.lit(False), "shot_xg": F.lit(None).cast("double"), "shot": F.lit(False)})
    earlier = Window.partitionBy("match_id", "period", "team_id").orderBy("ms", "event_index").rowsBetween(Window.unboundedPreceding, -1)
    since = F.col("ms") - F.last(F.when(~F.col("shot"), F.col("ms")), ignorenulls=True).over(earlier)
    seen = shots.unionByName(marks).withColumn("since", since).where("not shot or since <= " + str(within_ms))

    taken = rows.where("is_corner").groupBy("team_id").agg(F.count(F.lit(1)).alias("corners"))
    after = seen.groupBy("team_id").agg(
        F.count_if(~F.col("shot")).alias("cleared"), F.count_if("shot").alias("shots"),
        F.count_if(F.col("shot") & F.col("goal")).alias("goals"), F.sum("shot_xg").alias("xg"))
    return taken.join(after, "team_id", "left").na.fill(0).select("team_id", "corners", "cleared", "shots", "goals", "xg")


def corner_second_phase_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots of each team within 15 seconds after its corner was first cleared."""
    return second_phase_shots(read_events(spark, tables_dir))
