"""Possessions of every match: summaries, type sequences, transitions, shares.

Each analysis projects the event columns it needs, collapses redelivered
copies with a map-side distinct, then groups or windows by possession or
match. A possession holds tens of events, a match a few thousand, so no
group grows with the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpiece.functions.text import millis_between, sequence_key
from setpiece.operators.dedupe import distinct_events
from setpiece.plans.corners import POSSESSION_KEYS, analysis_for
from setpiece.sources.tables import read_events

SUMMARY_FIELDS = ["match_id", "possession", "possession_team_name", "play_pattern_name", "period", "timestamp",
                  "event_index", "type_name", "shot_outcome_name", "shot_xg"]


def is_goal() -> Column:
    return (F.col("type_name") == "Shot") & (F.col("shot_outcome_name") == "Goal")


def is_shot() -> Column:
    return F.col("type_name") == "Shot"


def clean_events(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Distinct events projected to columns (id is always kept), copies collapsed map-side."""
    keep = ["id"] + [c for c in columns if c != "id"]
    return distinct_events(read_events(spark, tables_dir).select(*keep))


def summarize_possessions(events: DataFrame) -> DataFrame:
    agg = events.groupBy(*POSSESSION_KEYS).agg(
        F.min_by(F.struct("possession_team_name", "play_pattern_name", "period", "timestamp"), "event_index").alias(
            "open"
        ),
        F.max_by(F.struct("period", "timestamp"), "event_index").alias("close"),
        F.count(F.lit(1)).alias("events"),
        F.min("event_index").alias("first_index"),
        F.max("event_index").alias("last_index"),
        F.count(F.when(is_shot(), 1)).alias("shots"),
        F.count(F.when(F.col("shot_outcome_name") == "Goal", 1)).alias("goals"),
        F.coalesce(F.sum("shot_xg"), F.lit(0.0)).alias("xg"),
    )
    same_period = F.col("open.period") == F.col("close.period")
    return agg.select(
        *POSSESSION_KEYS,
        F.col("open.possession_team_name").alias("possession_team_name"),
        F.col("open.play_pattern_name").alias("play_pattern_name"),
        F.col("open.period").alias("period"),
        "events", "first_index", "last_index", "shots", "goals", "xg",
        F.when(same_period, millis_between(F.col("open.timestamp"), F.col("close.timestamp"))).alias("duration_s"),
    )


def possession_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per possession: team, pattern, size, clock span, shots, goals and expected goals."""
    return summarize_possessions(clean_events(spark, tables_dir, SUMMARY_FIELDS))


def possession_type_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered event types of every possession, for sequence mining."""
    ev = clean_events(spark, tables_dir, ["match_id", "possession", "event_index", "type_name"])
    agg = ev.groupBy(*POSSESSION_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("event_index", "id", "type_name"))).alias("evs")
    )
    return agg.select(
        *POSSESSION_KEYS,
        F.transform("evs", lambda e: e["type_name"]).alias("types"),
        F.size("evs").cast("int").alias("length"),
    )


def event_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one event type follows another inside a possession."""
    w = Window.partitionBy(*POSSESSION_KEYS).orderBy("event_index", "id")
    ev = clean_events(spark, tables_dir, ["match_id", "possession", "event_index", "type_name"])
    pairs = ev.select(
        F.col("type_name").alias("from_type"), F.lead("type_name").over(w).alias("to_type"),
        F.lead("id").over(w).alias("_next"),
    ).where(F.col("_next").isNotNull())
    counts = pairs.groupBy("from_type", "to_type").agg(F.count(F.lit(1)).alias("transitions"))
    return counts.withColumn(
        "share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_type"))
    )


def possession_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of possessions owned by each team in each match."""
    ev = clean_events(spark, tables_dir, ["match_id", "possession", "event_index", "possession_team_id"])
    owners = ev.groupBy(*POSSESSION_KEYS).agg(
        F.min_by("possession_team_id", "event_index").alias("team_id")
    )
    counts = owners.groupBy("match_id", "team_id").agg(F.count(F.lit(1)).alias("possessions"))
    return counts.withColumn("share", F.col("possessions") / F.sum("possessions").over(Window.partitionBy("match_id")))


def match_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of on-ball events per team in every five-minute window of each match."""
    ev = clean_events(spark, tables_dir, ["match_id", "team_id", "minute"]).withColumn(
        "window", F.floor(F.col("minute") / 5).cast("int")
    )
    counts = ev.groupBy("match_id", "window", "team_id").agg(F.count(F.lit(1)).alias("events"))
    return counts.withColumn(
        "share", F.col("events") / F.sum("events").over(Window.partitionBy("match_id", "window"))
    )


def corner_possession_xg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected goals of every corner possession, each shot counted once."""
    ev = analysis_for(spark, tables_dir, with_frames=False).corner_events
    agg = ev.groupBy(*POSSESSION_KEYS).agg(
        F.count(F.when(F.col("pass_type_name") == "Corner", 1)).alias("corners"),
        F.count(F.when(is_shot(), 1)).alias("shots"),
        F.count(F.when(is_goal(), 1)).alias("goals"),
        F.coalesce(F.sum(F.when(is_shot(), F.col("shot_xg"))), F.lit(0.0)).alias("xg"),
    )
    return agg.where(F.col("corners") > 0).select(
        "match_id", sequence_key(F.col("match_id"), F.col("possession")).alias("possession_id"),
        "corners", "shots", "goals", "xg",
    )


def corner_to_shot_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from each corner kick to the first shot after it, same possession and period."""
    seq = analysis_for(spark, tables_dir, with_frames=False).positioned
    after = Window.partitionBy("match_id", "possession", "period").orderBy("pos").rowsBetween(
        1, Window.unboundedFollowing
    )
    nxt = F.first(F.when(is_shot(), F.struct("pos", "id", "timestamp")), ignorenulls=True).over(after)
    df = seq.select("id", "pass_type_name", "pos", "timestamp", nxt.alias("shot")).where(
        (F.col("pass_type_name") == "Corner")
        & F.col("shot").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("shot.timestamp").isNotNull()
    )
    return df.select(
        F.col("id").alias("corner_id"),
        F.col("shot.id").alias("shot_id"),
        millis_between(F.col("timestamp"), F.col("shot.timestamp")).alias("seconds"),
        (F.col("shot.pos") - F.col("pos") - 1).cast("int").alias("events_between"),
    )


def corner_opening_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most common 2nd and 3rd events after a corner delivery, and how often each leads to a shot."""
    picks = analysis_for(spark, tables_dir, with_frames=False).possession_picks
    agg = picks.where(F.col("opens_with_corner")).groupBy("t2", "t3").agg(
        F.count(F.lit(1)).alias("possessions"),
        F.count(F.when(F.col("any_shot"), 1)).alias("with_shot"),
    )
    return agg.withColumn("shot_share", F.col("with_shot") / F.col("possessions"))
