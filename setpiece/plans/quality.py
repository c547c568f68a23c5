"""Delivery quality of the provider's feeds: redeliveries, lateness, clock
order, nulls, coverage, cheap distinct counts and a reproducible sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpiece.operators.dedupe import distinct_events
from setpiece.sources.tables import EVENT_SCHEMA, read_events, read_matches

LATE_AFTER_S = 600


def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def event_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match: rows delivered, redeliveries, and events that arrived late.

    An event is late when it arrived more than ten minutes after the first
    arrival of any later event of its match; max_late_s is the greatest such
    gap between its arrival and that first later arrival.
    """
    raw = read_events(spark, tables_dir).select("id", "match_id", "possession", "event_index", "received_at")
    delivered = raw.groupBy("match_id").agg(F.count(F.lit(1)).alias("delivered"))
    ev = distinct_events(raw)
    # Events with a greater index, as a frame that only grows: descending order,
    # everything before the current index. Spark updates it row by row instead
    # of re-scanning a shrinking frame for every event.
    later = Window.partitionBy("match_id").orderBy(F.col("event_index").desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    gap = _seconds_between(F.col("received_at"), F.min("received_at").over(later))
    late = ev.select("match_id", gap.alias("gap")).withColumn("is_late", F.col("gap") > LATE_AFTER_S)
    per_match = late.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("is_late"), 1)).alias("late"),
        F.max(F.when(F.col("is_late"), F.col("gap"))).alias("max_late_s"),
    )
    out = delivered.join(per_match, "match_id", "left")
    return out.select(
        "match_id", "delivered", "events", (F.col("delivered") - F.col("events")).alias("repeats"), "late",
        "max_late_s",
    )


def clock_order_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose period clock runs backwards against the provider's event order."""
    ev = distinct_events(
        read_events(spark, tables_dir).select("id", "match_id", "period", "event_index", "timestamp")
    )
    before = Window.partitionBy("match_id", "period").orderBy("event_index", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev = F.last("timestamp", ignorenulls=True).over(before)
    df = ev.select("id", "match_id", "period", "event_index", "timestamp", prev.alias("previous_timestamp"))
    return df.where(F.col("timestamp").isNotNull() & (F.col("timestamp") < F.col("previous_timestamp")))


def event_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every event column over all delivered rows, repeats included."""
    ev = read_events(spark, tables_dir)
    names = [f.name for f in EVENT_SCHEMA.fields]
    counts = ev.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.when(F.col(n).isNull(), 1)).alias(n) for n in names]
    )
    long = counts.unpivot("_rows", names, "column_name", "nulls").withColumnRenamed("_rows", "rows")
    return long.select(
        "column_name", "rows", "nulls",
        F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).alias("null_share"),
    )


def match_event_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which matches have a match sheet, events, or both."""
    sheets = read_matches(spark, tables_dir).groupBy("match_id").agg(
        F.max((F.col("match_status") == "available").cast("int")).alias("_final")
    )
    events = distinct_events(read_events(spark, tables_dir).select("id", "match_id", "possession")).groupBy(
        "match_id"
    ).agg(F.count(F.lit(1)).alias("events"))
    out = sheets.withColumn("_sheet", F.lit(True)).join(events, "match_id", "full_outer")
    return out.select(
        "match_id",
        F.coalesce(F.col("_sheet"), F.lit(False)).alias("has_sheet"),
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        F.coalesce(F.col("_final") == 1, F.lit(False)).alias("has_final"),
    )


def approx_events_per_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct events per match with a HyperLogLog++ sketch.

    No de-duplication shuffle: each task keeps one small sketch per match and
    sketches merge on the shuffle, so the cost is one pass over the ids. A
    relative standard deviation of 1% keeps estimates well within 5%.
    """
    ev = read_events(spark, tables_dir).select("match_id", "id")
    return ev.groupBy("match_id").agg(F.approx_count_distinct("id", 0.01).alias("events"))


# Default seed of stratified_event_sample.
SAMPLE_SEED = 20240519


def sample_events(events: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each distinct event independently with probability fraction.

    The draw is a hash of (seed, id), so it depends on neither partitioning
    nor order, and every copy of an event draws the same way; copies are
    removed after the draw, on a much smaller table.
    """
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("id")), 11) / F.lit(float(1 << 53))
    kept = events.where(u < fraction).select("id", "match_id", "type_name")
    return distinct_events(kept)


def stratified_event_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                            seed: int = SAMPLE_SEED) -> DataFrame:
    """Reproducible one-percent sample of events; per type the kept share is fraction in expectation."""
    return sample_events(read_events(spark, tables_dir), fraction, seed)
