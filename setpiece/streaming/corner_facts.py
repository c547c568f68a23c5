"""Corner facts maintained from the event and frame streams.

Each micro-batch of either stream is first appended to a raw store (one
folder per micro-batch, written once and merged with others later; see sources.generations). The matches it touches are
then recomputed from all their raw rows so far and committed to a
CornerFactsStore, which replaces those matches' corners in one step. Rows
arriving late or out of order therefore update the corners they belong to.

Raw events are stored partitioned by a hash bucket of their match_id. The
buckets of the matches a micro-batch touches become a partition filter, and a
semi-join keeps those matches only, so neither the whole history is read nor
do match ids pass through the driver.

Only frames recorded at corner kicks change corner facts. Raw frames are
stored partitioned by a hash bucket of their event id, and a small corner
index (id and match of every corner delivery) is kept beside the raw events.
A recompute reads only the frame buckets of its matches' corners (at most
BUCKETS numbers pass through the driver), and a frame batch finds the
matches it touches in the corner index, not in the raw events. Frames are
matched to events by event id, as the batch analysis does, so nothing
relies on a frame's own match_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.config import CornerConfig
from setpiece.plans.jobs import CornerFactsStore
from setpiece.sources import generations
from setpiece.sources.tables import EVENT_SCHEMA, FRAME_SCHEMA
from setpiece.streaming.feeds import _run, delivered

# Hash buckets of raw events by match id, and of raw frames by event id.
BUCKETS = 64

STREAM_FACT_COLUMNS = [
    "corner_id", "possession_id", "contact_outcome", "contact_type", "last_shot_class", "box_balance",
    "regular_taker",
]


class CornerFactsStream:
    def __init__(self, spark: SparkSession, root: str, cfg: CornerConfig):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = CornerFactsStore(spark, f"{self.root}/store", cfg)
        self.raw_events = f"{self.root}/raw_events"
        self.raw_frames = f"{self.root}/raw_frames"
        self.corner_index = f"{self.root}/corner_index"

    def _all(self, path: str, schema) -> DataFrame | None:
        return generations.read_batches(self.spark, path, schema)

    @staticmethod
    def _bucket(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(BUCKETS))

    def _buckets(self, rows: DataFrame, key: str) -> list[int]:
        return [r.b for r in rows.select(self._bucket(F.col(key)).alias("b")).distinct().collect()]

    def _recompute(self, touched_matches: DataFrame) -> None:
        events = self._all(self.raw_events, EVENT_SCHEMA)
        if events is None:
            return
        touched = touched_matches.where(F.col("match_id").isNotNull()).distinct()
        parts = self._buckets(touched, "match_id")
        if not parts:
            return
        events = events.where(F.col("bucket").isin(parts)).drop("bucket").join(touched, "match_id", "left_semi")
        corner_ids = events.where(F.col("pass_type_name") == "Corner").select("id")
        buckets = self._buckets(corner_ids, "id")
        frames = self._all(self.raw_frames, FRAME_SCHEMA)
        if frames is None or not buckets:
            frames = self.spark.createDataFrame([], FRAME_SCHEMA)
        else:
            frames = frames.where(F.col("bucket").isin(buckets)).drop("bucket")
        frames = frames.join(corner_ids.select(F.col("id").alias("event_uuid")), "event_uuid", "left_semi")
        self.store.apply_batch(events, frames)

    def _append(self, rows: DataFrame, path: str, batch: str, partition_by: list[str] | None = None) -> None:
        generations.write_batch_once(rows, path, batch, partition_by)
        generations.merge_batches(self.spark, path, batch, rows.schema, partition_by)

    def on_events(self, batch: DataFrame, batch_id: int) -> None:
        bucketed = batch.withColumn("bucket", self._bucket(F.col("match_id")))
        self._append(bucketed, self.raw_events, f"e{batch_id:012d}", ["bucket"])
        corners = batch.where(F.col("pass_type_name") == "Corner").select("id", "match_id")
        self._append(corners, self.corner_index, f"e{batch_id:012d}")
        self._recompute(batch.select("match_id").distinct())

    def on_frames(self, batch: DataFrame, batch_id: int) -> None:
        bucketed = batch.withColumn("bucket", self._bucket(F.col("event_uuid")))
        self._append(bucketed, self.raw_frames, f"f{batch_id:012d}", ["bucket"])
        index = self._all(self.corner_index, "id string, match_id long")
        if index is None:
            return
        touched = index.join(batch.select(F.col("event_uuid").alias("id")), "id", "left_semi").select("match_id")
        self._recompute(touched.distinct())

    def run(self, events_dir: str, frames_dir: str, checkpoint_dir: str) -> None:
        """Process what has arrived on both streams, events first, then frames."""
        ev = delivered(self.spark, events_dir, EVENT_SCHEMA)
        _run(ev.writeStream.foreachBatch(self.on_events), f"{checkpoint_dir}/events")
        fr = delivered(self.spark, frames_dir, FRAME_SCHEMA)
        _run(fr.writeStream.foreachBatch(self.on_frames), f"{checkpoint_dir}/frames")

    def current(self) -> DataFrame:
        return self.store.current()
