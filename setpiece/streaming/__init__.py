"""Structured Streaming jobs over the provider's event and match-sheet feeds.

Every query reads a folder of Parquet files as a stream, keeps its progress
and state in a checkpoint folder, and writes through a sink that is safe to
replay: Spark's file sink for append-only outputs, UpsertLog for outputs whose
latest row per key wins, or MergeLog for measures that add up batch by batch.
"""
