"""Schemas and readers of the four delivered tables.

Each table is one Parquet dataset under a folder: match_events,
freeze_frames, football_matches and team_ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B, _TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EVENT_SCHEMA = _schema(
    [
        ("id", _S), ("event_index", _I), ("match_id", _L), ("period", _I), ("timestamp", _S),
        ("minute", _I), ("second", _I), ("type_name", _S), ("possession", _L),
        ("possession_team_id", _L), ("possession_team_name", _S), ("play_pattern_name", _S),
        ("team_id", _L), ("team_name", _S), ("player_id", _L), ("player_name", _S),
        ("position_name", _S), ("location_x", _D), ("location_y", _D), ("duration", _D),
        ("under_pressure", _B), ("pass_length", _D), ("pass_end_location_x", _D),
        ("pass_end_location_y", _D), ("pass_type_name", _S), ("pass_body_part_name", _S),
        ("pass_technique_name", _S), ("pass_outcome_name", _S), ("carry_end_location_x", _D),
        ("carry_end_location_y", _D), ("shot_xg", _D), ("shot_body_part_name", _S),
        ("shot_outcome_name", _S), ("shot_end_location_x", _D), ("shot_end_location_y", _D),
        ("shot_end_location_z", _D), ("received_at", _TS),
    ]
)

FRAME_SCHEMA = _schema(
    [
        ("event_uuid", _S), ("match_id", _L), ("teammate", _B), ("actor", _B), ("keeper", _B),
        ("location_x", _D), ("location_y", _D),
    ]
)

MATCH_SCHEMA = _schema(
    [
        ("match_id", _L), ("match_date", _S), ("kick_off", _S), ("competition_id", _I),
        ("competition_name", _S), ("season_id", _I), ("season_name", _S), ("match_week", _I),
        ("home_team_id", _L), ("home_team_name", _S), ("home_score", _I), ("away_team_id", _L),
        ("away_team_name", _S), ("away_score", _I), ("match_status", _S), ("last_updated", _TS),
        ("stadium_name", _S), ("referee_name", _S),
    ]
)

RATING_SCHEMA = _schema(
    [("team_name", _S), ("games", _I), ("points", _I), ("points_per_match", _D), ("goal_difference", _I)]
)

SCHEMAS = {
    "match_events": EVENT_SCHEMA,
    "freeze_frames": FRAME_SCHEMA,
    "football_matches": MATCH_SCHEMA,
    "team_ratings": RATING_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A delivered table lacks a column or carries one with another type."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Check df against schema by name and return exactly its columns, in order.

    Extra columns are ignored; a missing column or a different type raises.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one delivered table and check it against its schema."""
    return conform(spark.read.parquet(table_path(tables_dir, name)), SCHEMAS[name])


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "match_events")


def read_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "freeze_frames")


def read_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "football_matches")


def read_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "team_ratings")
