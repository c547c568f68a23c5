"""Corner kicks: delivery, first contact, last shot, box occupancy and frames.

Plan shape: events of corner possessions are filtered at the scan, hash
partitioned by match once and de-duplicated inside that partitioning. One
window numbers each possession's events and one groupBy on the same keys
takes every positional pick (first event, 2nd-4th events, last shots), so the
possession summary, the corner rows and their join share one exchange.
Frames are pre-aggregated per event before they meet the corners.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpiece.config import CornerConfig, config_for
from setpiece.functions import geometry as G
from setpiece.functions import labels as L
from setpiece.functions.text import sequence_key
from setpiece.operators.dedupe import distinct_events, distinct_rows
from setpiece.operators.ranking import top_k_with_ties
from setpiece.operators.sequences import first_row, last_where, row_at, sequence_order, value_at, with_position
from setpiece.sources.tables import FRAME_SCHEMA, read_events, read_frames

POSSESSION_KEYS = ["match_id", "possession"]

# Event columns copied for the first contact, with their output names.
CONTACT_FIELDS = {
    "id": "contact_id",
    "player_name": "contact_player",
    "team_name": "contact_team",
    "possession_team_name": "contact_possession_team",
    "type_name": "contact_type",
    "shot_xg": "contact_xg",
    "location_x": "contact_x",
    "location_y": "contact_y",
    "carry_end_location_x": "contact_carry_end_x",
    "carry_end_location_y": "contact_carry_end_y",
    "pass_end_location_x": "contact_pass_end_x",
    "pass_end_location_y": "contact_pass_end_y",
    "shot_body_part_name": "contact_shot_body_part",
}

# Event columns copied for the last attacking shot of a possession.
SHOT_FIELDS = {
    "id": "shot_id",
    "player_id": "player_id",
    "player_name": "player",
    "team_name": "team",
    "possession_team_name": "possession_team",
    "type_name": "event_type",
    "shot_xg": "xg",
    "location_x": "x",
    "location_y": "y",
    "shot_end_location_x": "end_x",
    "shot_end_location_y": "end_y",
    "shot_end_location_z": "end_z",
    "shot_body_part_name": "body_part",
}

# Event columns a corner row is labelled from.
CORNER_FIELDS = [
    "id", "period", "minute", "possession_team_name", "team_name", "player_name", "pass_body_part_name",
    "pass_technique_name", "location_x", "location_y", "pass_end_location_x", "pass_end_location_y", "pass_length",
]

# Every event column the corner outputs read.
EVENT_FIELDS_USED = sorted(
    set(CORNER_FIELDS) | set(CONTACT_FIELDS) | set(SHOT_FIELDS)
    | {"match_id", "possession", "event_index", "timestamp", "pass_type_name", "pass_outcome_name",
       "shot_outcome_name", "play_pattern_name"}
)

DELIVERY_COLUMNS = [
    "corner_id", "match_id", "possession_id", "period", "minute", "minute_bucket", "possession_team",
    "taker_team", "taker", "foot", "technique", "start_x", "start_y", "end_x", "end_y", "length_class",
    "side", "regular_taker", "phase",
]

FIRST_CONTACT_COLUMNS = ["match_id", "possession_id", "contact_outcome"] + list(CONTACT_FIELDS.values())

LAST_SHOT_COLUMNS = [
    "match_id", "possession_id", "last_shot_id", "last_shot_outcome", "last_shot_class", "last_shot_x", "last_shot_y",
]

FACT_COLUMNS = [
    "corner_id", "match_id", "possession_id", "period", "minute", "possession_team", "taker_team", "taker", "foot",
    "technique", "start_x", "start_y", "end_x", "end_y", "length_class", "side", "regular_taker",
    "contact_outcome", "contact_player", "contact_team", "contact_possession_team", "contact_type", "contact_xg",
    "contact_x", "contact_y", "contact_carry_end_x", "contact_carry_end_y", "contact_pass_end_x",
    "contact_pass_end_y", "contact_shot_body_part", "zone_x", "zone_y", "phase", "last_shot_class", "last_shot_x",
    "last_shot_y", "possession_outcome", "first_contact_shot", "first_contact_goal", "minute_bucket", "set_piece",
    "focal_in_box", "opponents_in_box", "box_balance",
]

SHOT_OUTPUT_COLUMNS = [
    "shot_id", "match_id", "possession_id", "player_id", "player", "team", "possession_team", "event_type", "xg",
    "x", "y", "end_x", "end_y", "end_z", "body_part", "first_contact_shot", "last_shot_class", "phase",
]


class CornerAnalysis:
    """All corner outputs of one event table and one frame table.

    Intermediate DataFrames are built once per instance and shared, so the
    outputs of one run plan over the same scans.
    """

    def __init__(self, events: DataFrame, frames: DataFrame | None, cfg: CornerConfig):
        self.events = events
        self.frames = frames
        self.cfg = cfg

    # ---- events of corner possessions -------------------------------------------------
    @cached_property
    def corner_events(self) -> DataFrame:
        """Distinct events of possessions that began from a corner, projected to what the outputs use."""
        corner_possessions = self.events.where(F.col("play_pattern_name") == "From Corner")
        return distinct_events(corner_possessions.select(*EVENT_FIELDS_USED))

    @cached_property
    def positioned(self) -> DataFrame:
        """Corner-possession events with pos, their 1-based place in the sequence."""
        return with_position(self.corner_events, POSSESSION_KEYS, sequence_order())

    @cached_property
    def possession_picks(self) -> DataFrame:
        """One row per corner possession with every positional pick the outputs need."""
        pos = F.col("pos")
        contact_cols = list(CONTACT_FIELDS)
        attacking = F.col("location_x") > self.cfg.attacking_x
        picks = self.positioned.groupBy(*POSSESSION_KEYS).agg(
            first_row(pos, F.col("pass_outcome_name")).alias("first_outcome"),
            first_row(pos, F.col("pass_type_name") == "Corner").alias("opens_with_corner"),
            value_at(pos, 2, F.col("type_name")).alias("t2"),
            value_at(pos, 3, F.col("type_name")).alias("t3"),
            row_at(pos, 2, contact_cols).alias("e2"),
            row_at(pos, 3, contact_cols).alias("e3"),
            row_at(pos, 4, contact_cols).alias("e4"),
            row_at(pos, 5, ["id", "type_name", "team_name"]).alias("e5"),
            last_where(
                pos,
                attacking & F.col("shot_outcome_name").isNotNull(),
                ["id", "shot_outcome_name", "location_x", "location_y"],
            ).alias("ls"),
            last_where(pos, attacking & (F.col("type_name") == "Shot"), list(SHOT_FIELDS)).alias("las"),
            F.max((F.col("type_name") == "Shot").cast("int")).alias("any_shot"),
            # The possession's own corner kicks: a handful at most.
            F.collect_list(F.when(F.col("pass_type_name") == "Corner", F.struct(*CORNER_FIELDS))).alias("corners"),
        )
        target = L.contact_target(F.col("t2"), F.col("t3"))
        contact = F.when(target == 2, F.col("e2")).when(target == 3, F.col("e3")).when(target == 4, F.col("e4"))

        def after(field: str):
            return (
                F.when(target == 2, F.col(f"e3.{field}"))
                .when(target == 3, F.col(f"e4.{field}"))
                .when(target == 4, F.col(f"e5.{field}"))
            )

        return picks.select(
            *POSSESSION_KEYS,
            sequence_key(F.col("match_id"), F.col("possession")).alias("possession_id"),
            L.contact_outcome(F.col("first_outcome")).alias("contact_outcome"),
            *[contact.getField(src).alias(dst) for src, dst in CONTACT_FIELDS.items()],
            F.col("ls.id").alias("last_shot_id"),
            F.col("ls.shot_outcome_name").alias("last_shot_outcome"),
            L.shot_class(F.col("ls.shot_outcome_name")).alias("last_shot_class"),
            F.col("ls.location_x").alias("last_shot_x"),
            F.col("ls.location_y").alias("last_shot_y"),
            "opens_with_corner",
            "t2",
            "t3",
            (F.col("any_shot") == 1).alias("any_shot"),
            "las",
            "corners",
            after("id").alias("second_ball_id"),
            after("type_name").alias("second_ball_type"),
            after("team_name").alias("second_ball_team"),
        )

    # ---- corners ------------------------------------------------------------------------
    def _label_exprs(self) -> list:
        """Corner-row columns from raw corner event columns plus match_id and possession."""
        c = self.cfg
        return [
            F.col("id").alias("corner_id"),
            F.col("match_id"),
            F.col("possession"),
            sequence_key(F.col("match_id"), F.col("possession")).alias("possession_id"),
            F.col("period"),
            F.col("minute"),
            L.minute_bucket(F.col("period"), F.col("minute")).alias("minute_bucket"),
            F.col("possession_team_name").alias("possession_team"),
            F.col("team_name").alias("taker_team"),
            F.col("player_name").alias("taker"),
            F.col("pass_body_part_name").alias("foot"),
            F.col("pass_technique_name").alias("technique"),
            F.col("location_x").alias("start_x"),
            F.col("location_y").alias("start_y"),
            F.col("pass_end_location_x").alias("end_x"),
            F.col("pass_end_location_y").alias("end_y"),
            L.length_class(F.col("pass_length"), c.long_delivery_m).alias("length_class"),
            L.delivery_side(F.col("location_y"), c.side_split_y).alias("side"),
            L.phase(F.col("possession_team_name"), c.focal_team).alias("phase"),
        ]

    @cached_property
    def corner_rows(self) -> DataFrame:
        """Corner deliveries with their labels, before the regular-taker flag."""
        return self.corner_events.where(F.col("pass_type_name") == "Corner").select(*self._label_exprs())

    def _with_regular_flag(self, rows: DataFrame) -> DataFrame:
        # The regular-taker list keeps ranks 1-2 per side with ties, so it holds at
        # most the focal team's distinct corner takers (its squad) per side: its
        # size does not grow with the event table, and broadcasting it is safe.
        top = F.broadcast(self.regular_takers.select(F.col("side").alias("_side"), F.col("taker").alias("_taker"), F.lit(True).alias("_hit")))
        joined = rows.join(
            top,
            F.col("taker").eqNullSafe(F.col("_taker")) & F.col("side").eqNullSafe(F.col("_side")),
            "left",
        )
        return joined.withColumn(
            "regular_taker", F.when(F.col("_hit"), "YES").otherwise("NO")
        ).drop("_side", "_taker", "_hit")

    @cached_property
    def regular_takers(self) -> DataFrame:
        """The focal team's top two takers per side by corners taken, ties kept."""
        counts = (
            self.corner_rows.where(F.col("taker_team") == self.cfg.focal_team)
            .groupBy("side", "taker")
            .agg(F.count(F.lit(1)).alias("corner_count"))
        )
        return top_k_with_ties(counts, ["side"], [F.col("corner_count").desc()], 2).select(
            "side", "taker", "corner_count", F.col("rank").cast("int").alias("rank")
        )

    @cached_property
    def corner_delivery(self) -> DataFrame:
        return self._with_regular_flag(self.corner_rows)

    @cached_property
    def delivery_zones(self) -> DataFrame:
        return self.corner_rows.select("corner_id", "end_x", "end_y", *self._zone_cols())

    def _zone_cols(self):
        return [
            G.edges_at_or_below(F.col("end_x"), self.cfg.zone_edges("x")).alias("zone_x"),
            G.edges_at_or_below(F.col("end_y"), self.cfg.zone_edges("y")).alias("zone_y"),
        ]

    @cached_property
    def possession_first_contact(self) -> DataFrame:
        return self.possession_picks.select(*FIRST_CONTACT_COLUMNS)

    @cached_property
    def possession_last_shot(self) -> DataFrame:
        return self.possession_picks.where(F.col("last_shot_id").isNotNull()).select(*LAST_SHOT_COLUMNS)

    @cached_property
    def corners_with_possession(self) -> DataFrame:
        """Corner rows with their possession's picks and shot flags.

        The corners are exploded from the possession aggregate itself, so
        this needs no second scan of the events and no join between corners
        and possessions.
        """
        picks = self.possession_picks.drop(
            "opens_with_corner", "t2", "t3", "any_shot", "possession_id", "second_ball_id", "second_ball_type",
            "second_ball_team",
        )
        pick_cols = [c for c in picks.columns if c not in ("corners", "match_id", "possession")]
        exploded = picks.select("*", F.explode("corners").alias("c"))
        raw = exploded.select(
            "match_id", "possession", *pick_cols, *[F.col(f"c.{f}").alias(f) for f in CORNER_FIELDS]
        )
        df = self._with_regular_flag(raw.select(*self._label_exprs(), *pick_cols))
        same = F.col("last_shot_id") == F.col("contact_id")
        return df.select(
            "*",
            *self._zone_cols(),
            L.possession_outcome(F.col("last_shot_class")).alias("possession_outcome"),
            L.yes_no(same).alias("first_contact_shot"),
            L.yes_no(same & (F.col("last_shot_class") == "Goal")).alias("first_contact_goal"),
            F.lit("Corner").alias("set_piece"),
        )

    @cached_property
    def corner_shot_flags(self) -> DataFrame:
        return self.corners_with_possession.select(
            "corner_id", "possession_outcome", "first_contact_shot", "first_contact_goal"
        )

    # ---- frames -------------------------------------------------------------------------
    def _distinct_frames(self, frames: DataFrame) -> DataFrame:
        return distinct_rows(frames.select(*[f.name for f in FRAME_SCHEMA.fields]))

    @cached_property
    def _corner_teams(self) -> DataFrame:
        return self.corner_rows.select("corner_id", "possession_team")

    @cached_property
    def frame_box_counts(self) -> DataFrame:
        """Outfield players in the box per frame: teammates of the actor, and the others.

        Counted per frame before meeting any corner, so what is joined is at
        most one row per framed event; rows with a null teammate flag are
        in neither count.
        """
        c = self.cfg
        in_box = self.frames.where(
            G.in_box(F.col("location_x"), F.col("location_y"), c.box_min_x, c.box_y_range)
            & (F.col("keeper") == F.lit(False))
        )
        return self._distinct_frames(in_box).groupBy("event_uuid").agg(
            F.count(F.when(F.col("teammate"), 1)).alias("_mates"),
            F.count(F.when(~F.col("teammate"), 1)).alias("_others"),
        )

    def _with_box_balance(self, corners: DataFrame) -> DataFrame:
        """Add focal_in_box, opponents_in_box and box_balance; null without in-box rows."""
        joined = corners.join(self.frame_box_counts, F.col("corner_id") == F.col("event_uuid"), "left")
        focal_has_ball = F.col("possession_team") == self.cfg.focal_team
        known = F.col("event_uuid").isNotNull()
        focal_n = F.when(known, F.when(focal_has_ball, F.col("_mates")).when(~focal_has_ball, F.col("_others"))
                         .otherwise(F.lit(0)))
        opp_n = F.when(known, F.when(focal_has_ball, F.col("_others")).when(~focal_has_ball, F.col("_mates"))
                       .otherwise(F.lit(0)))
        return joined.select(
            *[F.col(c) for c in corners.columns],
            focal_n.cast("long").alias("focal_in_box"),
            opp_n.cast("long").alias("opponents_in_box"),
            L.box_balance(focal_n, opp_n).alias("box_balance"),
        )

    @cached_property
    def corner_box_balance(self) -> DataFrame:
        """Players in the box per side at every corner, from the focal team's view."""
        return self._with_box_balance(self._corner_teams).select(
            "corner_id", "focal_in_box", "opponents_in_box", "box_balance"
        )

    @cached_property
    def corner_frames(self) -> DataFrame:
        c = self.cfg
        frames = self._distinct_frames(self.frames)
        joined = frames.join(self._corner_teams, F.col("event_uuid") == F.col("corner_id"), "inner")
        return joined.select(
            "corner_id",
            "match_id",
            L.player_side(F.col("possession_team"), F.col("teammate"), c.focal_team, c.focal_label, c.opponent_label)
            .alias("player_side"),
            L.player_role(F.col("keeper"), F.col("actor")).alias("role"),
            F.col("location_x").alias("x"),
            F.col("location_y").alias("y"),
            L.possession_side(F.col("possession_team"), c.focal_team, c.focal_label, c.opponent_label)
            .alias("possession_side"),
        )

    # ---- assembled outputs ----------------------------------------------------------------
    @cached_property
    def corner_facts(self) -> DataFrame:
        return self._with_box_balance(self.corners_with_possession).select(*FACT_COLUMNS)

    @cached_property
    def corner_shots(self) -> DataFrame:
        """Last attacking shot per corner possession, once per corner of it.

        Summing xg over these rows counts a shot once per corner of its
        possession; use corner_possession_xg for per-shot totals.
        """
        picks = self.possession_picks.where(F.col("las").isNotNull())
        # One row per corner of the possession, or one row with no corner.
        rows = picks.select("*", F.explode_outer("corners").alias("c"))
        has_corner = F.col("c").isNotNull()
        same = F.col("last_shot_id") == F.col("contact_id")
        return rows.select(
            "match_id", "possession_id",
            *[F.col(f"las.{src}").alias(dst) for src, dst in SHOT_FIELDS.items()],
            F.when(has_corner, L.yes_no(same)).alias("first_contact_shot"),
            F.when(has_corner, F.col("last_shot_class")).alias("last_shot_class"),
            F.when(has_corner, L.phase(F.col("c.possession_team_name"), self.cfg.focal_team)).alias("phase"),
        ).select(*SHOT_OUTPUT_COLUMNS)


def _second_ball(picks: DataFrame) -> DataFrame:
    won_back = F.col("second_ball_team") == F.col("contact_possession_team")
    return picks.where(F.col("contact_id").isNotNull()).select(
        "match_id", "possession_id", "contact_id", "contact_team", "contact_possession_team",
        "second_ball_id", "second_ball_type", "second_ball_team",
        L.yes_no(won_back).alias("attack_keeps_ball"),
    )


def analysis_for(spark: SparkSession, tables_dir: str, focal: str | None = None, with_frames: bool = True):
    frames = read_frames(spark, tables_dir) if with_frames else None
    return CornerAnalysis(read_events(spark, tables_dir), frames, config_for(spark, focal))


# ---- registered queries: each takes (spark, tables_dir) ----------------------------------
def corner_facts(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """One row per corner kick: delivery, first contact, last shot, flags and box balance."""
    return analysis_for(spark, tables_dir, focal).corner_facts


def corner_delivery(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """One row per corner kick with taker, delivery, labels and the regular-taker flag."""
    return analysis_for(spark, tables_dir, focal, with_frames=False).corner_delivery.select(*DELIVERY_COLUMNS)


def regular_takers(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """The focal team's two most frequent corner takers per side, ties kept."""
    return analysis_for(spark, tables_dir, focal, with_frames=False).regular_takers


def delivery_zones(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Grid cell of each corner's aimed end point."""
    return analysis_for(spark, tables_dir, focal, with_frames=False).delivery_zones


def corner_minute_buckets(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Match-clock bucket of each corner kick."""
    rows = analysis_for(spark, tables_dir, focal, with_frames=False).corner_rows
    return rows.select("corner_id", "period", "minute", "minute_bucket")


def possession_first_contact(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Per corner possession: was the delivery won, and which event was the first contact."""
    return analysis_for(spark, tables_dir, focal, with_frames=False).possession_first_contact


def possession_last_shot(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Per corner possession with an attacking shot: the last one and its outcome class."""
    return analysis_for(spark, tables_dir, focal, with_frames=False).possession_last_shot


def corner_box_balance(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Focal and opposing outfield players in the box at each corner, and who outnumbers whom.

    Corners without any in-box frame row have nulls in all three columns.
    """
    return analysis_for(spark, tables_dir, focal).corner_box_balance


def corner_shot_flags(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Per corner: did the possession end in a shot, and was the first contact that shot or a goal."""
    return analysis_for(spark, tables_dir, focal, with_frames=False).corner_shot_flags


def corner_frames(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Freeze-frame players at each corner kick, labelled by side and role."""
    return analysis_for(spark, tables_dir, focal).corner_frames


def corner_shots(spark: SparkSession, tables_dir: str, focal: str | None = None) -> DataFrame:
    """Last attacking shot of each corner possession, repeated per corner of it."""
    return analysis_for(spark, tables_dir, focal, with_frames=False).corner_shots


def corner_second_ball(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corner possession with a first contact: the next event after it, and whether the
    side in possession still has the ball. Null next event when the sequence ends at the contact."""
    return _second_ball(analysis_for(spark, tables_dir, with_frames=False).possession_picks)
