"""Boundary and null cases of the column rules, on rows built here."""

import pytest
from pyspark.sql import functions as F

from setpiece.config import CornerConfig
from setpiece.functions import geometry as G
from setpiece.functions import labels as L
from setpiece.functions import text as X

CFG = CornerConfig(focal_team="Focal FC")


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_day_first_dates(spark):
    rows = [("2023-08-19",), ("2023-8-9",), ("2023-02-30",), ("TBD",), ("",), (None,), ("26.08.2023",),
            ("2024-3-10 extra",)]
    got = one(spark, X.day_first(F.col("d")), rows, "d string")
    assert got == ["19/08/2023", "09/08/2023", None, None, None, None, None, "10/03/2024"]


def test_sequence_key(spark):
    got = one(spark, X.sequence_key(F.col("m"), F.col("p")), [(7, 12), (7, None)], "m long, p long")
    assert got == ["7_12", "7_NA"]


def test_repair_first_occurrence_only(spark):
    bad, good = "K�hl", "Köhl"
    rows = [("FC K�hlerwald",), ("K�hl K�hl",), ("Clean Name",), (None,)]
    got = one(spark, X.repair_names(F.col("n"), ((bad, good),)), rows, "n string")
    assert got == ["FC Köhlerwald", "Köhl K�hl", "Clean Name", None]


@pytest.mark.parametrize("value,zone", [(79.9, 0), (80.0, 1), (84.0, 2), (119.9, 10), (120.0, 11), (None, None)])
def test_zone_x(spark, value, zone):
    assert one(spark, G.edges_at_or_below(F.col("v"), CFG.zone_edges("x")), [(value,)], "v double") == [zone]


@pytest.mark.parametrize("value,zone", [(0.0, 1), (5.3, 1), (5.4, 2), (16.0, 4), (26.666666666666664, 6), (80.0, 16)])
def test_zone_y(spark, value, zone):
    assert one(spark, G.edges_at_or_below(F.col("v"), CFG.zone_edges("y")), [(value,)], "v double") == [zone]


def test_length_and_side(spark):
    assert one(spark, L.length_class(F.col("v"), 10.0), [(10.0,), (10.1,), (None,)], "v double") == [
        "Short", "Long", None]
    assert one(spark, L.delivery_side(F.col("v"), 40.0), [(39.9,), (40.0,), (None,)], "v double") == [
        "Left", "Right", None]


@pytest.mark.parametrize("period,minute,label", [
    (1, 15, "0 - 15"), (1, 16, "15 - 30"), (1, 45, "30 - 45"), (1, 46, "+45"), (2, 45, "45 - 60"),
    (2, 90, "75 - 90"), (2, 91, "+90"), (3, 95, None), (1, None, None), (None, 10, None)])
def test_minute_buckets(spark, period, minute, label):
    assert one(spark, L.minute_bucket(F.col("p"), F.col("m")), [(period, minute)], "p int, m int") == [label]


def test_results_and_focal_view(spark):
    rows = [("Focal FC", "B", 2, 1), ("A", "Focal FC", 2, 1), ("A", "B", None, 1)]
    df = spark.createDataFrame(rows, "h string, a string, hs int, as_ int")
    hr = L.result(F.col("hs"), F.col("as_"))
    ar = L.result(F.col("as_"), F.col("hs"))
    got = df.select(hr, ar, L.focal_result(F.col("h"), F.col("a"), hr, ar, "Focal FC"),
                    L.opposition(F.col("h"), F.col("a"), "Focal FC")).collect()
    assert [tuple(r) for r in got] == [("Win", "Loss", "Win", "B"), ("Win", "Loss", "Loss", "A"),
                                       (None, None, None, "A")]


def test_player_side_role_and_possession_side(spark):
    rows = [("Opp", False, True, True), ("Focal FC", True, None, True), (None, True, False, None)]
    df = spark.createDataFrame(rows, "pt string, mate boolean, keeper boolean, actor boolean")
    got = df.select(
        L.player_side(F.col("pt"), F.col("mate"), "Focal FC", "FOCAL", "OPP"),
        L.player_role(F.col("keeper"), F.col("actor")),
        L.possession_side(F.col("pt"), "Focal FC", "FOCAL", "OPP"),
    ).collect()
    assert [tuple(r) for r in got] == [("FOCAL", "Keeper", "OPP"), ("FOCAL", "Taker", "FOCAL"), (None, None, "OPP")]


@pytest.mark.parametrize("ppm,tier", [(0.0, "Tier 3"), (1.0, "Tier 3"), (2.0, "Tier 2"), (3.0, "Tier 1"),
                                      (-0.1, None), (3.1, None), (None, None)])
def test_opponent_tier(spark, ppm, tier):
    assert one(spark, L.opponent_tier(F.col("v")), [(ppm,)], "v double") == [tier]


def test_box_region(spark):
    rows = [(102.1, 18.0), (121.0, 62.0), (102.0, 40.0), (110.0, 62.1)]
    got = one(spark, G.in_box(F.col("x"), F.col("y"), 102.0, (18.0, 62.0)), rows, "x double, y double")
    assert got == [True, True, False, False]
