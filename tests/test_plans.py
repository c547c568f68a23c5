"""Plan shape of the flagship output: no Python UDF, no cartesian product,
pushed-down filters and pruned columns at the event scan."""

from setpiece.plans.corners import corner_facts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_corner_facts_plan(spark, data_root):
    plan = _plan(corner_facts(spark, f"{data_root}/sf0.01"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(play_pattern_name), EqualTo(play_pattern_name,From Corner)]" in plan
    # Unused event columns never leave the scan.
    assert "ReadSchema: struct<id:string" in plan and "received_at" not in plan.split("ReadSchema")[1][:2000]


def test_team_windows_are_split_by_month(spark, data_root):
    import re

    from setpiece.plans.matches import rolling_form

    plan = _plan(rolling_form(spark, f"{data_root}/sf0.01"))
    # Every window over a team's matches is partitioned by team and month bucket,
    # or runs over the per-month totals (one row per team and month).
    specs = re.findall(r"windowspecdefinition\(([^,]+), ([^,]+),", plan)
    assert specs
    for first, second in specs:
        if first.startswith("team_id"):
            assert second.startswith("_bucket"), (first, second)


def test_set_piece_xg_share_reads_only_shots(spark, data_root):
    from setpiece.plans.shots import set_piece_xg_share

    plan = _plan(set_piece_xg_share(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(type_name,Shot)" in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_frequent_pass_routes_scans_once(spark, data_root):
    from setpiece.plans.passing import frequent_pass_routes

    plan = _plan(frequent_pass_routes(spark, f"{data_root}/sf0.01"))
    assert plan.count("FileScan parquet") == 1
