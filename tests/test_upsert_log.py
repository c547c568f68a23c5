"""The keyed streaming sink: latest row per key, replays, and compaction."""

import random

from setpiece.streaming.sinks import MergeLog, UpsertLog


def _batches(seed=3, n=9):
    rng = random.Random(seed)
    out = []
    for b in range(n):
        rows = []
        for key in rng.sample(range(1, 12), rng.randrange(1, 8)):
            rows.append((key, rng.randrange(100), rng.randrange(5)))
        # Key 0 is updated in every batch: a hot key. A key appears once per batch,
        # as in an update-mode micro-batch.
        rows.append((0, b * 10, b))
        out.append(rows)
    return out


def _want(batches, by_version):
    best = {}
    for b, rows in enumerate(batches):
        for key, value, version in rows:
            rank = (version, b) if by_version else b
            if key not in best or rank > best[key][0]:
                best[key] = (rank, value, version)
    return {k: (v, ver) for k, (_, v, ver) in best.items()}


def _run(spark, path, batches, every, by_version=False, replay=()):
    log = UpsertLog(path, ["key"], order_by="version" if by_version else None, compact_every=every)
    for b, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "key int, value int, version int")
        log.write_batch(df, b)
        if b in replay:
            log.write_batch(df, b)
    return log


def test_latest_row_per_key_with_and_without_compaction(spark, tmp_path):
    batches = _batches()
    for every in (0, 2, 4):
        log = _run(spark, str(tmp_path / f"every{every}"), batches, every, replay={3, 4})
        got = {r.key: (r.value, r.version) for r in log.current(spark).collect()}
        assert got == _want(batches, by_version=False)
        assert log.current(spark).columns == ["key", "value", "version"]


def test_order_column_wins_over_arrival(spark, tmp_path):
    batches = _batches(seed=5)
    log = _run(spark, str(tmp_path / "ordered"), batches, 3, by_version=True)
    got = {r.key: (r.value, r.version) for r in log.current(spark).collect()}
    assert got == _want(batches, by_version=True)


def test_reader_uses_newest_complete_compaction(spark, tmp_path):
    batches = _batches(seed=8, n=8)
    path = str(tmp_path / "partial")
    log = _run(spark, path, batches, 3)
    assert sorted(p.name for p in (tmp_path / "partial" / "_compacted").iterdir()) == [
        "upto=000000000002", "upto=000000000005",
    ]
    # A compaction that never finished (no _SUCCESS) is ignored by readers.
    (tmp_path / "partial" / "_compacted" / "upto=000000000007").mkdir()
    got = {r.key: (r.value, r.version) for r in log.current(spark).collect()}
    assert got == _want(batches, by_version=False)
    assert log._compaction(spark, None)[0] == 5
    # Compacting again over the unfinished folder writes under a fresh name.
    log.compact(spark, 7)
    assert log._compaction(spark, None)[0] == 7
    got = {r.key: (r.value, r.version) for r in log.current(spark).collect()}
    assert got == _want(batches, by_version=False)


def test_merge_log_folds_partials_across_batches(spark, tmp_path):
    rng = random.Random(13)
    batches = []
    for b in range(7):
        rows = [(k, rng.randrange(5), rng.choice([None, rng.randrange(90)]), rng.choice([None, rng.random()]))
                for k in rng.sample(range(1, 9), rng.randrange(1, 6))]
        rows.append((0, 1, b, 0.5))
        batches.append(rows)
    folds = {"n": "sum", "last": "max", "xg": "sum"}
    for every in (0, 3):
        log = MergeLog(str(tmp_path / f"merge{every}"), ["key"], folds, compact_every=every)
        for b, rows in enumerate(batches):
            df = spark.createDataFrame(rows, "key int, n long, last int, xg double")
            log.write_batch(df, b)
            if b == 2:
                log.write_batch(df, b)
        want = {}
        for rows in batches:
            for k, n, last, xg in rows:
                cur = want.get(k, (0, None, None))
                lasts = [v for v in (cur[1], last) if v is not None]
                xgs = [v for v in (cur[2], xg) if v is not None]
                want[k] = (cur[0] + n, max(lasts) if lasts else None, sum(xgs) if xgs else None)
        got = {r.key: (r.n, r.last, r.xg) for r in log.current(spark).collect()}
        assert set(got) == set(want)
        for k, (n, last, xg) in want.items():
            assert got[k][:2] == (n, last)
            assert (got[k][2] is None) == (xg is None)
            if xg is not None:
                assert abs(got[k][2] - xg) < 1e-9
        assert log.current(spark).columns == ["key", "n", "last", "xg"]
