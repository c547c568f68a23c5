"""Periodic runs against a plain scan of all periods."""

import hashlib
from fractions import Fraction

import numpy as np
import pytest

from setpiece.llm import periodic

SCHEMA = "doc_id long, text string, runs string, collapsed string"


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            # A stretch with a smaller period is counted there.
            if length >= max(24, 3 * q) and not any(
                    all(words[x] == words[x + p] for x in range(i, i + length - p)) for p in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    random = np.random.default_rng(3)
    some = lambda n, of: [f"w{x}" for x in random.integers(0, of, n)]
    texts = [" ".join(some(n, of)) for n, of in [(200, 2), (150, 3), (400, 40), (23, 1), (24, 1), (25, 1)]]
    for period, times, rest in [(1, 30, 0), (2, 12, 1), (7, 4, 3), (8, 3, 0), (9, 3, 2), (16, 3, 0), (17, 5, 16), (40, 3, 5), (33, 2, 32)]:
        unit = some(period, 1000)
        texts.append(" ".join(some(30, 50) + unit * times + unit[:rest] + some(30, 50)))
    inner = ["a"] * 30 + ["b"] + ["a"] * 29 + ["c"]
    texts += [" ".join(inner * 4), "\n".join(inner * 3) + "\t", " ".join(["x", "y"] * 20 + ["y", "x"] * 20 + ["é"] * 25)]
    return texts + [None, "", " \n", "one", texts[0], "z " * 9000, " ".join(some(9000, 12))[:20000]]


def test_runs_equal_a_scan_of_all_periods(spark):
    texts = made_up_texts()
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(None, texts[1], None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.doc_id: r for r in periodic.find_runs(docs).collect()}
    digests = {r.doc_id: r for r in periodic.run_digests(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        words = (text or "").split()
        runs = [(0, len(words), 1)] if set(words) == {"z"} else plain_runs(words) if len(words) < 1000 else None
        mine = [tuple(r) for r in got[i].runs]
        assert got[i].n_words == len(words) and (runs is None or mine == runs)
        dropped = {x for start, length, period in mine for x in range(start + period, start + length)}
        kept = " ".join(w for x, w in enumerate(words) if x not in dropped)
        assert got[i].collapsed == kept and digests[i].collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in mine)
        assert digests[i].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        best = min(mine, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        assert (digests[i].start, digests[i].length, digests[i].period) == best and digests[i].n_runs == len(mine)
    assert periodic.find_runs(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("letters", [2, 3])
def test_runs_of_many_short_texts(letters):
    random = np.random.default_rng(letters)
    for _ in range(300):
        unit = random.integers(0, letters, random.integers(1, 14))
        words = np.concatenate([random.integers(0, letters, random.integers(0, 9)), np.tile(unit, random.integers(2, 9)),
                                random.integers(0, letters, random.integers(0, 9))])
        at, segment = periodic.surviving(words, np.zeros(len(words), np.int64))
        start, length, period = periodic.lag_runs(words.astype(np.uint64)[at], segment)
        mine = sorted(zip(at[start].tolist(), length.tolist(), period.tolist()), key=lambda r: (r[0], r[2]))
        assert mine == plain_runs(words.tolist())
