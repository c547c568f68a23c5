"""Collocations against plain counting."""

import re
import string
from collections import Counter

import numpy as np
import pytest

from setpiece.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, a long"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def made_up_rows():
    random = np.random.default_rng(12)
    vocabulary = [f"w{i}" for i in range(12)] + ["É", "a\x01", "a", "Über", " x"]
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    fixed = ["New  York City", "new york", "one two three four", "In Spite\tof"]
    rows = []
    for i in range(260):
        tokens = [str(w) for w in random.choice(vocabulary, random.integers(0, 60), p=weights / weights.sum())]
        for _ in range(random.integers(0, 3)):
            tokens.insert(random.integers(0, len(tokens) + 1), fixed[random.integers(0, 4)])
        text = "".join(t + str(random.choice([" ", " ", " ", " ", ", ", ". ", "\n", "!"])) for t in tokens)
        rows.append((i, text, ["en", None, "de", "und"][i % 4], "clash", 1))
    return rows + [(900, None, "en", None, None), (901, "", "xx", None, None), (902, "ha " * 5000, "en", None, None), rows[0], (None, "only", None, None, None)]


def expected(rows, least):
    counts, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            for n in range(1, 5):
                counts.update((lang, tuple(w[i:i + n])) for i in range(len(w) - n + 1))
    chosen = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    out = set()
    for (lang, w), a in chosen.items():
        if any(l == lang and len(v) > len(w) and 100 * b >= 80 * a and any(v[i:i + len(w)] == w for i in range(len(v)))
               for (l, v), b in chosen.items()):
            continue
        cuts = [(2_000_000 * a // (l + r), k, l, r) for k in range(1, len(w))
                for l, r in [(counts[lang, w[:k]], counts[lang, w[k:]])]]
        score, _, l, r = min(cuts)
        out.add((lang, " ".join(w), a, l, r, total[lang], score))
    return out


@pytest.mark.parametrize("rows_per_task", [3, 200_000])
def test_collocations_equal_plain_counts(spark, rows_per_task):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = [tuple(r) for r in phrases.collocations(docs, rows_per_task=rows_per_task).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 30)
    assert {"new york city", "one two three four", "in spite of"} <= {r[1] for r in got}


def test_ranks_follow_score_occurrences_and_phrase(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = [(r.lang, r["rank"], r.phrase) for r in phrases.top_collocations(docs, 5).collect()]
    by_lang = {}
    for lang, phrase, a, _, _, _, score in expected(rows, 30):
        by_lang.setdefault(lang, []).append((-score, -a, phrase.encode(), phrase))
    assert sorted(got) == sorted((lang, i, p[3]) for lang, found in by_lang.items() for i, p in enumerate(sorted(found)[:5], 1))
    assert phrases.top_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
