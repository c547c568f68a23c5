"""Secret scans: pattern spans against a plain scan, and tags against decoding whole texts."""

import re

import numpy as np

from setpiece.llm import secrets


def test_tags_equal_decoding_of_whole_texts():
    random = np.random.default_rng(3)
    for trial in range(300):
        field = secrets.SecretField()
        field.step += random.normal(0, 2, (3, 3))
        field.step[0, 2] = -1e4
        first = np.concatenate([[0], np.cumsum(random.integers(0, 12, 6))])
        odds = random.normal(0, 2, (first[-1], 3)) + [random.integers(0, 6), 0, 0]
        expected = []
        for a, b in zip(first[:-1], first[1:]):
            if a == b:
                continue
            outside = np.array([[0, -1e4, -1e4]])
            tags = field.tags(np.concatenate([outside, odds[a:b], outside]))[1:-1]
            for t in np.flatnonzero(tags == 1):
                last = t
                while last + 1 < len(tags) and tags[last + 1] == 2:
                    last += 1
                expected.append((a + t, a + last))
        assert list(zip(*(x.tolist() for x in field.spans(odds, first)))) == expected


def test_pattern_spans_equal_a_plain_scan(spark):
    # Made-up credentials and near misses.
    texts = ["password=abcdef12 Token : 'xyz.123-_' secret=short pass", "\u017fecret=abcdef12 to\u212aen=abcdef12 api_key: AAAAAA", None, "",
             "AKIA" + "A1" * 8 + " AKIA123 " + "0f" * 12 + "g" + "0f" * 11, "é token=AKIA" + "Z9" * 9 + " " + "a1" * 20, "x " * 30_000 + "passwd=" + "q" * 9]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(0, texts[0], None, None), (None, texts[0], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, start int").repartition(2)
    field = secrets.SecretField().fit([])
    found = secrets.find_secrets(docs, field).collect()
    assert len(found) == len(rows)
    word = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    for r in found:
        text = (texts[r.doc_id] if r.doc_id is not None else texts[0]) or ""
        spans = [(m.start(), 0, m.end()) for m in re.finditer(word + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [(s.start, s.end, s.kind) for s in r.spans] == [(a, b, ["assign", "access", "hex"][k]) for a, k, b in sorted(spans)]
    assert secrets.find_secrets(docs.where("false"), secrets.train_field(docs.where("false"))).count() == 0
