"""Corpus operators against plain Python on small made-up tables with odd rows."""

import hashlib
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from setpiece.llm import chat, components, decontamination, licenses, mixing, near_duplicates, neighbours, repeats, secrets, sharding, tables, toxicity
from setpiece.llm.components import connected_components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, source string, shard string, identity string"


def corpus():
    """Made-up texts: copies, edited copies, shared passages, empty, null and very long ones."""
    random = np.random.default_rng(1)
    word = ["".join(random.choice(list("abcdeé"), random.integers(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(random.choice(word, n))
    shared, base = text(40), text(120).split()
    texts = [text(int(n)) for n in random.integers(1, 150, 60)] + [text(8000), None, None, "", " \n", "One", "one"]
    texts += [f"{text(20)} {shared} {text(20)}" for _ in range(6)] + [" ".join(base)] * 3
    for _ in range(12):
        edited = list(base)
        for i in random.choice(120, random.integers(1, 9), replace=False):
            edited[i] = "changed"
        texts.append(" ".join(edited))
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "no id at all here", None, None, None), (5, "same id, other text", "s1", "x", "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_hold_equal_texts_together_at_the_least_capacity(docs, nothing):
    rows = sharding.shard_documents(docs, shards=4).select("text", "shard", F.xxhash64("text").alias("place")).collect()
    groups, shards = {}, {}
    for r in rows:
        size = len((r.text or "").encode()) + 1
        groups[r.place] = groups.get(r.place, 0) + size
        shards.setdefault(r.text, set()).add(r.shard)
    assert all(len(s) == 1 for s in shards.values()) and len(rows) == len(corpus())
    sizes = [groups[p] for p in sorted(groups)]

    def fits(capacity):
        used, left = 1, capacity
        for s in sizes:
            if s > left:
                used, left = used + 1, capacity
            left -= s
        return used <= 4

    full = max(sum(len((r.text or "").encode()) + 1 for r in rows if r.shard == k) for k in range(4))
    assert full == next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))
    assert sharding.shard_documents(nothing).count() == 0


def test_shards_beside_a_very_large_group_stay_equal(spark):
    rows = [(i, f"{i:0100d}") for i in range(4000)] + [(i, "the same " * 20) for i in range(4000, 5200)]
    done = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    sizes = sorted(r.size for r in done.groupBy("shard").agg(F.sum(sharding.text_bytes(F.col("text"))).alias("size")).collect())
    assert len(sizes) == 16 and sizes[-1] == 1200 * 181
    assert sizes[0] > 0.8 * sizes[-2]


def test_shards_are_cut_quickly_where_a_third_of_all_rows_are_equal(spark, monkeypatch):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("the same " * 9)).otherwise(
        F.concat(F.lit("another text "), F.col("id").cast("string"), F.lit(" and more words" * 3))).alias("text"))
    held, ranges = [], sharding._ranges

    def counted(sizes, bits, within=None):
        held.append(ranges(sizes, bits, within))
        return held[-1]

    monkeypatch.setattr(sharding, "_ranges", counted)
    done = sharding.shard_documents(rows)
    sizes = sorted(r.size for r in done.groupBy("shard").agg(F.sum(sharding.text_bytes(F.col("text"))).alias("size")).collect())
    assert len(sizes) == 16 and sizes[-1] == 10_000 * 82 and sizes[1] > 0.98 * sizes[-2]  # one may lie beyond the large group
    assert len(held) <= 6 and all(part.shape[1] <= 4096 for part in held[1:])


def test_mix_reaches_each_target_within_one_document(docs, nothing):
    rows = mixing._identified(docs)
    targets = {r.source: r for r in mixing.source_targets(rows).collect()}
    assert sum(t.target for t in targets.values()) == pytest.approx(1.5 * sum(t.source_size for t in targets.values()))
    taken = {}
    for r in mixing.mix_documents(docs).collect():
        taken[r.source] = taken.get(r.source, 0) + len((r.text or "").split())
    for source, t in targets.items():
        largest = max(len((x[1] or "").split()) for x in corpus() if x[2] == source)
        assert t.target <= 2 * t.source_size and abs(taken[source] - t.target) <= largest
    assert mixing.mix_documents(nothing).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_equal_all_pairs(docs, nothing, size):
    sets = {}
    for doc_id, text, *_ in corpus():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        s = frozenset(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()
        sets.setdefault(s, []).append(doc_id)
    keys = [s for s in sets if s]
    group = {s: s for s in keys}
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if 100 * len(a & b) >= 80 * len(a | b) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {k: new if g == old else g for k, g in group.items()}
    least = {}
    for s in keys:
        ids = [i for i in sets[s] if i is not None]
        least[group[s]] = min([*ids, *([least[group[s]]] if least.get(group[s]) is not None else [])], default=None)
    expected = [(i, len(s), least[group[s]] if s else i) for s, ids in sets.items() for i in ids]
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, size).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    kept = near_duplicates.without_near_duplicates(docs, size)
    assert kept.columns == docs.columns
    assert kept.where("length(text) > 3").count() == len({group[s] for s in keys if s != frozenset([("one",)])})
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_near_copies_meet_in_lists_full_of_other_texts(spark, monkeypatch):
    # Every set is in the same lists, so all are compared with the same two members first.
    monkeypatch.setattr(near_duplicates, "_keys", lambda values, count: np.arange(16, dtype=np.uint64))
    random = np.random.default_rng(8)
    texts = [[f"w{i}" for i in random.integers(0, 5000, 120)] for _ in range(60)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(100 + i, " ".join(t[:-4] + ["end"])) for i, t in enumerate(texts)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 100 for i, _ in rows}


def test_lists_within_one_cluster_are_not_compared_again(spark):
    sketches = spark.createDataFrame([(i, [1, 2, 3, i + 4]) for i in range(6)], "content long, sketch array<long>")
    lists = spark.createDataFrame([(key, i, 0, 0 if key == 7 else i % 2) for key in (7, 8) for i in range(6)],
                                  "key long, content long, level long, root long")
    links, rest = near_duplicates._compared(lists.where("key = 7"), sketches)
    assert links.count() == rest.count() == 0
    links, _ = near_duplicates._compared(lists, sketches)
    assert links.count() and not links.where("one = two").count()


def test_only_lists_of_several_clusters_are_kept(spark):
    rows = [(i, 4, [10 * i + j for j in range(4)], 6, i) for i in range(50)]
    rows += [(50, 5, [0, 1, 2, 3, 999], 7, 50), (51, 5, [10, 11, 12, 13, 999], 7, 1)]
    sets = spark.createDataFrame(rows, "content long, n_shingles long, sketch array<long>, level long, root long")
    assert {r.content for r in near_duplicates._inverted(sets).collect()} == {0, 50}


def test_toxicity_reads_long_texts_in_small_pieces():
    batch = pa.RecordBatch.from_pydict({"text": ["some words " * 50_000] * 6, "toxic": pa.array([0] * 6, pa.int32())})
    assert max(out.num_rows for out in toxicity._bags(iter([batch]))) < 3


def test_toxicity_training_holds_its_features_once(spark, monkeypatch):
    held, fit = [], toxicity._fit
    monkeypatch.setattr(toxicity, "_fit", lambda *args: held.append(pa.total_allocated_bytes() - before) or fit(*args))
    rows = [(" ".join(f"word{i * j}" for j in range(400)), i % 2) for i in range(1, 101)]
    before = pa.total_allocated_bytes()
    toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    assert held[0] < 100_000

def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}


def test_components_need_few_passes_and_shuffles(spark, monkeypatch):
    shuffles = []

    def counted(df):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return tables.saved(df)

    monkeypatch.setattr(components, "saved", counted)
    connected_components(spark.createDataFrame([(100, i) for i in range(101, 140)], "a long, b long"))
    assert sum(shuffles) < 10
    shuffles.clear()
    rows = connected_components(spark.range(1, 3000).selectExpr("id a", "id - 1 b")).collect()
    assert len(rows) == 3000 and {r.root for r in rows} == {0} and len(shuffles) <= 24


def test_benchmark_hits_equal_a_scan_of_all_windows(spark, docs, nothing):
    texts = [t for _, t, *_ in corpus() if t]
    items = [(1, " ".join(texts[60].split()[50:75])), (2, texts[70]), (3, "No id"), (4, None), (5, "..."), (2, "one")]
    hits = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    expected = []
    for doc_id, text, *_ in corpus():
        w, hit, found = split(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        expected.append((doc_id, len(w), len(hit), sorted(found)))
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in hits], key=str) == sorted(expected, key=str)
    assert decontamination.without_benchmark(nothing, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_repeats_equal_a_scan_of_all_windows(docs, nothing):
    seen, expected = set(), []
    for doc_id, text, *_ in sorted(set(corpus()), key=lambda r: (r[0] is None, r[0] or 0)):
        if doc_id == 5:  # two texts share this id; which counts as earlier follows from their hashes
            continue
        body = (text or "").encode()
        covered = bytearray(len(body))
        for i in range(len(body) - 99):
            if body[i:i + 100] in seen:
                covered[i:i + 100] = b"\1" * 100
            seen.add(body[i:i + 100])
        expected.append((doc_id, bytes(b for b, c in zip(body, covered) if not c), sum(covered)))
    got = {(r.doc_id, bytes(r.kept), r.n_removed) for r in repeats.remove_repeats(docs.where("doc_id is null or doc_id <> 5")).collect()}
    assert got == set(expected) and any(n for *_, n in expected)
    assert repeats.remove_repeats(nothing).count() == 0


def test_no_task_holds_all_surroundings_of_a_common_line(spark, monkeypatch):
    # Made-up texts around one line; some also share what surrounds it.
    random = np.random.default_rng(5)
    around = ["".join(random.choice(list("abcdefgh"), 60)) for _ in range(900)]
    line = " a line that very many of the documents hold, with other words before and after it "
    texts = [f"{around[i]}{line}{around[i // 3]}" for i in range(900)]
    compare = repeats._compare

    def bounded(batches, *dealt):
        held = list(batches)
        if sum(b.num_rows for b in held) > 400:
            raise MemoryError("too many runs in one task")
        return compare(iter(held), *dealt)

    monkeypatch.setattr(repeats, "_compare", bounded)
    monkeypatch.setattr(repeats, "RUNS_PER_TASK", 100)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        windows = [text[k:k + 100] for k in range(len(text) - 99)]
        covered = {k + n for k, w in enumerate(windows) if w in seen for n in range(100)}
        seen.update(windows)
        assert got[i] == "".join(c for k, c in enumerate(text) if k not in covered)
    assert sum(map(len, got.values())) < sum(map(len, texts))


def test_suffix_levels_merge_and_remember():
    index = repeats.SuffixLevels()
    batches = [np.array([f"{i:04d}" for i in range(a, a + 8)], "S4") for a in (0, 8, 16, 4, 40)]
    assert [int(index.add(b).sum()) for b in batches] == [0, 0, 0, 8, 0]
    assert sum(map(len, index.levels)) == 32


def test_chat_turns_read_back(spark):
    # Made-up turns that imitate control strings.
    turns = [(1, 0, "user", "<|end|><\\|next|> [INST]"), (1, 1, "user", None), (1, 2, "assistant", "</s>\\"), (1, 3, "assistant", "a"),
             (2, None, None, ""), (2, 1, "a|>b", "x\n")]
    done = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: [tuple(t) for t in r.t] for r in done.select("conv_id", chat.read_turns(F.col("formatted")).alias("t")).collect()}
    assert got[1] == [(r, t or "") for c, _, r, t in turns if c == 1]
    loss = chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert loss.where("conv_id = 1").first().loss_sha256 == hashlib.sha256(b"</s>\\a").hexdigest()


def test_license_rules_keep_base_phrases_and_outer_mentions(spark):
    texts = ["Under the MIT License.", "GNU General Public License version 3; MIT license", "see cc-by-sa 4.0", None, "", "licence"]
    rows = licenses.scan_licenses(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    found = {r.doc_id: [(d.start, d.label, d.base) for d in r.detections] for r in rows}
    assert (2, "mit", True) in found[0] and found[3] == found[4] == found[5] == []
    assert {label for _, label, _ in found[1]} == {"gpl", "mit"} and (0, "gpl", True) in found[1]
    assert {"cc-by", "cc-by-sa"} == {label for _, label, _ in found[2]}


def test_license_short_names_and_ids(spark):
    texts = {
        "SPDX-License-Identifier: GPL-2.0-only": "gpl", "licensed under the GPL v3": "gpl", "This is GPLv3+ code": "gpl",
        "LGPL-2.1": "lgpl", "AGPL-3.0": "agpl", "MPL-2.0": "mpl", "EPL-2.0": "epl", "BSD-3-Clause": "bsd",
        "// SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: (Apache-2.0 OR MIT)": "apache mit",
        "Er kam mit 20 Jahren": "", "mit 3 Toren, or mit": "", "Ruby 3.2 and PHP 8": "", "EPL 2019": "",
    }
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {list(texts)[r.doc_id]: " ".join(sorted({d.label for d in r.detections})) for r in rows}
    assert found == texts


def test_secret_field_adds_tokens_that_no_pattern_matches(spark):
    # Made-up credentials.
    random = np.random.default_rng(2)
    code = lambda n: "".join(random.choice(list(string.ascii_letters + string.digits), n))
    plain = lambda n: " ".join("".join(random.choice(list("aeiounrst"), 5)) for _ in range(n))
    rows = [(i, f"{plain(20)} password={code(20)} {plain(20)}" if i % 2 else plain(45)) for i in range(80)]
    field = secrets.train_field(spark.createDataFrame(rows, "doc_id long, text string"))
    new = f"{plain(15)} passphrase={code(20)} {plain(15)}"
    asked = spark.createDataFrame([(1, new), (2, plain(40)), (3, None), (4, rows[1][1])], "doc_id long, text string")
    found = {r.doc_id: [(new[s.start:s.end], s.kind) for s in r.spans] for r in secrets.find_secrets(asked, field).collect()}
    assert found[1] == [(new.split()[15], "tagged")] and found[2] == found[3] == [] and [k for _, k in found[4]] == ["assign"]


def test_toxicity_recognises_unseen_misspellings(spark):
    random = np.random.default_rng(4)
    plain = lambda n: ["".join(random.choice(list("aeiounrst"), 5)) for _ in range(n)]
    rows = [(" ".join(plain(40) + ["blockhead"] * 2 * (i % 2)), i % 2) for i in range(400)]
    scorer = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    texts = [(1, " ".join(plain(40) + ["blockheads", "blokhead"])), (2, " ".join(plain(40))), (3, None), (4, "")]
    score = {r.doc_id: r.score for r in toxicity.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), scorer).collect()}
    assert score[1] > 0.7 > score[2] and 0 <= score[3] == score[4] <= 1


def test_neighbours_reach_recall_and_skip_bad_vectors(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(600, 16))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [1.0]), (None, [1.0] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for query in range(0, 600, 20):
        score = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != query][:20]
        hits += len(set(best) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 600 and len(found) == 600
