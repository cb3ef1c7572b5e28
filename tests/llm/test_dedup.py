import hashlib
import random

import numpy as np
import pandas as pd
import pytest

from fitspark.llm import embedding_dedup, line_dedup, simhash, substring_dedup
from fitspark.llm.common import components

SCHEMA = "doc_id long, text string"


def words(n, rng, alphabet="abcdefghijklmnop"):
    return " ".join(rng.choice(alphabet) for _ in range(n))


def test_components_of_a_chain_a_star_and_a_pair(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (-3, 5), (5, -3)], "a long, b long")
    got = dict(map(tuple, components(edges).collect()))
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 160)}, 5: -3, -3: -3}
    assert components(edges.limit(0)).count() == 0


def brute_lines(rows, least):
    gone, seen, exact = {}, [], set()
    for doc, text in sorted(rows):
        for k, line in enumerate(text.split("\n")):
            w = line.split()
            if tuple(w) in exact:
                gone.setdefault(doc, set()).add(k)
            exact.add(tuple(w))
            if len(w) < least:
                continue
            near = lambda a, b: a == b or any(a[:i] + a[i + 1 :] in (b, b[:i] + b[i + 1 :]) for i in range(len(a))) or any(
                b[:i] + b[i + 1 :] == a for i in range(len(b))
            )
            if any(near(w, v) for v in seen):
                gone.setdefault(doc, set()).add(k)
            seen.append(w)
    return {d: "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone.get(d, ())) for d, t in rows}


def test_lines_within_one_word_of_an_earlier_line_go(spark):
    rng = random.Random(1)
    base = [words(rng.randrange(1, 9), rng, "abc") for _ in range(60)]
    rows = [(i, "\n".join(rng.choice(base) for _ in range(rng.randrange(1, 6)))) for i in range(60)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(df, min_words=3).collect()}
    assert got == brute_lines(rows, 3)


def test_short_and_unspaced_lines_go_if_repeated(spark):
    rows = [(1, "All rights reserved.\n---\n}\n今天天气很好我们去公园"), (2, "All  rights reserved.\n---\n}\nAll rights waived."),
            (3, "今天天气很好我们去公园\n明年春天他想学游泳和画画"), (4, "今天天气很好他们去公园\nContents"), (5, "Contents\nchapter 7")]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: rows[0][1], 2: "---\n}\nAll rights waived.", 3: "明年春天他想学游泳和画画", 4: "Contents", 5: "chapter 7"}


def test_lines_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "one two three four five"), (3, "one two three four five"), (None, "x y z u v"),
            (4, "x y z u v\n\nx y z u w"), (5, "one two three four five " * 5000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", words int")
    got = sorted(((r.doc_id, r.text, r.words) for r in line_dedup.dedup_lines(df).collect()), key=str)
    want = [(1, None, 1), (2, "", 1), rows[2] + (1,), rows[3] + (1,), (None, "x y z u v", 1), (4, "", 1), rows[6] + (1,)]
    assert got == sorted(want, key=str)
    assert line_dedup.dedup_lines(df.limit(0)).count() == 0
    again = line_dedup.dedup_lines(line_dedup.dedup_lines(df))
    assert again.columns == [*df.columns, "lines_removed"] and {r.lines_removed for r in again.collect()} == {0}


def test_fingerprint_follows_its_definition():
    xxhash = pytest.importorskip("xxhash")
    text = "The  quick\tBROWN É fox\njumps"
    tokens = ["the", "quick", "brown", "É", "fox", "jumps"]
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i : i + 4]).encode(), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_grid_gets_finer_with_the_corpus():
    groups = [simhash.grid_groups(10**n, 4) for n in range(4, 13)]
    assert groups == sorted(groups) and groups[0] == 7 and groups[-1] > 10


@pytest.mark.parametrize("groups", [7, 12])
def test_near_fingerprints_are_all_found(spark, groups):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(80)} | {0, 2**64 - 1}
    for v in list(values):
        for _ in range(4):
            for bit in rng.sample(range(64), rng.randrange(1, 7)):
                v ^= 1 << bit
            values.add(v)
    signed = sorted(int(np.uint64(v).view(np.int64)) for v in values)
    pairs = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), groups=groups)
    want = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    got = [tuple(r) for r in pairs.collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_cells_of_fingerprints_are_not_sent_to_every_task(spark):
    # Every fingerprint is in 35 cells, which a plan by the size of this small table overlooks.
    pairs = simhash.near_pairs(spark.range(1000).selectExpr("xxhash64(id) as fingerprint"))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_near_documents_share_a_component(spark):
    rng = random.Random(3)
    text = words(400, rng)
    rows = [(9, text), (4, text), (4, text), (6, text + " z"), (7, words(400, rng)), (2, None), (3, ""), (None, text)]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA + ", component int")
    got = sorted((r.id is None, r.id, r.component) for r in simhash.near_duplicates(df).collect() if r.id != 6)
    assert got == sorted([(False, 9, 4), (False, 4, 4), (False, 4, 4), (False, 7, 7), (False, 2, 2), (False, 3, 2), (True, None, 4)])
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def brute_passages(rows, window):
    first = {}
    split = {d: (t or "").split() for d, t in rows}
    for d in sorted(split):
        for k in range(len(split[d]) - window + 1):
            first.setdefault(tuple(split[d][k : k + window]), d)
    out = {}
    for d, w in split.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < d:
                gone.update(range(k, k + window))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[d] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_match_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = [(i, words(rng.choice([0, 5, 13, 14, 60]), rng, rng.choice(["a", "ab", "abcdefgh"]))) for i in range(150)]
    for i in range(150, 250):
        mixed = rng.choice(rows)[1].split() + rng.choice(rows)[1].split()
        rows.append((i, " ".join(mixed[rng.randrange(15) :])))
    rows.append((999, None))
    got = {r.id: tuple(r)[1:] for r in substring_dedup.dedup_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_passages(rows, 13)


def test_very_common_passages_match_brute_force(spark):
    rng = random.Random(3)
    common = [words(n, rng) for n in (13, 20, 90)]
    rows = []
    for i in rng.sample(range(-2000, 2000), 3000):
        shared = common[rng.randrange(3)].split()
        cut = shared[rng.choice([0, 0, 0, 4]) :]
        rows.append((i, " ".join([words(rng.randrange(9), rng), *(cut if rng.random() < 0.7 else []), words(rng.randrange(9), rng)])))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = substring_dedup.common_names(docs.selectExpr("doc_id id", "text"), len(rows), 13)
    assert len(found.names) > 50
    got = {r.id: tuple(r)[1:] for r in substring_dedup.dedup_passages(docs).collect()}
    want = brute_passages(rows, 13)
    assert {i: g[:3] for i, g in got.items()} == {i: w[:3] for i, w in want.items()}


def test_passages_of_odd_rows(spark):
    rng = random.Random(4)
    text = words(40, rng)
    rows = [(None, text, 1), (1, text, 1), (1, text, 1), (2, text + " end", 1), (2, "other", 1)]
    df = spark.createDataFrame(rows, SCHEMA + ", symbol int")
    got = sorted(((r.id, r.n_removed) for r in substring_dedup.dedup_passages(df).collect()), key=str)
    assert got == sorted([(None, 0), (1, 0), (1, 0), (2, 40), (2, 0)], key=str)
    assert substring_dedup.dedup_passages(df.limit(0)).count() == 0


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 8))
    x = centres[rng.integers(0, 12, 300)] + rng.standard_normal((300, 8)) * rng.choice([0.05, 0.2, 1], (300, 1))
    x[50:60] = x[3]
    rows = [(i, [float(v) for v in row], 0) for i, row in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 0), (903, [None] + [1.0] * 7, 0), (904, [], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cell int")
    got = {r.id: (r.n_links, r.component, r.kept) for r in embedding_dedup.near_duplicates(df).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(300)
    for _ in range(300):
        label = np.where(linked, label, 300).min(1)
    want = {i: (int(linked[i].sum()) - 1, int(label[i]), int(label[i]) == i) for i in range(300)}
    assert got == want | {i: (0, i, True) for i, *_ in odd}
    assert embedding_dedup.near_duplicates(df.limit(0)).count() == 0


def test_vector_links_match_brute_force_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "COSINES", 100)
    x = np.random.default_rng(8).standard_normal((40, 8))
    a, b = x[:25] / np.linalg.norm(x[:25], axis=1, keepdims=True), x / np.linalg.norm(x, axis=1, keepdims=True)
    parts = list(embedding_dedup._linked(a, b, 0.1))
    assert len(parts) > 5 and max(len(r) for r, _ in parts) <= 100
    assert sorted(p for r, c in parts for p in zip(r, c)) == sorted(zip(*np.nonzero(a @ b.T >= 0.1)))


def test_vectors_are_handed_on_in_bounded_parts():
    rows = pd.DataFrame({"id": range(20_000)})
    parts = list(embedding_dedup._slices([rows, rows[:0]], 500))
    assert max(map(len, parts)) * 500 <= embedding_dedup.VISITS and pd.concat(parts).equals(rows)


def test_dual_traversal_keeps_every_link():
    rng = np.random.default_rng(6)
    x = rng.standard_normal((20, 5))[rng.integers(0, 20, 600)] + rng.standard_normal((600, 5)) * 0.03
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    seen = np.zeros((600, 600), int)
    for i, j in embedding_dedup.dual_traversal(x, x, 0.95):
        seen[np.ix_(i, j)] += 1
    assert seen.max() == 1 and seen[x @ x.T >= 0.95].all() and seen.mean() < 0.8


@pytest.mark.parametrize("first", [0, 10**17, 4 * 10**18])
def test_a_chain_of_vectors_is_one_group_whatever_its_ids(spark, first):
    angles = np.random.default_rng(2).permutation(60) * 0.1  # neighbours link, and the chain doesn't close
    rows = [(first + 7 * i, [float(np.cos(a)), float(np.sin(a)), float(a)]) for i, a in enumerate(angles)]
    rows.append((5, [1.0, 0.0]))  # another length
    got = {r.id: r.component for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {i: 5 if i == 5 else first for i, _ in rows}
