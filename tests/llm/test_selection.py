import os
import random
import re
import zlib

import numpy as np
import pytest

from pyspark.sql import functions as F

from fitspark.llm import language_id, mixing, nearest, packing, secret_scan, sharding
from fitspark.llm.jobs import LIMITS

SCHEMA = "doc_id long, text string, source string, lang string"


def test_spans_match_a_plain_scan(spark):
    # All credentials here are made up for the test.
    rng = random.Random(1)
    bits = ["é", " ", "\n", "password", "PASSWD", "token", "api_key", "=", ": ", '"', "abc", "AKIA", "ABCD1234", "0123456789abcdef", "x", "secret:"]
    texts = ["".join(rng.choice(bits) for _ in range(60)) for _ in range(60)] + [None, ""]
    df = spark.createDataFrame([(i, t, "s", "en") for i, t in enumerate(texts)], SCHEMA)
    got = {r.id: [(s.start, s.kind, s.end) for s in r.base] for r in secret_scan.secrets(df).collect()}
    for i, text in enumerate(texts):
        want = [
            (m.start(), kind, m.end())
            for kind, (pattern, group, least) in enumerate([(secret_scan.ASSIGN, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)])
            for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least
        ]
        assert got[i] == sorted(want)


def test_digest_counts_every_kind(spark):
    # All credentials here are made up for the test.
    key, run = "AKIA" + "ABCD1234" * 2, "0123456789abcdef" * 2
    rows = [(1, f"{key} {key}", "s", "en"), (2, f"token={run} {key}", "s", "en"), (3, f"{run} {run} password=abcdef", "s", "en"), (4, None, "s", "en")]
    found = secret_scan.secret_digest(secret_scan.secrets(spark.createDataFrame(rows, SCHEMA)))
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in found.collect()}
    assert got == {1: (0, 2, 0), 2: (1, 1, 1), 3: (1, 0, 2), 4: (0, 0, 0)}


def test_positions_stay_right_over_thousands_of_matches(spark):
    text = "é token=abcdef1 " * 3001  # made up for the test
    found = secret_scan.secrets(spark.createDataFrame([(1, text, "s", "en")], SCHEMA)).first().base
    assert [(s.start, s.end) for s in found] == [(16 * i + 2, 16 * i + 15) for i in range(3001)]


def test_ownership_parts_examples_from_live_values(spark):
    # Made-up credentials: one that everybody copied, one that a single owner holds.
    example, live = "EXAMPLE0KEY0from0the0manual", "Zq9-unique-value-77-of-one"
    rows = [(i, f"see {example} here", f"s{i}", "en") for i in range(4)] + [(9, f"use {live} now", "s9", "en"), (9, None, None, None)]
    found = secret_scan.secret_digest(secret_scan.secrets(spark.createDataFrame(rows, SCHEMA)))
    got = sorted((r.doc_id, r.spans, r.n_live) for r in found.collect())
    assert got == [(0, "", 0), (1, "", 0), (2, "", 0), (3, "", 0), (9, "", 0), (9, f"token:4:{4 + len(live)}", 1)]


def test_copies_of_a_live_value_stay_live_until_many_hold_it(spark):
    # Made-up credentials: one in two sources, one in many documents of a single source.
    live, example = "Zq9-unique-value-77-of-two", "EXAMPLE0KEY0from0the0manual"
    rows = [(i, f"use {live} now", f"s{i}", "en") for i in range(2)] + [(i, f"see {example} here", "s0", "en") for i in range(10, 30)]
    found = secret_scan.secret_digest(secret_scan.secrets(spark.createDataFrame(rows, SCHEMA)))
    got = {r.doc_id: (r.spans, r.n_live, r.n_examples) for r in found.collect()}
    assert got == {i: (f"token:4:{4 + len(live)}", 1, 0) if i < 2 else ("", 0, 1) for i, *_ in rows}


def test_shards_are_balanced_whole_and_numbered(spark):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randrange(2000), f"s{rng.randrange(9) if i % 3 else 0}", None) for i in range(3000)]
    rows += [(5000 + i, "copy " * 60, "s0", "en") for i in range(1500)] + [(None, None, None, None), (7, "", "a", "b")]
    out = sharding.shard(spark.createDataFrame(rows, SCHEMA), 16).toPandas()
    by = out.groupby("shard")
    sizes = by["size"].sum()
    assert len(out) == len(rows) and list(sizes.index) == list(range(16))
    assert sizes.max() < 1.1 * sizes.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in by["slot"])
    assert sharding.shard(spark.createDataFrame(rows[:3], SCHEMA), 16).count() == 3
    assert sharding.shard(spark.createDataFrame([], SCHEMA), 16).count() == 0


def test_equal_texts_stay_together_if_a_shard_has_room(spark):
    texts = [("a" * 99, 700), ("b" * 99, 300), ("c" * 99, 150), ("d" * 99, 2500)]  # a shard has about 735 of them
    rows = [text for text, n in texts for _ in range(n)] + [f"{i:099d}" for i in range(8110)]
    out = sharding.shard(spark.createDataFrame([(i, t, f"s{i % 7}", None) for i, t in enumerate(rows)], SCHEMA), 16).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() < 1.1 * sizes.min()
    shards_of = out.groupby("text_crc32")["shard"].nunique()
    assert [shards_of[zlib.crc32(t.encode())] for t, _ in texts[:3]] == [1, 1, 1]
    assert (shards_of > 1).sum() == 1 and sorted(out["id"]) == list(range(len(rows)))


def test_sweep_is_best_fit():
    rng = random.Random(3)
    for _ in range(30):
        lengths = [rng.choice([1, 2, 3, rng.randrange(1, 51), 50]) for _ in range(rng.randrange(200))]
        counts = {n: lengths.count(n) for n in set(lengths)}
        filled, ranks = {}, {n: [] for n in counts}
        for length, rank, number, first, offset, fit in packing.sweep(counts, 50):
            for i in range(number):
                ranks[length].append(rank + i)
                filled.setdefault(first + i // fit, []).append((offset + i % fit * length, length))
        assert all(r == list(range(counts[n])) for n, r in ranks.items())
        for spans in filled.values():
            end = 0
            for offset, length in sorted(spans):
                assert offset == end
                end += length
            assert end <= 50
        gaps = []  # best fit, one piece after the other
        for n in sorted(lengths, reverse=True):
            gap = min((g for g in gaps if g >= n), default=None)
            gaps.remove(gap) if gap else None
            gaps.append((gap or 50) - n)
        assert len(filled) == len(gaps)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizers")
def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Don't stop, it's  fine.", "a\x1cb c\x1fd", "İstanbul ΑΣ. x", "...wow!?! 12,5 a.b ., _. A.,B", "word, " * 3000, "Ångstrom 한국어."]
    rows = [(i % 7, t, None, None) for i, t in enumerate(texts)]
    out = packing.pack(spark.createDataFrame(rows, SCHEMA), path, capacity=512).collect()
    reference, want = Tokenizer.from_file(path), []
    for doc, text, *_ in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), 512)):
            part = ids[at : at + 512]
            want.append((doc, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted(tuple(r)[:5] for r in out) == sorted(want)
    assert packing.pack(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    vocabulary = {"en": "the of and that with have this from they which".split(), "xx": "zur mit und nicht eine auch wird sich dem noch".split()}
    text = lambda lang, n=60: " ".join(rng.choice(vocabulary[lang]) for _ in range(n))
    rows = [(i, text(lang), None, lang) for i in range(60) for lang in vocabulary]
    model = language_id.train(spark.createDataFrame(rows, SCHEMA), "text", "lang")
    assert model[0] == ["en", "xx"]
    new = [(1, text("en"), None, None), (2, text("xx", 30000), None, None), (3, None, None, None), (4, "12 | 7", None, None),
           (5, text("en", 200) + " " + text("xx", 100), None, None), (6, "", None, None)]
    df = spark.createDataFrame([(*r, 0.5) for r in new], SCHEMA + ", score double")
    got = {r.doc_id: r for r in language_id.identify(df, model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["en", "xx", "und", "und", "en", "und"]
    assert 0.5 < got[5].score < 0.8 and set(got[5].lang_shares) == {"en", "xx"} and set(got[1].lang_shares) == {"en"}
    assert language_id.identify(df.limit(0), model).count() == 0


def test_counts_of_ngrams_do_not_grow_with_the_partitions(spark):
    texts = spark.range(0, 20, 1, 20).selectExpr("'en' as lang", "'one and the same text' as text")
    counted = language_id.gram_counts(texts).collect()
    buckets = language_id.grams("one and the same text")[0]
    assert len(counted) <= language_id.PARTS * len(buckets)
    assert sum(r.n for r in counted) == 20 * language_id.grams("one and the same text")[1].sum()


def test_copies_of_a_text_train_once(spark):
    rows = [(i, f"the of and {i} that with", None, "en") for i in range(5)] + [(9, "zur mit und nicht", None, "xx")]
    copied = rows + [(i, rows[0][1], None, "en") for i in range(100, 400)]
    once, often = (language_id.train(spark.createDataFrame(r, SCHEMA), "text", "lang") for r in (rows, copied))
    assert once[0] == often[0] and np.array_equal(once[1], often[1])


def test_raking_meets_all_targets():
    cells = {("a", "x"): 70.0, ("a", "y"): 10.0, ("b", "x"): 15.0, ("b", "y"): 5.0}
    factors = mixing.rake(cells, [{"a": 0.5, "b": 0.5}, {"x": 0.6, "y": 0.4}])
    share = lambda d, k: sum(w * factors[c] for c, w in cells.items() if c[d] == k) / 100
    assert [round(share(0, "a"), 6), round(share(1, "x"), 6)] == [0.5, 0.6]


def test_mix_reaches_target_shares(spark):
    rows = [(i, "some words here " * 20, "big" if i % 3 else f"s{i % 50}", "en" if i % 5 else "de") for i in range(8000)]
    rows += [(None, None, None, None), (-1, "", "big", "en")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = mixing.mix(df, {"source": {"big": 0.4, "other": 0.6}, "lang": {"en": 0.7, "de": 0.3}}).toPandas()
    assert abs((out["source"] == "big").mean() - 0.4) < 0.03 and abs((out["lang"] == "de").mean() - 0.3) < 0.03
    assert mixing.mix(df.limit(0), {"source": {"other": 1.0}}).count() == 0


def test_only_a_source_above_the_limit_is_lowered(spark):
    text = "some words here " * 20
    even = spark.createDataFrame([(i, text, f"src{i % 20}", None if i % 9 else "xx") for i in range(2000)], SCHEMA)
    assert mixing.mix(even, mixing.limited(even, LIMITS)).count() == 2000
    hot = even.unionAll(spark.createDataFrame([(i, text, "hot", "en") for i in range(2000, 4000)], SCHEMA))
    out = mixing.mix(hot, mixing.limited(hot, LIMITS)).toPandas()
    assert (out["source"] != "hot").sum() == 2000 and abs((out["source"] == "hot").mean() - 0.25) < 0.03
    assert mixing.mix(even.limit(0), mixing.limited(even.limit(0), LIMITS)).count() == 0


def test_sources_languages_and_topics_are_held_together(spark):
    # The large source, language and topic overlap only in part, so each limit disturbs the others.
    prose, table = "some words here " * 20, "a|b |c | d \n" * 20
    rows = []
    for i in range(12000):
        hot = i % 5 < 2
        lang = "en" if i % 10 < 7 else "de" if hot else ("fr", None)[i % 2]
        rows.append((i, table if i % 7 < 2 or (hot and i % 11 == 0) else prose, "hot" if hot else f"s{i % 40}", lang))
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("topic", mixing.topic(F.col("text")))
    mixed = mixing.mix(docs, mixing.limited(docs, LIMITS)).withColumn("words", mixing._words(F.col("text"))).toPandas()
    share = lambda column, value: mixed["words"][mixed[column] == value].sum() / mixed["words"].sum()
    assert abs(share("source", "hot") - 0.25) < 0.02 and abs(share("lang", "en") - 0.5) < 0.02
    assert abs(share("topic", "prose") - 0.6) < 0.02


def test_a_class_that_fills_the_corpus_is_not_lowered():
    assert mixing.hold({"a": 97, "b": 3}, 100, 0.6) == {"other": 1.0}


def test_texts_without_spaces_have_weight(spark):
    row = spark.createDataFrame([("汉" * 600, "word " * 600)], "a string, b string").select(mixing._words(F.col("a")), mixing._words(F.col("b"))).first()
    assert row[0] == 300 and row[1] == 601


def test_values_without_a_target_keep_their_share(spark):
    langs = ["en", "en", "en", "de", "de", "de", "it", None]
    df = spark.createDataFrame([(i, "some words here " * 20, "s", langs[i % 8]) for i in range(8000)], SCHEMA)
    out = mixing.mix(df, {"lang": {"en": 0.6, "de": 0.4}}).toPandas()
    share = lambda lang: (out["lang"] == lang).mean()
    assert abs(share("it") - 1 / 8) < 0.02 and abs(out["lang"].isna().mean() - 1 / 8) < 0.02
    assert abs(share("en") - 0.45) < 0.03 and abs(share("de") - 0.3) < 0.03


def test_limits_hold_for_every_class():
    assert mixing.hold({"a": 50, "b": 24, "c": 5}, 100, 0.25) == {"a": 0.25, "b": 0.25, "other": 0.5}
    assert mixing.hold({"a": 60, "b": 40}, 100, 0.25) == {"other": 1.0}


def test_nearest_reaches_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(7)
    x = rng.standard_normal((2500, 24)) * rng.uniform(0.5, 2, (2500, 1))
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + [(5000, None), (5020, [0.0] * 24), (5040, [float("inf")] * 24)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = nearest.nearest(df, df.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for q, found in out.groupby("query_id"):
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len(set(found["id"]) & set(np.argsort(-scores)[:20]))
        assert np.allclose(found["score"], x[found["id"]] @ x[q]) and list(found.sort_values("rank")["rank"]) == list(range(1, 21))
    assert out["query_id"].nunique() == 125 and hits >= 0.9 * 125 * 20
    few = nearest.nearest(df.limit(5), df.limit(1)).toPandas()
    assert len(few) == 4
    assert nearest.nearest(df.limit(0), df.limit(0)).count() == 0


def test_queries_find_vectors_of_their_own_length(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)] + [(100 + i, [float(i), 1.0, 2.0]) for i in range(3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest(df, df.where("vec_id in (5, 100)"), k=2).collect()
    assert sorted((r.query_id, r.rank, r.id) for r in got) == [(5, 1, 29), (5, 2, 28), (100, 1, 101), (100, 2, 102)]
