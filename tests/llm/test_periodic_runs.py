import random

import numpy as np

from fitspark.llm.periodic_runs import collapse_runs, find_runs


def brute_runs(words, least):
    """Every run by trying all periods over all words."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repeating(rng):
    size = rng.randrange(250)
    words = [rng.randrange(rng.choice([1, 2, 5, 40])) for _ in range(size)]
    if size > 3 and rng.random() < 0.7:
        start = rng.randrange(size)
        period = rng.randrange(1, max(2, (size - start) // 2))
        words = [words[start + (i - start) % period] if i >= start else w for i, w in enumerate(words)]
        if rng.random() < 0.5:
            words[rng.randrange(size)] = 99
    return words


def test_runs_equal_those_of_all_periods():
    rng = random.Random(3)
    for _ in range(400):
        texts = [repeating(rng) for _ in range(rng.randrange(1, 5))]
        least = rng.choice([4, 12, 20])
        sizes = np.array([len(t) for t in texts])
        got = find_runs(np.array([w for t in texts for w in t], int), sizes, least)
        want, first = [], 0
        for text in texts:
            want += [(s + first, n, p) for s, n, p in brute_runs(text, least)]
            first += len(text)
        assert list(zip(*(column.tolist() for column in got))) == want


def test_a_long_text_of_one_word_is_one_run():
    start, length, period = find_runs(np.zeros(200_000, int), np.array([200_000]), 12)
    assert (start.tolist(), length.tolist(), period.tolist()) == ([0], [200_000], [1])


def test_texts_keep_one_period_of_each_run(spark):
    rows = [
        (1, "start " + "a b c " * 5 + "end", 0), (1, "start " + "a b c " * 5 + "end", 0),
        (2, "x\ty\n\x0bz", 0), (3, "", 0), (4, None, 0), (None, " no " * 12, 0), (6, "é\xa0ß " * 11, 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(map(tuple, collapse_runs(docs).collect()), key=lambda r: (r[0] is None, r[0]))
    once = (1, [(1, 15, 3)], "start a b c end")
    assert got == [
        once, once, (2, [], "x y z"), (3, [], ""), (4, [], ""), (6, [], " ".join(["é\xa0ß"] * 11)), (None, [(0, 12, 1)], "no"),
    ]
    assert collapse_runs(docs.limit(0)).count() == 0
