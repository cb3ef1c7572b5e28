"""Periodic runs of words: passages that repeat the same words over and over."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitspark.llm.common import text_batches

WORDS_AT_A_TIME = 1 << 20  # words of a batch that are searched together
SPLITS = 64  # rounds of splitting; more would only make the scan shorter
COMPARED = 1 << 18  # places and lags compared at a time
SHORT_LAGS = 16  # lags below this are compared word by word


def split_by_frequency(codes: np.ndarray, group: np.ndarray, least: int) -> list[np.ndarray]:
    """Positions of the segments that can hold a run of at least ``least`` words.

    ``group`` numbers the texts, in ascending order. Every word of a run occurs in it at
    least twice, so a word that occurs once within its segment splits the segment. The
    parts are split again until every word in them recurs.
    """
    at, done = np.arange(len(codes)), []
    for _ in range(SPLITS):
        # Number the segments: stretches of neighbouring positions of one text.
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(group[at]) != 0)
        segment = np.cumsum(new) - 1
        long = (np.bincount(segment) >= least)[segment] if len(at) else new
        at, segment = at[long], segment[long]
        if not len(at):
            return done
        order = np.lexsort((codes[at], segment))
        differs = np.ones(len(at) + 1, bool)
        differs[1:-1] = (np.diff(codes[at[order]]) != 0) | (np.diff(segment[order]) != 0)
        rare = np.zeros(len(at), bool)
        rare[order] = differs[:-1] & differs[1:]
        split = np.bincount(segment, rare) > 0
        stable = ~split[segment]
        if stable.any():
            done.append(at[stable])
        at = at[~stable & ~rare]
    return [*done, at] if len(at) else done


def _names(names: np.ndarray, width: int) -> np.ndarray:
    """Names of stretches of twice the width: equal where the words are equal."""
    pairs = names[:-width] * (len(names) + 1) + names[width:]
    _, first = np.unique(pairs, return_inverse=True)
    return first.astype(np.int64)


def _matches(names: list[np.ndarray], low: int, longest: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches ``(begin, end, lag)`` whose words equal those ``lag`` further on.

    Covers lags from ``low`` up to ``2 * low`` or ``longest``, and all stretches of at least ``low``
    words. Such a stretch holds half of ``low`` words that begin at a multiple of that number;
    only these places are compared at every lag, and what matches is extended.
    """
    level = low.bit_length() - 2
    step, grams = low // 2, names[level]
    places = np.arange(0, len(grams) - low, step)
    if not len(places):
        return (np.zeros(0, np.int64),) * 3
    padded = np.concatenate([grams, np.full(2 * low, -1)])
    lags, found = [], []
    together = max(1, COMPARED // len(places))
    for first in range(low, min(2 * low, longest + 1), together):
        lag = np.arange(first, min(first + together, 2 * low, longest + 1))
        same = padded[lag[:, None] + places] == grams[places]
        same[:, 1:] &= ~same[:, :-1]  # neighbours belong to one stretch
        which, where = np.nonzero(same)
        lags.append(lag[which])
        found.append(places[where])
    lag, begin = np.concatenate(lags), np.concatenate(found)
    end = begin.copy()
    for width, name in reversed([(1 << i, n) for i, n in enumerate(names)]):
        # Each width is added at most once in either direction, as the next one matched not.
        fits = end + lag + width <= words
        fits[fits] = name[end[fits]] == name[(end + lag)[fits]]
        end[fits] += width
        fits = begin >= width
        fits[fits] = name[begin[fits] - width] == name[(begin + lag)[fits] - width]
        begin[fits] -= width
    return begin, end, lag


def scan_lags(codes: np.ndarray, least: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs ``(start, length, period)`` of a sequence of word codes, with periods up to ``longest``.

    A run is a longest stretch with smallest period ``p`` and a length of at least
    ``least`` and ``2 * p``. Short lags are compared word by word, longer ones through
    names of stretches whose width grows with the lag, so time and memory grow with
    ``n log n`` and not with the number of lags times the number of words.
    """
    n = len(codes)
    starts, ends, lags = [], [], []
    for lag in range(1, min(SHORT_LAGS, longest + 1)):
        edges = np.flatnonzero(np.concatenate([[True], codes[lag:] != codes[:-lag], [True]]))
        length = np.diff(edges) - 1
        hit = length >= max(least - lag, lag)
        starts.append(edges[:-1][hit])
        ends.append(edges[:-1][hit] + length[hit])
        lags.append(np.full(hit.sum(), lag))
    if longest >= SHORT_LAGS:
        names, width = [np.unique(codes, return_inverse=True)[1].astype(np.int64)], 1
        while width < longest:
            names.append(_names(names[-1], width))
            width *= 2
        low = SHORT_LAGS
        while low <= longest:
            begin, end, lag = _matches(names, low, longest, n)
            hit = end - begin >= np.maximum(least - lag, lag)
            starts.append(begin[hit])
            ends.append(end[hit])
            lags.append(lag[hit])
            low *= 2
    if not starts:
        return (np.zeros(0, np.int64),) * 3
    start, lag = np.concatenate(starts), np.concatenate(lags)
    length = np.concatenate(ends) + lag - start
    # Multiples of a run's period match over the same words; only the smallest counts.
    order = np.lexsort((lag, length, start))
    start, length, lag = start[order], length[order], lag[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    return start[new], length[new], lag[new]


def find_runs(codes: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs ``(start, length, period)`` of several texts whose word codes follow each other.

    ``sizes`` holds the number of words of each text. No run crosses a border of texts.
    """
    group = np.repeat(np.arange(len(sizes)), sizes)
    none = np.zeros(0, np.int64)
    found = [(none, none, none)]
    for at in split_by_frequency(codes, group, least):
        # A word of its own parts the segments, so that none matches into the next.
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(group[at]) != 0)) + 1
        joined = np.insert(codes[at], breaks, -1 - np.arange(len(breaks)))
        where = np.insert(at, breaks, -1)
        longest = np.diff(breaks, prepend=0, append=len(at)).max() // 2
        start, length, period = scan_lags(joined, least, longest)
        found.append((where[start], length, period))
    start, length, period = map(np.concatenate, zip(*found))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12) -> DataFrame:
    """Find the periodic runs of every text and keep one period of each.

    Words are parted by ASCII white space. A run is a longest stretch of words that
    repeats with a smallest period, at least twice and over at least ``least`` words.

    Columns: ``id``, ``runs`` (array of ``start``, ``length``, ``period``, by start, then
    period; ``start`` counts words from 0) and ``text``, the words left when those after
    the first period of a run are dropped, joined by one space. Null and empty texts have no
    runs and give an empty text. Rows are judged one by one: repeated rows stay.
    """
    text_batches(docs.sparkSession)

    def collapsed(batches):
        import pandas as pd
        import pyarrow as pa

        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

        def result(ids, texts):
            sizes = np.array([len(t) for t in texts], np.int64)
            words = np.fromiter((w for t in texts for w in t), object, sizes.sum())
            start, length, period = find_runs(pd.factorize(words)[0], sizes, least)
            ends = np.cumsum(sizes)
            owner = np.searchsorted(ends, start, side="right")
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            kept = np.cumsum(change[:-1]) == 0
            touched = set(owner.tolist())
            left = [
                b" ".join(words[end - len(t) : end][kept[end - len(t) : end]] if i in touched else t)
                for i, (t, end) in enumerate(zip(texts, ends.tolist()))
            ]
            offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            columns = [pa.array(start - (ends - sizes)[owner]), pa.array(length), pa.array(period)]
            runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, fields=list(run)))
            return pa.RecordBatch.from_arrays([ids, runs, pa.array(left, pa.binary()).view(pa.string())], ["id", "runs", "text"])

        for batch in batches:
            texts, first, words = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                texts.append((text.as_py() or b"").split())
                words += len(texts[-1])
                if words > WORDS_AT_A_TIME:
                    yield result(batch.column(0)[first : i + 1], texts)
                    texts, first, words = [], i + 1, 0
            yield result(batch.column(0)[first:], texts)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(collapsed, "id long, runs array<struct<start:long,length:long,period:long>>, text string")
