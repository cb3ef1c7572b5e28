"""Removal of word sequences that an earlier document already holds, by recompression.

Recompression rewrites a text in rounds: runs of one symbol and pairs of neighbours get
new names that depend only on what they stand for. Equal passages are therefore rewritten
to equal symbols, except near their borders, wherever in the corpus they occur. Names are
64-bit hashes, so that all tasks agree on them without exchanging a dictionary.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fitspark.llm.common import join_by_size, stored, text_batches

ANCHOR_ROUNDS = 2
BLOCK_EVERY = 4  # rounds between the levels whose symbols are compared
REMEMBERED = 500_000

# Common symbols and windows are found in a sample of documents. They only take a shorter
# way to the same result, so none of these numbers changes what is removed.
SAMPLED_DOCUMENTS = 20_000
SAMPLED_SHARE = 1 / 64
COMMON_SHARE = 1 / 2000
COMMON_NAMES = 100_000


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordNames(dict):
    """Names of words, each computed once: XXH64 with the length in the lowest six bits."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        name = self[word] = xxhash.xxh64_intdigest(word) & ~63 | min(63, len(word))
        return name


WORDS = WordNames()


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


class Parse:
    """The symbols of some texts, one after another: name, words from ``start`` to ``end``, text."""

    def __init__(self, texts: list[str | None]):
        if len(WORDS) > REMEMBERED:
            WORDS.clear()
        words = [split_words(t) for t in texts]
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.lengths)])
        self.words = np.fromiter(map(WORDS.__getitem__, chain.from_iterable(words)), np.uint64, int(self.first[-1]))
        self.name = mix(self.words)
        self.bytes = np.concatenate([[0], np.cumsum((self.words & np.uint64(63)).astype(np.int64))])
        self.start = np.arange(len(self.words))
        self.end = self.start + 1
        self.text = np.repeat(np.arange(len(texts)), self.lengths)
        self.low, self.high = self.start, self.end  # words that decide the symbol
        self.round = 0

    def name_runs(self) -> None:
        follows = (self.name[1:] == self.name[:-1]) & (self.text[1:] == self.text[:-1])
        if follows.any():
            at = np.flatnonzero(np.concatenate([[True], ~follows]))
            size = np.diff(np.append(at, len(self.name)))
            last = at + size - 1
            name = np.where(size > 1, mix(self.name[at] + size.astype(np.uint64)), self.name[at])
            self.name, self.start, self.end, self.text = name, self.start[at], self.end[last], self.text[at]

    def name_pairs(self, borders: bool = False) -> None:
        """Join each symbol of the left half of the alphabet with a right one that follows.

        One bit of the names deals the alphabet anew each round. With ``borders``, keep
        track of the words that a symbol depends on: a left symbol alone also depends on
        the next symbol, a right one on the symbol before.
        """
        left = (self.name >> np.uint64(self.round)) & np.uint64(1) == 1
        near = self.text[1:] == self.text[:-1]
        joined = left[:-1] & ~left[1:] & near
        at = np.flatnonzero(joined)
        if borders:
            low, high = self.low.copy(), self.high.copy()
            low[1:] = np.where(left[1:], low[1:], np.where(near, self.low[:-1], self.start[1:] - 1))
            high[:-1] = np.where(left[:-1], np.where(near, self.high[1:], self.end[:-1] + 1), high[:-1])
            if len(left):
                low[0], high[-1] = (low[0] if left[0] else -1), (self.end[-1] + 1 if left[-1] else high[-1])
        name, end = self.name.copy(), self.end.copy()
        name[at] = mix(self.name[at] * np.uint64(0x9E3779B97F4A7C15) + self.name[at + 1])
        end[at] = self.end[at + 1]
        kept = np.ones(len(name), bool)
        kept[at + 1] = False
        self.name, self.start, self.end, self.text = name[kept], self.start[kept], end[kept], self.text[kept]
        if borders:
            self.low, self.high = low[kept], high[kept]
        self.round = (self.round + 1) % 64

    def windows(self, window: int) -> np.ndarray:
        """First words of all windows, each inside one text."""
        counts = np.maximum(0, self.lengths - window + 1)
        return np.arange(counts.sum()) + np.repeat(self.first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)

    def anchors(self, windows: np.ndarray, window: int) -> np.ndarray:
        """For every window, the longest text among the symbols that it decides alone.

        Equal windows have equal anchors. A long symbol seldom occurs twice by chance, as
        "of the" does; symbols of equal length are ordered by name. Anchors are even.
        """
        for _ in range(ANCHOR_ROUNDS):
            self.name_pairs(borders=True)
        if not len(windows):
            return np.zeros(0, np.uint64)
        words = len(self.words)
        started = np.cumsum(np.bincount(self.low + 1, minlength=words + 2))  # symbols with low < i
        ended = np.cumsum(np.bincount(self.high, minlength=words + 2))  # symbols with high <= i
        begin, end = started[windows], ended[windows + window]
        short = np.uint64(63) - np.minimum(63, self.bytes[self.end] - self.bytes[self.start]).astype(np.uint64)
        levels = [short << np.uint64(58) | mix(self.name) >> np.uint64(6) & ~np.uint64(1)]
        while (1 << len(levels)) <= window:
            step, last = 1 << (len(levels) - 1), levels[-1]
            levels.append(np.minimum(last, np.concatenate([last[step:], np.full(min(step, len(last)), last[-1])])))
        level = np.floor(np.log2(np.arange(1, window + 2))).astype(int)[end - begin - 1]
        table = np.stack(levels)
        return np.minimum(table[level, begin], table[level, end - (1 << level)])

    def keys(self, windows: np.ndarray, window: int) -> np.ndarray:
        """One name for the words of each window."""
        weights = mix(np.arange(1, window + 1, dtype=np.uint64)) | np.uint64(1)
        key = np.zeros(len(windows), np.uint64)
        for j in range(window):
            key += self.words[windows + j] * weights[j]
        return mix(key)

    def blocks(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Name, start, end and text of the symbols of ``window`` words or more on the
        compared levels, up to the symbol that stands for a whole text. Names are odd."""
        found, level, texts = [], 0, int((self.lengths > 0).sum())
        while True:
            level += 1
            done = len(self.name) <= texts
            if done or level % BLOCK_EVERY == 0:
                long = self.end - self.start >= window
                found.append((self.name[long] | np.uint64(1), self.start[long], self.end[long], self.text[long]))
            if done:
                return tuple(map(np.concatenate, zip(*found)))
            self.name_runs()
            self.name_pairs()


class Common:
    """Names that many documents hold, each with the smallest id of a document known to
    hold it. Every name is held by two documents or more."""

    def __init__(self, names: np.ndarray, first: np.ndarray):
        order = names.argsort()
        self.names, self.first = names[order], first[order]

    def known(self, names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which names are common, and which of them an earlier document holds for certain."""
        if not len(self.names):
            return np.zeros(len(names), bool), np.zeros(len(names), bool)
        at = np.searchsorted(self.names, names) % len(self.names)
        common = self.names[at] == names
        return common, common & (self.first[at] < ids)


def _own_symbols(parse: Parse, windows: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors and blocks of some texts, and the text that each belongs to."""
    text = np.searchsorted(parse.first, windows, "right") - 1
    anchors = parse.anchors(windows, window)
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    names, _, _, owners = parse.blocks(window)
    return np.concatenate([anchors[new], names]), np.concatenate([text[new], owners])


def _symbols(batches, window: int, common: Common):
    """Symbols of each document. ``alone`` is set on those that need no comparison."""
    import pyarrow as pa

    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        parse = Parse(batch.column(1).to_pylist())
        names, owners = _own_symbols(parse, parse.windows(window), window)
        owner = ids[owners].astype(np.int64)
        shared, later = common.known(names, owner)
        alone = later | shared & (names & np.uint64(1) == 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), pa.array(owner), pa.array(owner, mask=~alone)], ["symbol", "id", "alone"]
        )


def _all_names(batches, window: int):
    """Symbols and windows of each document."""
    import pyarrow as pa

    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        parse = Parse(batch.column(1).to_pylist())
        windows = parse.windows(window)
        keys, text = parse.keys(windows, window), np.searchsorted(parse.first, windows, "right") - 1
        names, owners = _own_symbols(parse, windows, window)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([keys, names]).view(np.int64)), pa.array(ids[np.concatenate([text, owners])].astype(np.int64))],
            ["name", "id"],
        )


def common_names(compared: DataFrame, documents: int, window: int) -> Common:
    """The commonest symbols and windows of a sample of ``documents`` documents."""
    share = min(SAMPLED_SHARE, SAMPLED_DOCUMENTS / max(documents, 1))
    least = max(3, int(documents * share * COMMON_SHARE))
    sample = compared.select("id", "text").where(F.expr("pmod(xxhash64(id), 1000000000)") < int(share * 1e9))
    found = (
        sample.mapInArrow(lambda b: _all_names(b, window), "name long, id long")
        .groupBy("name").agg(F.count("*").alias("n"), F.min("id").alias("first"), F.max("id").alias("last"))
        .where(f"n >= {least} and first < last").orderBy(F.desc("n"), "name").limit(COMMON_NAMES).select("name", "first").toPandas()
    )
    return Common(found["name"].to_numpy(np.int64).view(np.uint64), found["first"].to_numpy(np.int64))


def _repeats(batches, window: int, common: Common):
    """Passages to remove for certain, and the windows that still have to be compared."""
    import pyarrow as pa

    for batch in batches:
        ids, crcs = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        parse = Parse(batch.column(2).to_pylist())
        shared = batch.column(3)
        counts = np.diff(shared.offsets.to_numpy())
        owner = np.repeat(np.arange(len(batch)), counts)
        known = np.sort(mix(shared.flatten().to_numpy().view(np.uint64) + owner.astype(np.uint64)))
        held = lambda names, text: np.isin(mix(names + text.astype(np.uint64)), known)
        windows = parse.windows(window)
        text = np.searchsorted(parse.first, windows, "right") - 1
        open_ = held(parse.anchors(windows, window), text)
        names, start, end, texts = parse.blocks(window)
        old = held(names, texts)
        depth = np.zeros(len(parse.words) + 1, np.int64)
        np.add.at(depth, start[old], 1)
        np.add.at(depth, end[old] - window + 1, -1)
        open_ &= np.cumsum(depth)[windows] == 0
        windows, text = windows[open_], text[open_]
        keys = parse.keys(windows, window)
        later = common.known(keys, ids[text])[1]
        # Windows of an earlier document that follow each other are one passage.
        passed, passed_text = windows[later], text[later]
        begins = np.ones(len(passed), bool)
        begins[1:] = (np.diff(passed) > 1) | (np.diff(passed_text) > 0)
        at = np.flatnonzero(begins)
        passage = np.diff(np.append(at, len(passed))) + window - 1
        keys, windows, text = keys[~later], windows[~later], text[~later]
        certain_start = np.concatenate([start[old], passed[at]])
        owner = np.concatenate([text, texts[old], passed_text[at]])
        first_word = np.concatenate([windows, certain_start])
        spread = mix(ids[owner[len(windows) :]].astype(np.int64).view(np.uint64) + mix(certain_start.astype(np.uint64)))
        lengths = np.concatenate([np.full(len(windows), window), (end - start)[old], passage])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([keys, spread]).view(np.int64)),
                pa.array(ids[owner].astype(np.int64)),
                pa.array(crcs[owner].astype(np.int32)),
                pa.array((first_word - parse.first[owner]).astype(np.int32)),
                pa.array(lengths.astype(np.int32)),
                pa.array(np.arange(len(owner)) >= len(windows)),
            ],
            ["key", "id", "crc", "start", "length", "certain"],
        )


def _merged(batches):
    """Overlapping and touching spans of each document as one: start, end, start, end, ..."""
    import pyarrow as pa

    for batch in batches:
        out = []
        for spans in batch.column(2):
            s = np.array([(x["start"], x["length"]) for x in spans.as_py()], np.int64)
            s = s[s[:, 0].argsort()]
            ends = np.maximum.accumulate(s.sum(1))
            first = np.flatnonzero(np.concatenate([[True], s[1:, 0] > ends[:-1]]))
            out.append(np.stack([s[first, 0], ends[np.append(first[1:], len(s)) - 1]], 1).ravel().tolist())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(out, pa.list_(pa.int32()))], ["id", "crc", "gone"]
        )


def _kept(batches, window: int, at: int, with_text: bool):
    import pyarrow as pa

    for batch in batches:
        rows = []
        texts, gone, copies = (batch.column(i).to_pylist() for i in (at, at + 1, at + 2))
        for text, spans, copy in zip(texts, gone, copies):
            words = split_words(text)
            if copy and len(words) >= window:
                kept = []
            elif spans:
                borders = [0, *spans, len(words)]
                kept = [w for a, b in zip(borders[::2], borders[1::2]) for w in words[a:b]]
            else:
                kept = words
            joined = b" ".join(kept)
            rows.append((len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(), joined.decode() if with_text else None))
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, types)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "n_removed", "kept_sha256", "kept"])


def dedup_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13, with_text: bool = True
) -> DataFrame:
    """Remove each word that lies in ``window`` words which also start in an earlier document.

    Earlier means a smaller id. Windows are judged on the texts as given, not on what is
    left of them. Words are split at ASCII white space.

    1. All texts are rewritten. Each window is represented by an anchor, a low-level
       symbol inside it; long passages by the high-level symbols they consist of.
    2. Only symbols are exchanged. A high-level symbol that an earlier document holds
       marks its passage as repeated. A window whose anchor occurs in one document only
       is unique.
    3. What remains, mostly the borders of repeated passages and their first occurrence,
       is compared window by window.

    Columns: ``id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the remaining words,
    joined by one space) and ``kept`` (those words, null unless ``with_text``). Null and
    empty texts have no words. Rows without an id keep all words and remove none. Rows
    with one id never remove from each other. Texts that repeat as a whole are compared
    once.

    Symbols and windows that a large share of all documents hold are looked up in a small
    table, found in a sample, of a document that holds them. Later documents need no
    comparison then, so that only the few documents before it meet in one task.
    """
    text_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).withColumn(
        "whole", F.xxhash64("text")
    )
    copied = stored(
        texts.where("id is not null and text is not null").groupBy("whole").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last").select("whole", "first"),
        "copied_texts",
    )
    texts = join_by_size(texts, copied, "whole", "left").select(
        "id", F.hash("text").alias("crc"), "text", F.coalesce(F.col("id") > F.col("first"), F.lit(False)).alias("copy")
    )
    compared = texts.where("id is not null and text is not null and not copy")
    common = common_names(compared, docs.count(), window)
    by_symbol = Window.partitionBy("symbol", "alone")
    shared = (
        compared.select("id", "text").mapInArrow(lambda b: _symbols(b, window, common), "symbol long, id long, alone long")
        .select("symbol", "id", "alone", F.min("id").over(by_symbol).alias("first"), F.max("id").over(by_symbol).alias("last"))
        .where("alone is not null or first < id or (symbol & 1 = 0 and first < last)")
        .groupBy("id").agg(F.collect_list("symbol").alias("shared"))
    )
    spans = compared.join(shared, "id").select("id", "crc", "text", "shared").mapInArrow(
        lambda b: _repeats(b, window, common), "key long, id long, crc int, start int, length int, certain boolean"
    )
    removed = stored(
        spans.withColumn("first", F.min("id").over(Window.partitionBy("key"))).where("certain or first < id")
        .groupBy("id", "crc").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
        .mapInArrow(_merged, "id long, crc int, gone array<int>"),
        "removed_spans",
    )
    return join_by_size(texts, removed, ["id", "crc"], "left", "size(gone) / 4").select("id", "text", "gone", "copy").mapInArrow(
        lambda b: _kept(b, window, 1, with_text), "id long, n_words long, n_removed long, kept_sha256 string, kept string"
    )
