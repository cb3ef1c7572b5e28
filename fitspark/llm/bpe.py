"""Byte-pair encoding of texts into token ids, and decoding of ids into texts."""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitspark.llm.common import text_batches

REMEMBERED = 300_000  # words whose ids a worker remembers, and as many from before
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to str.split, but not to tokenizers
LATIN = "[\x00-\u024f]*"  # characters that need no composing, and that all Unicode versions know
PLACE = (1 << 32) - 1  # the part of a queue entry that says where its symbols are


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Codec:
    """Encodes texts by the merges of a tokenizer definition, and decodes ids.

    The definition must be a byte-level BPE model that lower-cases texts, cuts words by a
    pattern, marks their ends by a suffix and has no decoding step; others raise
    ``ValueError``.
    """

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        model = parts["model"]
        self.suffix = model.get("end_of_word_suffix")
        cuts = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        lower = {"type": "Lowercase"} in (parts["normalizer"] or {}).get("normalizers", [])
        if not lower or not self.suffix or parts["decoder"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"]:
            raise ValueError("not a byte-level BPE definition with word ends and without a decoding step")
        self.pattern = regex.compile(cuts[0]["pattern"]["Regex"])
        self.latin = regex.compile(LATIN)
        rules = Tokenizer.from_str(definition)
        self.normalize, self.cut = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.strings = {i: s for s, i in [*self.vocabulary.items(), *self.special.items()]}
        # Pairs of neighbours and their rank, and what each rank joins. Ranks are shifted
        # so that rank and place together are one number in the queue.
        self.ranks, self.joins = {}, []
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right = self.vocabulary[a], self.vocabulary[b]
            self.ranks[left, right] = rank << 32
            self.joins.append((left, right, self.vocabulary[a + b]))
        characters = byte_characters()
        self.inner = [self.vocabulary.get(c) for c in characters]
        self.last = [self.vocabulary.get(c + self.suffix) for c in characters]
        self.byte_of = {ord(c): b for b, c in enumerate(characters)}
        self.runs: dict[str, bytes] = {}
        self.runs_before: dict[str, bytes] = {}
        self.words: dict[bytes, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to the symbols of one word, lowest rank first, then leftmost.

        The symbols are a doubly linked list. A queue holds the mergeable neighbours;
        entries whose symbols have changed since are skipped when their turn comes.
        """
        rank_of, joins, end = self.ranks.get, self.joins, len(symbols)
        ranks = enumerate(map(rank_of, zip(symbols, symbols[1:])))
        queue = [rank | at for at, rank in ranks if rank is not None]
        heapify(queue)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        symbols.append(-1)  # what follows the last symbol
        while queue:
            entry = heappop(queue)
            at = entry & PLACE
            left, right, merged = joins[entry >> 32]
            other = after[at]
            if symbols[at] != left or symbols[other] != right:
                continue
            symbols[at], symbols[other] = merged, -1
            after[at] = follower = after[other]
            if follower < end:
                before[follower] = at
                rank = rank_of((merged, symbols[follower]))
                if rank is not None:
                    heappush(queue, rank | at)
            leader = before[at]
            if leader >= 0:
                rank = rank_of((symbols[leader], merged))
                if rank is not None:
                    heappush(queue, rank | leader)
        return [s for s in symbols if s >= 0]

    def _words(self, text: str) -> list[bytes]:
        if self.latin.fullmatch(text):
            return [w.encode() for w in self.pattern.findall(text.lower())]
        return [bytes(map(self.byte_of.get, map(ord, w))) for w, _ in self.cut(self.normalize(text))]

    def _word(self, word: bytes) -> bytes:
        symbols = [self.inner[b] for b in word]
        symbols[-1] = self.last[word[-1]]
        if None in symbols:  # bytes that the vocabulary lacks
            symbols = [s for s in symbols if s is not None]
        return array("i", self.merge(symbols)).tobytes()

    def _run(self, run: str) -> bytes:
        """Ids of characters without white space between them."""
        found = []
        for part in self.specials.split(run) if "<" in run else (run,):
            if part in self.special:
                found.append(array("i", [self.special[part]]).tobytes())
                continue
            for word in self._words(part):
                ids = self.words.get(word)
                if ids is None:
                    ids = self.words[word] = self._word(word)
                found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers.

        Tokens never cross white space, so every run of other characters is encoded once
        and remembered.
        """
        if any(s in text for s in SEPARATORS):
            runs = [text]
        else:
            runs = text.split()
        if len(self.runs) > REMEMBERED:
            self.runs_before, self.runs = self.runs, {}
        if len(self.words) > REMEMBERED:
            self.words.clear()
        known = self.runs
        for run in set(runs).difference(known):
            known[run] = self.runs_before.get(run) or self._run(run)
        return b"".join(map(known.__getitem__, runs))

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, parted by one space. Unknown ids are left out."""
        strings = self.strings
        try:
            return " ".join(map(strings.__getitem__, ids))
        except KeyError:
            return " ".join(strings[i] for i in ids if i in strings)


@lru_cache(maxsize=2)
def _codec(definition: str) -> Codec:
    return Codec(definition)


def _definition(tokenizer: str) -> str:
    with open(tokenizer, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``ids`` (token ids) of every document.

    ``tokenizer`` is the path of a tokenizer definition. Null, empty and blank texts have
    no ids. Rows are encoded one by one: repeated rows stay, other columns are left out.
    """
    definition = _definition(tokenizer)
    text_batches(docs.sparkSession)

    def encoded(batches):
        import numpy as np
        import pyarrow as pa

        codec = _codec(definition)
        for batch in batches:
            ids = [codec.encode(t or "") for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), flat)], ["id", "ids"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encoded, "id long, ids array<int>")


def decode(rows: DataFrame, tokenizer: str, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """``id``, ``ids`` and ``text``: the vocabulary strings of the ids, parted by spaces.

    Word ends and byte-level characters stay as the vocabulary writes them, as in a
    tokenizer without a decoding step. Null lists give an empty text; null ids and ids that
    the vocabulary lacks add nothing.
    """
    definition = _definition(tokenizer)
    text_batches(rows.sparkSession)

    def decoded(batches):
        import pyarrow as pa

        codec = _codec(definition)
        for batch in batches:
            texts = [codec.decode(i.as_py() or []) for i in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "ids", "text"]
            )

    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    return rows.mapInArrow(decoded, "id long, ids array<int>, text string")
