"""Best-fit packing of tokenized documents into training sequences."""

from __future__ import annotations

import bisect
import os
import re
import zlib
from functools import lru_cache
from itertools import accumulate, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fitspark.llm.common import stored, text_batches

RANKS_AT_A_TIME = 100_000
SEPARATORS = re.compile("[\x1c-\x1f]")  # white space to str.split, but not to tokenizers
# Marks that follow each other are one token, so they may not be parted.
MARKS_IN_A_ROW = re.compile(r"[.,](?<![^\W_][.,])(?<!\s[.,])[ \n]")
REMEMBERED = 300_000  # pieces of text whose ids a worker remembers, and as many from before


class Encoder:
    """Token ids of a text as little-endian 32-bit integers.

    Tokens never cross white space, so each run of other characters is encoded once and
    remembered. Nor do they join letters to marks: full stops and commas after a word are
    parted from it first, which leaves fewer different words.
    """

    def __init__(self, definition: str):
        import numpy as np
        from tokenizers import Tokenizer

        # Spark runs a task per core; more threads in each would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.lower = '"Lowercase"' in definition
        self.ends_word = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def _encode(self, parts: list[str]) -> list[bytes]:
        import numpy as np

        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters only, encoded as one text and parted at word ends."""
        import numpy as np

        ids = np.frombuffer(self._encode([" ".join(words)])[0], "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):  # a letter whose lower case is no letter
            return self._encode(words)
        data, ends = ids.tobytes(), (4 * ends).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, parts: set[str]) -> None:
        kept = {p: self.before[p] for p in parts if p in self.before}
        self.known.update(kept)
        parts = parts.difference(kept)
        words = [p for p in parts if p.isalpha()]
        other = [p for p in parts if not p.isalpha()]
        for some, encode in ((words, self._encode_words), (other, self._encode)):
            for i in range(0, len(some), 10_000):
                self.known.update(zip(some[i : i + 10_000], encode(some[i : i + 10_000])))

    def _parts(self, text: str) -> list[str]:
        if SEPARATORS.search(text):
            return [text]
        if self.lower and "\u03a3" not in text and "<|" not in text:
            text = text.lower()  # not for sigma, whose lower case depends on its place
        # The lower case of a dotted capital I ends in a mark.
        if "\u0130" not in text and not MARKS_IN_A_ROW.search(text):
            for mark in ".,":
                text = text.replace(f"{mark} ", f" {mark} ").replace(f"{mark}\n", f" {mark}\n")
        return text.split()

    def ids(self, texts: list[str]) -> list[bytes]:
        parts = list(map(self._parts, texts))
        if len(self.known) > REMEMBERED:
            self.before, self.known = self.known, {}
        flat = list(chain.from_iterable(parts))
        found = list(map(self.known.get, flat))
        new = [i for i, ids in enumerate(found) if ids is None]
        self._learn({flat[i] for i in new})
        for i in new:
            found[i] = self.known[flat[i]]
        ends = list(accumulate(map(len, parts)))
        return [b"".join(found[a:b]) for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def pieces(
    docs: DataFrame, tokenizer: str, id_col: str, text_col: str, end_id: int, length: int
) -> DataFrame:
    """Tokenize every text, append ``end_id``, and cut what exceeds ``length`` tokens."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    text_batches(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        import pyarrow as pa

        encoder = _encoder(definition)
        for batch in batches:
            rows = []
            ids = encoder.ids([t or "" for t in batch.column(1).to_pylist()])
            for doc, tokens in zip(batch.column(0).to_pylist(), ids):
                tokens += end
                for piece, at in enumerate(range(0, len(tokens), 4 * length)):
                    part = tokens[at : at + 4 * length]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ["id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        cut, "id long, piece int, start long, length long, ids_crc32 long"
    )


def sweep(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit placement of pieces of which only the number of each length is known.

    One round per length, longest first. Gaps of equal size are one class, and a round
    visits the classes from the smallest gap that fits upwards: the pieces and gaps of a
    class are matched by rank, the gaps that got a piece shrink, and pieces left over
    open new sequences. State and time depend on the capacity, not on the number of
    pieces.

    Returns ``(length, first_rank, pieces, first_sequence, offset, per_sequence)``: the
    piece of rank ``first_rank + i`` goes to sequence ``first_sequence + i //
    per_sequence`` at ``offset + i % per_sequence * length``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap size: ranges (first sequence, number)
    sizes: list[int] = []
    placed, sequences = [], 0

    def add(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(sizes, gap)
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                fit = capacity // length
                first, number, offset, gap = sequences, -(-left // fit), 0, capacity
                sequences += number
            else:
                gap = sizes[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
                fit, offset = gap // length, capacity - gap
            taken = min(left, number * fit)
            full, rest = divmod(taken, fit)
            placed.append((length, rank, taken, first, offset, fit))
            add(gap - fit * length, first, full)
            if rest:
                add(gap - rest * length, first + full, 1)
            add(gap, first + full + bool(rest), number - full - bool(rest))
            rank, left = rank + taken, left - taken
    return placed


def pack(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer definition whose tokens do not cross white
    space. A document is its ids followed by ``end_id``; only documents longer than a
    sequence are cut. Null and empty texts are the single ``end_id``. Repeated rows are
    packed each. Ids must fit a long.

    Columns: ``id``, ``piece``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32``, ``sequence`` and ``offset`` (place in the sequence,
    without gaps). Pieces of equal length are ranked by id; ``sweep`` decides which
    ranks go where.
    """
    spark = docs.sparkSession
    cut = stored(pieces(docs, tokenizer, id_col, text_col, end_id, capacity), "pieces")
    counts = cut.groupBy("length").agg(F.count("*").alias("pieces"))
    counts = {r["length"]: r["pieces"] for r in counts.collect()}  # at most ``capacity`` rows
    schema = "length long, first_rank long, pieces long, first_sequence long, base long, fit long"
    plan = spark.createDataFrame(sweep(counts, capacity), schema)

    # Rank the pieces of a length in parts, so that a frequent length is not one task.
    parts = max(1, -(-sum(counts.values()) // RANKS_AT_A_TIME))
    cut = cut.withColumn("part", F.expr(f"cast(pmod(xxhash64(id, piece), {parts}) as int)"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = cut.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift")
    )
    within = Window.partitionBy("length", "part").orderBy("id", "piece", "ids_crc32")
    ranked = cut.withColumn("in_part", F.row_number().over(within) - 1).join(shifts, ["length", "part"]).withColumn(
        "rank", F.col("in_part") + F.col("shift")
    )
    # The steps of one length, ordered by rank: at most a few per gap size.
    steps = plan.groupBy("length").agg(
        F.array_sort(F.collect_list(F.struct("first_rank", "pieces", "first_sequence", "base", "fit"))).alias("steps")
    )
    return (
        ranked.join(F.broadcast(steps), "length")
        .withColumn("step", F.expr("filter(steps, s -> rank >= s.first_rank and rank < s.first_rank + s.pieces)[0]"))
        .withColumn("i", F.expr("rank - step.first_rank"))
        .select(
            "id", "piece", "start", "length", "ids_crc32",
            F.expr("step.first_sequence + i div step.fit").alias("sequence"),
            F.expr("step.base + i % step.fit * length").alias("offset"),
        )
    )
