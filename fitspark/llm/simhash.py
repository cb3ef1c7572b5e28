"""Near-duplicate documents by SimHash, matched in a segment-popcount embedding."""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitspark.llm.common import components, stored, text_batches

SEED = 42
LOW_BITS = 0x5555555555555555  # the lower bit of each two-bit segment
SHINGLES_AT_A_TIME = 1 << 18


def fingerprint(text: str | None, words: int = 4) -> int:
    """64-bit SimHash of the word shingles of a text, as an unsigned integer.

    A-Z are lower-cased; words are split at ASCII white space; a text with fewer words
    is one shingle; a text without words has fingerprint 0. A bit is set where more than
    half of the shingles' XXH64 hashes have it set.
    """
    import xxhash

    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    width = min(words, len(tokens))
    starts = np.zeros(len(tokens) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1, out=starts[1:])
    begins, ends = starts[: len(tokens) - width + 1], starts[width:] - 1
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(begins), SHINGLES_AT_A_TIME):
        part = slice(i, i + SHINGLES_AT_A_TIME)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(begins[part].tolist(), ends[part].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(begins), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""
    text_batches(docs.sparkSession)

    def of_batch(batches):
        import pyarrow as pa

        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        of_batch, "id long, fingerprint long"
    )


def segment_counts(bits: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each written in unary (00, 01 or 11).

    The Manhattan distance of two count vectors is then the number of differing bits of
    their codes. It never exceeds the number of differing bits of the fingerprints.
    """
    shifted = F.shiftrightunsigned(bits, 1)
    some = bits.bitwiseOR(shifted).bitwiseAND(F.lit(LOW_BITS))
    both = bits.bitwiseAND(shifted).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_pairs(prints: DataFrame, distance: int = 4, groups: int = 7) -> DataFrame:
    """Pairs ``a < b`` of distinct ``fingerprint`` values at most ``distance`` bits apart.

    The 32 segment counts are cut into ``groups`` groups. Count vectors within Manhattan
    distance ``distance`` agree on at least ``groups - distance`` whole groups, so each
    fingerprint enters one grid cell per choice of that many groups and only meets the
    others of its cells. A pair is compared in the first cell that it shares: first by
    the Manhattan lower bound, then exactly. More groups make cells smaller and more
    numerous, for larger corpora; the result is the same.

    Both sides are sorted and merged. Spark takes the cells for as small as the
    fingerprints they come from and would send all of them to every task otherwise.
    """
    bounds = [round(32 * g / groups) * 2 for g in range(groups + 1)]
    masks = [_signed(((1 << bounds[g + 1]) - 1) ^ ((1 << bounds[g]) - 1)) for g in range(groups)]
    choices = list(combinations(range(groups), groups - distance))
    code = segment_counts(F.col("fingerprint"))
    cells = F.array(*[
        F.struct(
            F.lit(sum(1 << g for g in choice)).alias("choice"),
            code.bitwiseAND(F.lit(reduce(lambda x, y: x | y, (masks[g] for g in choice)))).alias("cell"),
        )
        for choice in choices
    ])
    placed = prints.select("fingerprint", F.explode(cells).alias("c")).select("c.choice", "c.cell", "fingerprint")
    a, b = placed.alias("a"), placed.alias("b")
    differ = segment_counts(F.col("a.fingerprint")).bitwiseXOR(segment_counts(F.col("b.fingerprint")))
    agree = reduce(
        lambda x, y: x + y,
        (F.when(differ.bitwiseAND(F.lit(mask)) == 0, F.lit(1 << g)).otherwise(F.lit(0)) for g, mask in enumerate(masks)),
    )
    upto = F.col("a.choice")
    for shift in (1, 2, 4, 8, 16):  # all bits up to the highest of the choice
        upto = upto.bitwiseOR(F.shiftright(upto, shift))
    return a.join(
        b.hint("merge"),
        (F.col("a.choice") == F.col("b.choice"))
        & (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.bit_count(differ) <= distance)
        & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance)
        & (agree.bitwiseAND(upto) == F.col("a.choice")),
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def grid_groups(prints: int, distance: int) -> int:
    """The number of segment groups at which a fingerprint has least work to expect.

    More groups give smaller cells, but each fingerprint enters more of them. A segment
    count of random bits carries 1.5 bits of information.
    """
    def work(groups: int) -> float:
        return math.comb(groups, distance) * (1 + prints / 2 ** (32 * 1.5 * (groups - distance) / groups))

    return min(range(distance + 3, max(distance + 4, 17)), key=work)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4
) -> DataFrame:
    """Every document with its fingerprint and the smallest id that links reach.

    Columns: ``id``, ``fingerprint`` (signed long), ``component``. Documents link when
    their fingerprints differ in at most ``distance`` bits; equal fingerprints are
    matched as one, so a large group of copies costs one row. The grid gets finer with the
    number of fingerprints. Null and empty texts have
    fingerprint 0 and link like any other. Repeated rows stay repeated. A null id keeps
    its row, and is never the smallest id of a component unless all its ids are null.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = grid_groups(prints.select("fingerprint").distinct().count(), distance)
    linked = stored(components(near_pairs(classes.select("fingerprint"), distance, groups)), "components")
    classes = classes.join(linked, classes["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("class")
    )
    smallest = classes.groupBy("class").agg(F.min("least").alias("component"))
    return prints.join(classes.join(smallest, "class").select("fingerprint", "component"), "fingerprint").select(
        "id", "fingerprint", "component"
    )
