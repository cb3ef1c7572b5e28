"""Sampling of documents so that sources, languages and topics reach target shares."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitspark.llm.common import stored

OTHER = "other"
LEAST_REST = 0.25


def _count(text: Column, *characters: str) -> Column:
    """How often the given ASCII characters occur; byte lengths cost no pass over the text."""
    return sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters), F.lit(0))


def _words(text: Column) -> Column:
    """Words by the white space between them, or a sixth of the bytes where that is more, as in
    scripts that don't part words."""
    return F.greatest(_count(text, " ", "\n") + 1, F.floor(F.octet_length(text) / 6))


def topic(text: Column) -> Column:
    """A coarse subject class from the form of the text: tables, code or prose."""
    length = F.greatest(F.octet_length(text), F.lit(1))
    return (
        F.when(_count(text, "|", "\t") / length > 0.02, "table")
        .when(_count(text, "{", ";") / length > 0.01, "code")
        .otherwise("prose")
    )


def rake(cells: dict[tuple, float], targets: list[dict[str, float]], rounds: int = 200) -> dict[tuple, float]:
    """Factors per cell that bring every marginal of the weighted cells to its target.

    Iterative proportional fitting: each round scales the cells of every class of every
    dimension to the class's target share. A class without cells is left out and its
    share goes to the others in proportion.
    """
    total = sum(cells.values())
    fitted = {cell: weight for cell, weight in cells.items() if weight > 0}
    for _ in range(rounds):
        error = 0.0
        for d, target in enumerate(targets):
            sums: dict[str, float] = {}
            for cell, weight in fitted.items():
                sums[cell[d]] = sums.get(cell[d], 0.0) + weight
            present = sum(target.get(k, 0.0) for k in sums)
            for k, have in sums.items():
                want = total * target.get(k, 0.0) / present if present else have
                error = max(error, abs(want - have) / total)
                sums[k] = want / have if have else 0.0
            fitted = {cell: weight * sums[cell[d]] for cell, weight in fitted.items()}
        if error < 1e-9:
            break
    return {cell: fitted.get(cell, 0.0) / weight if weight else 0.0 for cell, weight in cells.items()}


def hold(weights: dict[str, float], total: float, limit: float) -> dict[str, float]:
    """Target shares that hold every class to ``limit`` and lower no other class.

    ``weights`` has the heaviest classes, at least ``1 / limit`` of them if there are so
    many; ``total`` is the weight of all. Where the classes below the limit weigh less than
    ``LEAST_REST`` of all, they are too few to fill the mix, and none is lowered: most of
    the corpus would go for the sake of a small part.
    """
    held: dict[str, float] = {}
    rest = total
    for name, weight in sorted(weights.items(), key=lambda x: (-x[1], x[0])):
        if weight * (1 - len(held) * limit) <= limit * rest:
            break
        held[name] = limit
        rest -= weight
    if rest < LEAST_REST * total:
        return {OTHER: 1.0}
    return {**held, OTHER: 1 - len(held) * limit}


def limited(docs: DataFrame, limits: dict[str, float], text_col: str = "text") -> dict[str, dict[str, float]]:
    """Targets for ``mix`` from the shares that the corpus has.

    ``limits`` maps a column to the largest share of words that one of its values may
    have in the mix. Values above it are lowered to it; all others keep their documents
    and their shares among each other. Rows without a value are never lowered.
    """
    text = F.col(text_col).cast("string")
    targets = {}
    for column, limit in limits.items():
        value = topic(text) if column == "topic" and column not in docs.columns else F.col(column).cast("string")
        sums = stored(
            docs.where(text.isNotNull()).groupBy(value.alias("value")).agg(F.sum(_words(text)).alias("words")), "shares"
        )
        total = sums.agg(F.sum("words")).first()[0] or 0
        heaviest = sums.where(F.col("value") != OTHER).orderBy(F.desc("words"), "value").limit(math.ceil(1 / limit))
        targets[column] = hold({r["value"]: r["words"] for r in heaviest.collect()}, total, limit)
    return targets


def _with_other(cells: dict[tuple, float], d: int, shares: dict[str, float]) -> dict[str, float]:
    """The shares of dimension ``d``, completed by the corpus's own share of unnamed values."""
    if OTHER in shares or not cells:
        return shares
    other = sum(weight for cell, weight in cells.items() if cell[d] == OTHER) / sum(cells.values())
    present = sum(shares.get(k, 0.0) for k in {cell[d] for cell in cells})
    return {**{k: share * (1 - other) / (present or 1.0) for k, share in shares.items()}, OTHER: other}


def mix(
    docs: DataFrame,
    targets: dict[str, dict[str, float]],
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 17,
) -> DataFrame:
    """Sample documents so that the kept words have the target share of every class.

    ``targets`` maps a column to the shares of its values. ``"other"`` stands for all
    values not named, null included, so the number of cells depends on the targets and
    not on the corpus. Where ``"other"`` is not given, these values keep the share they
    have in the corpus, and the named ones divide the rest. The column ``topic`` is computed from the text if ``docs`` lacks it.
    A document is kept with a probability in proportion to the factor of its cell; the
    largest factor keeps all its documents, which makes the sample as large as the
    targets allow. The draw is a hash of id and text: it is the same on every run, and
    repeated rows share their fate. Null and empty texts have no weight and are dropped.

    Returns the columns of ``docs`` plus ``keep_probability``.
    """
    text = F.col(text_col).cast("string")
    classes = []
    for column, shares in targets.items():
        value = topic(text) if column == "topic" and column not in docs.columns else F.col(column).cast("string")
        named = [k for k in shares if k != OTHER]
        classes.append(F.when(value.isin(named), value).otherwise(OTHER))
    names = [f"__class{i}" for i in range(len(classes))]
    weighed = docs.select("*", *[c.alias(n) for c, n in zip(classes, names)])
    cells = stored(
        weighed.where(text.isNotNull()).groupBy(*names).agg(F.sum(_words(text)).alias("words")),
        "cells",
    )
    words = {tuple(r[:-1]): float(r["words"]) for r in cells.collect()}
    factors = rake(words, [_with_other(words, d, shares) for d, shares in enumerate(targets.values())])
    most = max(factors.values(), default=0.0)
    kept = [(*cell, factor / most) for cell, factor in factors.items() if factor > 0]
    schema = ", ".join(f"{n} string" for n in names) + ", keep_probability double"
    rates = docs.sparkSession.createDataFrame(kept, schema)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text), F.lit(1 << 40)) / float(1 << 40)
    return (
        weighed.drop("keep_probability").where(text.rlike(r"\S"))
        .join(F.broadcast(rates), names)
        .where(draw < F.col("keep_probability"))
        .select(*[c for c in docs.columns if c != "keep_probability"], "keep_probability")
    )
