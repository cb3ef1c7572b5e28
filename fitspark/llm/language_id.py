"""Language identification by mixture inference over byte n-gram likelihoods."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fitspark.llm.common import stored, text_batches

BUCKETS = 1 << 16
BYTES_AT_A_TIME = 1 << 20
SMOOTHING = 0.5
PARTS = 16  # of the documents of one language, when some are chosen, and of the chosen texts


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the four-byte sequences of the lower-cased text, and their counts."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    counts = None
    for i in range(0, max(1, len(data) - 3), BYTES_AT_A_TIME):
        part = data[i : i + BYTES_AT_A_TIME + 3]
        packed = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        found = (packed * np.uint32(2654435761)) >> np.uint32(16)
        if len(data) <= 4096:
            return np.unique(found, return_counts=True)
        counts = np.bincount(found, minlength=BUCKETS) + (0 if counts is None else counts)
    present = np.flatnonzero(counts)
    return present, counts[present]


def gram_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``gram``, ``n``: n-gram counts of the texts of each language, in at most
    ``PARTS`` parts, however the texts were dealt out before."""
    def count(batches):
        import pyarrow as pa

        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found, n = grams(t or "")
                sums.setdefault(lang, np.zeros(BUCKETS, np.int64))[found] += n
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at)), pa.array(at.astype(np.int32)), pa.array(total[at])], ["lang", "gram", "n"]
            )

    return texts.select("lang", "text").repartition(PARTS).mapInArrow(count, "lang string, gram int, n long")


def train(docs: DataFrame, text_col: str, lang_col: str, per_language: int = 400) -> tuple[list[str], np.ndarray]:
    """Languages and, for every n-gram bucket, its log-probability in each language.

    Learns from at most ``per_language`` labelled documents of each language, the first
    by a hash of the text. Copies of a text count once.
    """
    text_batches(docs.sparkSession)
    text = F.col(text_col).cast("string")
    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"), F.xxhash64(text).alias("hash")).where(
        "lang is not null and lang <> 'und'"
    )
    # The first of each part of a language, then of all parts: no task sorts a whole language.
    chosen = labelled.distinct().withColumn("part", F.pmod("hash", F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):
        first = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        chosen = chosen.withColumn("n", first).where(F.col("n") <= per_language).drop("n")
    chosen = chosen.drop("part")
    sample = docs.select(F.col(lang_col).cast("string").alias("lang"), text.alias("text"), F.xxhash64(text).alias("hash")).join(
        F.broadcast(chosen), ["lang", "hash"]
    ).dropDuplicates(["lang", "hash"])

    counted = stored(gram_counts(sample).groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams").toPandas()
    languages = sorted(counted["lang"].unique())
    table = np.full((BUCKETS, len(languages)), SMOOTHING)
    for k, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        table[own["gram"].to_numpy(), k] += own["n"].to_numpy()
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def _fit(likelihood: np.ndarray, counts: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Proportions of the given languages and the log-likelihood, by expectation-maximisation."""
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    total = counts.sum()
    for _ in range(rounds):
        joint = likelihood * shares
        shares = counts / joint.sum(axis=1) @ joint / total
    return shares, float(counts @ np.log(likelihood @ shares))


def proportions(text: str, table: np.ndarray, penalty: float = 3.0) -> dict[int, float]:
    """The languages of a text and their shares.

    Starts with the likeliest single language and adds the language with the largest
    share among the others as long as the log-likelihood gains more than ``penalty``
    times half the logarithm of the number of n-grams.
    """
    found, counts = grams(text)
    logs = table[found].astype(np.float64)
    level = logs.max(axis=1, keepdims=True)
    likelihood = np.exp(logs - level)
    alone = counts @ (logs - level)
    chosen, best = [int(alone.argmax())], float(alone.max())
    shares = np.ones(1)
    if table.shape[1] > 1:
        order = _fit(likelihood, counts)[0].argsort()[::-1]
        for k in map(int, order):
            if k in chosen:
                continue
            more, gained = _fit(likelihood[:, [*chosen, k]], counts)
            if gained - best <= penalty * np.log(counts.sum() + 1) / 2:
                break
            chosen, shares, best = [*chosen, k], more, gained
    return dict(zip(chosen, shares.tolist()))


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``lang_pred``, ``score`` and ``lang_shares``.

    ``lang_pred`` is the language with the largest share of the whole text and ``score``
    that share. A text that is null or has no letter is ``und`` with score 0. Every row
    is judged by its text alone.
    """
    languages, table = model
    text_batches(docs.sparkSession)
    extra = "lang_pred string, score double, lang_shares map<string,double>"
    added = ["lang_pred", "score", "lang_shares"]
    docs = docs.drop(*added)
    at = docs.columns.index(text_col)

    def judge(batches):
        import pyarrow as pa

        for batch in batches:
            rows = []
            for text in batch.column(at).to_pylist():
                if not languages or text is None or not any(map(str.isalpha, text)):
                    rows.append(("und", 0.0, []))
                    continue
                shares = proportions(text, table)
                top = max(shares, key=lambda k: (shares[k], -k))
                rows.append((languages[top], min(1.0, shares[top]), [(languages[k], v) for k, v in shares.items()]))
            columns = list(zip(*rows)) or [(), (), ()]
            types = [pa.string(), pa.float64(), pa.map_(pa.string(), pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, t) for c, t in zip(columns, types))], [*batch.schema.names, *added]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(judge, f"{fields}, {extra}")
