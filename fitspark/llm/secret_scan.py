"""Credentials in texts, judged by how many owners across the corpus hold each value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitspark.llm.common import stored

KINDS = ("assign", "access", "hex", "token")  # also the order of kinds at equal starts
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Any other long mixed run of letters and digits; only ownership decides whether it counts.
TOKEN = r"[A-Za-z0-9_-]{20,}"
PART = 128
SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _added(items: Column, length) -> Column:
    """Running sums of ``length(item)``, each without its own item."""
    return F.aggregate(
        items,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda done, x: F.struct((done["at"] + length(x)).alias("at"), F.concat(done["starts"], F.array(done["at"])).alias("starts")),
        lambda done: done["starts"],
    )


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches, leftmost first and not overlapping, each with the text before it (gap)."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    steps = F.arrays_zip(between.alias("gap"), found.alias("whole"), values.alias("value"))
    return F.when(text.rlike(pattern), F.filter(steps, lambda x: x["whole"].isNotNull()))


def _spans(matches: Column, kind: int) -> Column:
    """Matches as (start, kind, end, value).

    Positions are code points, from the lengths of the matches and of the text between.
    Growing an array copies it, so lengths are added up within parts of ``PART`` matches and
    then over the parts: the time stays close to the number of matches.
    """
    length = lambda x: F.length(x["gap"]) + F.length(x["whole"])
    count = F.floor((F.size(matches) - 1) / PART).cast("int")
    parts = F.transform(F.sequence(F.lit(0), count), lambda i: F.slice(matches, i * PART + 1, PART))
    sizes = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda total, x: total + length(x)))

    def located(part, first):
        return F.zip_with(part, _added(part, length), lambda x, at: F.struct(
            (first + at + F.length(x["gap"])).alias("start"), F.lit(kind).alias("kind"),
            (first + at + length(x)).alias("end"), x["value"].alias("value"),
        ))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(matches.isNotNull(), F.flatten(F.zip_with(parts, _added(sizes, lambda n: n), located))).otherwise(none)


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ","
    )


def secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Credential spans of every text, with the ownership of their values.

    Assignments to a secret's name with a value of six or more characters, access key
    ids, and long lower-case hexadecimal runs always count. Other long runs of letters
    and digits count only where they look live. A value that ``example_owners`` or more
    owners or ``example_repositories`` or more repositories hold is an example that was
    copied around, such as a key from a manual; every other value is live.

    Columns: ``id``, ``base`` and ``spans`` (arrays of start, kind, end, value ordered by
    start, then kind; code points, ends exclusive), ``n_live`` and ``n_examples``
    (spans of either kind; examples among the other long runs are not listed). A null text has no spans. A null owner is an owner of its own. Every
    row is scanned by itself, repeated rows too.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
    ).select(
        "id", "repository", "owner", _matches(text, ASSIGN, 2).alias("assign"), _matches(text, ACCESS).alias("access"),
        _matches(text, HEX).alias("hex"), _matches(text, TOKEN).alias("token"),
    ).select(
        "id", "repository", "owner",
        F.filter(_spans(F.col("assign"), 0), lambda s: F.length(s["value"]) >= 6).alias("assign"),
        _spans(F.col("access"), 1).alias("access"),
        _spans(F.col("hex"), 2).alias("hex"),
        F.filter(
            _spans(F.col("token"), 3), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")
        ).alias("token"),
    )
    rows = rows.select(
        "id", "repository", "owner", F.array_sort(F.concat("assign", "access", "hex")).alias("base"), "token"
    ).select(
        F.monotonically_increasing_id().alias("row"), "id", "repository", "owner", "base",
        F.filter(
            "token",
            lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])),
        ).alias("token"),
    )
    rows = stored(rows, "scanned")  # from here on, only spans and owners: no text

    found = rows.select("row", "repository", "owner", F.explode(F.concat("base", "token")).alias("span")).withColumn(
        "value", F.sha2("span.value", 256)
    )
    owned = (
        found.select("value", "owner", "repository").distinct()
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    example = (F.col("owners") >= example_owners) | (F.col("repositories") >= example_repositories)
    judged = (
        found.join(owned, "value")
        .withColumn("example", example)
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_list(F.when((F.col("span.kind") < 3) | ~F.col("example"), F.col("span")))).alias("spans"),
            F.count_if(~F.col("example")).alias("n_live"),
            F.count_if("example").alias("n_examples"),
        )
    )
    return rows.join(judged, "row", "left").select(
        "id", "base", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_examples", F.lit(0)).alias("n_examples"),
    )


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_digest(found: DataFrame) -> DataFrame:
    """One line per document for comparison and reports: counts, a digest and a listing."""
    counts = [_count(F.col("base"), kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:3])]
    return found.select(
        F.col("id").alias("doc_id"), *counts,
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        "n_live", "n_examples",
    )
