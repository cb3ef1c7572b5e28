"""Removal of lines that repeat an earlier line of the corpus, up to one changed word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fitspark.llm.common import join_by_size, stored

WORD_GAPS = r"[\x20\x09-\x0D]+"
# Characters of scripts that put no spaces between words; each counts as a word.
UNSPACED = "[" + "".join(
    rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan")
) + "]"


def _words(line: Column) -> Column:
    ascii_only = F.octet_length(line) == F.length(line)
    spaced = F.when(ascii_only, line).otherwise(F.regexp_replace(line, UNSPACED, " $0 "))
    return F.filter(F.split(spaced, WORD_GAPS), lambda w: w != "")


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("document", "id", F.posexplode(F.split("text", "\n")).alias("line", "text"))


def _halves(words: Column, n: Column) -> Column:
    """Hashes of the outer halves that survive one changed, missing or added word.

    Of two lines one word apart, the shorter with n words, either the first or the last
    n // 2 words agree. A line can be the shorter or the longer, so it has both lengths.
    """
    keys = []
    for side, half in ((0, F.floor(n / 2)), (0, F.floor((n - 1) / 2)), (1, F.floor(n / 2)), (1, F.floor((n - 1) / 2))):
        half = half.cast("int")
        part = F.slice(words, 1, half) if side == 0 else F.slice(words, n - half + 1, half)
        keys.append(F.xxhash64(F.lit(side), half, part))
    return F.array_distinct(F.array(*keys))


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether one inserted, deleted or replaced word turns ``a`` into ``b``."""
    at = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")
    rest = lambda words, start: F.slice(words, start, F.size(words) + 1)
    return (at == 0) | (rest(a, at + 1) == rest(b, at + 1)) | (rest(a, at) == rest(b, at + 1)) | (
        rest(a, at + 1) == rest(b, at)
    )


def _near_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """First occurrences of distinct lines that are one word from an earlier line."""
    halves = distinct.select("hash", F.explode("halves").alias("half"))
    shared = stored(
        halves.groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a <> b").select("half"),
        "shared_halves",
    )
    suspects = stored(
        join_by_size(distinct.withColumn("half", F.explode("halves")), shared, "half", "left_semi")
        .select("hash", "first").distinct(),
        "suspects",
    )
    # Read the words of the suspects, and of no other line, from the texts.
    places = stored(
        suspects.groupBy(F.col("first.document").alias("document")).agg(F.collect_list("first.line").alias("wanted")),
        "suspect_places",
    )
    lines = (
        join_by_size(docs, places, "document", "inner", "size(wanted)")
        .select("document", "id", "wanted", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        .where("array_contains(wanted, line)")
        .select(F.struct("id", "line", "document").alias("first"), _words(F.col("text")).alias("words"))
        .withColumn("hash", F.xxhash64("words"))
        .dropDuplicates(["hash"])
    )
    lines = stored(lines, "suspect_lines")

    # The hash of a line is the exclusive or of its words' hashes at their positions, so
    # running values give the hash of the line without any one of its words.
    words = lines.select("hash", F.posexplode("words").alias("i", "word"))
    line = Window.partitionBy("hash")
    upto = line.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    variants = (
        words.withColumn("here", F.xxhash64("word", "i"))
        .withColumn("moved", F.xxhash64("word", F.col("i") - 1))
        .select(
            "hash", "i", "here",
            F.expr("bit_xor(here)").over(upto).alias("before"),
            F.expr("bit_xor(moved)").over(upto).alias("gone"),
            F.expr("bit_xor(here)").over(line).alias("whole"),
            F.expr("bit_xor(moved)").over(line).alias("shifted"),
        )
        .withColumn("without", F.expr("before ^ here ^ shifted ^ gone"))
        .withColumn("keys", F.expr(
            "if(i = 0, array(struct(without as key, i as at), struct(whole as key, -1 as at)),"
            " array(struct(without as key, i as at)))"
        ))
        .select("hash", F.explode("keys").alias("k")).select("hash", "k.key", "k.at")
    )
    variants = stored(variants, "variants")
    shared = stored(
        variants.groupBy("key").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a <> b").select("key"),
        "shared_variants",
    )
    places_of = lines.select("hash", F.struct("first.id", "first.line", "hash").alias("me"))
    variants = stored(
        join_by_size(variants, shared, "key", "left_semi").join(places_of, "hash").select("me", "key", "at"), "shared_lines"
    )
    # Equal variants join through the earliest line of each kind, never pair by pair:
    # lines without the same word differ by one replacement, and a whole line differs
    # from a line without a word by one insertion. The earliest lines are aggregated
    # before they are exchanged, so a pattern that fills a third of the corpus is spread.
    same_place = stored(variants.groupBy("key", "at").agg(F.min("me").alias("earlier")), "earliest_without_word")
    other_kind = stored(
        same_place.groupBy("key", (F.col("at") >= 0).alias("whole")).agg(F.min("earlier").alias("earlier")),
        "earliest_of_kind",
    )
    pairs = join_by_size(variants, same_place, ["key", "at"], "inner", "3").select("me", "earlier").unionAll(
        join_by_size(variants.withColumn("whole", F.col("at") < 0), other_kind, ["key", "whole"], "inner", "3")
        .select("me", "earlier")
    ).where("earlier < me")
    pairs = pairs.select(F.col("me.hash").alias("hash"), F.col("earlier.hash").alias("earlier")).distinct()
    mine = lines.select("hash", "first", F.col("words").alias("a"))
    theirs = lines.select(F.col("hash").alias("earlier"), F.col("words").alias("b"))
    return (
        pairs.join(mine, "hash").join(theirs, "earlier")
        .where(_one_word_apart(F.col("a"), F.col("b")))
        .select("first.document", "first.line").distinct()
    )


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5
) -> DataFrame:
    """Remove every line that equals an earlier line, or is one word away from one.

    Every line with a letter or digit takes part, so blank lines, brackets and rulers
    stay. Only lines of at least ``min_words`` words are compared up to one word, as one
    word is much of a shorter line: any two lines of a single word are one replacement
    apart. In scripts without spaces, every character counts as a word. Lines are ordered by document id (null first), then by their
    place in it; white space between words does not count. A line goes if any earlier
    line of the corpus lies within one inserted, deleted or replaced word, even where
    that earlier line goes too; so the first line of every chain stays.

    Returns all columns of ``docs`` with the text rewritten, plus ``lines_removed``, which
    replaces that of an earlier run. A
    null text stays null and an empty one empty. Rows that repeat both id and text are
    treated alike: they keep the same lines.
    """
    text = F.col(text_col).cast("string")
    document = F.xxhash64(F.col(id_col), text)
    texts = docs.select(document.alias("document"), F.col(id_col).alias("id"), text.alias("text")).where("text is not null")
    words, n = _words(F.col("text")), F.size("words")
    lines = stored(
        _lines(texts).where(F.col("text").rlike(r"[\p{L}\p{N}]"))
        .select("document", "id", "line", words.alias("words"))
        .select(
            F.struct("id", "line", "document").alias("place"),
            F.xxhash64("words").alias("hash"),
            F.when(n >= min_words, _halves(F.col("words"), n)).alias("halves"),
        ),
        "lines",
    )
    distinct = stored(
        lines.groupBy("hash").agg(
            F.min("place").alias("first"), F.first("halves").alias("halves"), F.count("*").alias("lines")
        ),
        "distinct_lines",
    )
    repeated = stored(distinct.where("lines > 1").select("hash", "first"), "repeated_lines")
    copies = join_by_size(lines, repeated, "hash", "inner").where("place <> first").select("place.document", "place.line")
    removed = stored(
        copies.unionAll(_near_lines(texts, distinct)).groupBy("document").agg(F.collect_set("line").alias("__gone")),
        "removed_lines",
    ).withColumnRenamed("document", "__document")
    kept = F.array_join(
        F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("__gone", i)), "\n"
    )
    out = join_by_size(docs.withColumn("__document", document), removed, "__document", "left", "size(__gone)")
    return out.select(
        *[F.when(F.col("__gone").isNull(), text).otherwise(kept).alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "lines_removed"],
        F.coalesce(F.size("__gone"), F.lit(0)).alias("lines_removed"),
    )
