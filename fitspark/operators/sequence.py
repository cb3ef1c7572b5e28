"""Order-dependent operators that stay parallel.

A window over a whole table with no partition key runs in one task. These helpers
instead range-partition the rows on the ordering key into slices, compute the
running value inside each slice, and add a carry from the earlier slices. The carry
table has one row per slice (its size is bounded by the slice count, never by the
data), so broadcasting it is safe. A single key that holds a third of all rows is
split across slices like any other range of the ordering.

Range borders come from a sample that each execution draws anew, so the sliced rows are
checkpointed before the rows and their carry are read from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitspark.session import checkpoint

_SLICE = "_slice"


def _slices(df: DataFrame, order: list[Column], n: int | None) -> DataFrame:
    if _SLICE in df.columns:  # dealt out before, in the same order
        return df
    if n is None:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpoint(df.repartitionByRange(max(int(n), 1), *order).withColumn(_SLICE, F.spark_partition_id()))


def _sort_keys(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def running_sum(
    df: DataFrame,
    order,
    value: str,
    out: str,
    inclusive: bool = True,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows before this one in ``order``
    (and this row too when inclusive). ``order`` should make rows unique; rows tied on
    it are summed in an unspecified order."""
    keys = _sort_keys(order)
    ranged = _slices(df, keys, slices)
    within = Window.partitionBy(_SLICE).orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(within))
    totals = ranged.groupBy(_SLICE).agg(F.sum(value).alias("_total"))
    earlier = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(_SLICE, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carry"))
    result = local.join(F.broadcast(carry), _SLICE, "left")
    running = F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_local")
    if not inclusive:
        running = running - F.coalesce(F.col(value), F.lit(0))
    return result.withColumn(out, running).drop(_SLICE, "_local", "_carry")


# How the results of two parts of a group make the result of both; NULL is no result.
_COMBINE = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.min: F.least,
    F.max: F.greatest,
}


def running_in_group(
    df: DataFrame,
    group: list[str],
    order,
    value: str,
    out: str,
    function=F.sum,
    inclusive: bool = True,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out`` = ``function`` (F.sum, F.min or F.max) of ``value`` over the rows of the
    same group before this one in ``order`` (and this row too when inclusive).

    NULL is a group like any other. A group larger than a slice is split: its rows start
    from the result of its parts in earlier slices, so every group's result depends on its
    own values only. Rows tied on ``order`` are taken in an unspecified order.
    """
    keys = [F.col(c) for c in group] + _sort_keys(order)
    own = F.struct(*group)
    ranged = _slices(df, keys, slices)
    last_row = Window.currentRow if inclusive else -1
    # Without the group's own columns, rows that come sorted by group and order stay as they are.
    within = Window.partitionBy(_SLICE, *group).orderBy(*_sort_keys(order)).rowsBetween(Window.unboundedPreceding, last_row)
    local = ranged.withColumn("_local", function(value).over(within))
    # Only the last group of a slice can go on in the next one.
    ends = ranged.groupBy(_SLICE).agg(F.min(own).alias("_first"), F.max(own).alias("_last"))
    parts = ranged.join(F.broadcast(ends), _SLICE).where(own.eqNullSafe(F.col("_last"))).groupBy(_SLICE).agg(
        F.first("_last").alias("_last"), function(value).alias("_part")
    )
    earlier = parts.select(F.col(_SLICE).alias("_earlier"), "_last", "_part")
    goes_on = F.col("_first").eqNullSafe(F.col("_last")) & (F.col("_earlier") < F.col(_SLICE))
    carry = ends.select(_SLICE, "_first").join(earlier, goes_on).groupBy(_SLICE, "_first").agg(
        function("_part").alias("_carry")
    )
    joined = local.join(F.broadcast(carry), _SLICE, "left")
    both = _COMBINE[function](F.col("_carry"), F.col("_local"))
    result = joined.withColumn(out, F.when(own.eqNullSafe(F.col("_first")), both).otherwise(F.col("_local")))
    return result.drop("_local", "_first", "_carry", *([] if _SLICE in df.columns else [_SLICE]))


def previous_in_group(
    df: DataFrame,
    group: str,
    order,
    columns: list[str],
    prefix: str = "prev_",
    slices: int | None = None,
    keep_slices: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` holding column c of the preceding row of the same group.

    Rows are ordered by (group, *order). The first row of a group gets NULLs. A group
    larger than a slice is split across slices; the first row of each slice takes its
    predecessor from the last row of the nearest earlier non-empty slice when that row
    belongs to the same group. With ``keep_slices``, a helper that is called next on the
    result with the same order reuses its slices.
    """
    keys = [F.col(group)] + _sort_keys(order)
    ranged = _slices(df, keys, slices)
    w = Window.partitionBy(_SLICE).orderBy(*keys)
    local = ranged.withColumn("_prev_group", F.lag(group).over(w)).withColumn(
        "_first_in_slice", F.row_number().over(w) == 1
    )
    same = F.col("_prev_group") == F.col(group)
    for c in columns:
        local = local.withColumn(prefix + c, F.when(same, F.lag(c).over(w)))
    last_struct = F.struct(*keys, *[F.col(c) for c in columns])
    ends = ranged.groupBy(_SLICE).agg(F.max_by(F.struct(F.col(group).alias("_g"), *[F.col(c) for c in columns]), last_struct).alias("_end"))
    earlier = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(_SLICE, F.last("_end", ignorenulls=True).over(earlier).alias("_carry"))
    joined = local.join(F.broadcast(carry), _SLICE, "left")
    from_carry = F.col("_first_in_slice") & (F.col("_carry._g") == F.col(group))
    for c in columns:
        joined = joined.withColumn(
            prefix + c, F.when(from_carry, F.col(f"_carry.{c}")).otherwise(F.col(prefix + c))
        )
    return joined.drop("_first_in_slice", "_carry", "_prev_group", *([] if keep_slices else [_SLICE]))


def sequence_numbers(df: DataFrame, order, out: str, start: Column | int = 0, slices: int | None = None) -> DataFrame:
    """Add ``out`` = start + 1-based position of the row in ``order``, without gaps."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    numbered = running_sum(ones, order, "_one", out, inclusive=True, slices=slices)
    base = start if isinstance(start, Column) else F.lit(int(start))
    return numbered.withColumn(out, (base + F.col(out)).cast("long")).drop("_one")


def nearest_in_time(
    probes: DataFrame,
    probe_time: str,
    candidates: DataFrame,
    cand_time: str,
    payload: list[str],
    slices: int | None = None,
) -> DataFrame:
    """For each probe, the candidate whose time is closest in either direction.

    ``candidates`` must hold at most one row per distinct time (reduce ties first).
    Ties between an earlier and a later candidate at equal distance go to the later
    one. Probes with a NULL time, or no candidates at all, get NULL candidate columns.
    Adds ``match`` = struct(time, *payload) to every probe row.

    Probes are first reduced to their distinct times (combined map-side), so a time
    shared by a third of all probes is one row on the time line; the answers are joined
    back to the probes on their time, a join that adaptive execution splits when one
    time is hot.
    """
    cand = candidates.select(
        F.col(cand_time).alias("_t"), F.lit(0).alias("_kind"),
        F.struct(F.col(cand_time).alias("time"), *[F.col(c) for c in payload]).alias("_cand"),
    )
    cand_type = cand.schema["_cand"].dataType
    times = probes.where(F.col(probe_time).isNotNull()).select(F.col(probe_time).alias("_t")).distinct()
    timeline = cand.unionByName(times.select("_t", F.lit(1).alias("_kind"), F.lit(None).cast(cand_type).alias("_cand")))
    keys = [F.col("_t"), F.col("_kind")]
    ranged = _slices(timeline, keys, slices)
    before_w = Window.partitionBy(_SLICE).orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after_w = Window.partitionBy(_SLICE).orderBy(*keys).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    local = ranged.withColumn("_before", F.last("_cand", ignorenulls=True).over(before_w)).withColumn(
        "_after", F.first("_cand", ignorenulls=True).over(after_w)
    )
    bounds = ranged.where(F.col("_kind") == 0).groupBy(_SLICE).agg(
        F.max_by("_cand", "_t").alias("_last"), F.min_by("_cand", "_t").alias("_first")
    )
    carry = ranged.select(_SLICE).distinct().join(bounds, _SLICE, "left").select(
        _SLICE,
        F.last("_last", ignorenulls=True).over(Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_before"),
        F.first("_first", ignorenulls=True).over(Window.orderBy(_SLICE).rowsBetween(1, Window.unboundedFollowing)).alias("_carry_after"),
    )
    probed = local.where(F.col("_kind") == 1).join(F.broadcast(carry), _SLICE, "left")
    before = F.coalesce(F.col("_before"), F.col("_carry_before"))
    after = F.coalesce(F.col("_after"), F.col("_carry_after"))
    gap_before = F.unix_micros(F.col("_t")) - F.unix_micros(before["time"])
    gap_after = F.unix_micros(after["time"]) - F.unix_micros(F.col("_t"))
    pick = (
        F.when(before.isNull(), after)
        .when(after.isNull(), before)
        .when(gap_after <= gap_before, after)
        .otherwise(before)
    )
    answers = probed.select(F.col("_t").alias(probe_time), pick.alias("match"))
    return probes.join(answers, probe_time, "left").select(*probes.columns, "match")
