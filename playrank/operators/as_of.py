"""As-of joins: what was current at a time.

Two ways, by what grows. A row that many others look up, such as a store page,
becomes an interval of validity and is found by an equality and a range. Where both sides
are long and one key can hold a large share of them, time is cut into slices:
the latest row is looked for within the slice, and what was current before the slice is
carried into it, so no key's whole history meets in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(rows: DataFrame, keys: list[str], time: str, tie: str) -> DataFrame:
    """Adds ``valid_until``: when the next row of the same ``keys`` takes over (NULL: never).

    Rows are ordered by ``time``, then ``tie``. For tables in which a key has few rows.
    """
    return rows.withColumn("valid_until", F.lead(time).over(Window.partitionBy(*keys).orderBy(time, tie)))


def valid_at(at: Column, since: Column, until: Column) -> Column:
    """Whether a row with this validity is the current one at a time; its own start counts."""
    return (since <= at) & (until.isNull() | (at < until))


def latest_before(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, value: str,
                  slice_hours: int = 24) -> DataFrame:
    """``left`` with ``value``: that of the last ``right`` row of the same ``key`` at or before ``left_time``, else NULL.

    Of rows at the same time, the greatest ``value`` counts. Keys and times are not null.
    """
    cut = lambda time: F.floor(F.unix_micros(time) / (slice_hours * 3_600_000_000))
    rows = left.select(key, F.col(left_time).alias("_time"), cut(left_time).alias("_slice"), F.struct(*left.columns).alias("_row"))
    found = right.select(key, F.col(right_time).alias("_time"), cut(right_time).alias("_slice"), F.col(value).alias("_found"))

    # What each slice hands on; a key has one row for each slice at most.
    last = found.groupBy(key, "_slice").agg(F.max(F.struct("_time", "_found")).alias("_last"))
    slices = rows.select(key, "_slice").distinct().join(last, [key, "_slice"], "full")
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(key, "_slice", F.last("_last", ignorenulls=True).over(earlier)["_found"].alias("_carried"))

    events = rows.unionByName(found, allowMissingColumns=True)
    so_far = Window.partitionBy(key, "_slice").orderBy("_time", F.col("_row").isNotNull(), "_found").rowsBetween(Window.unboundedPreceding, 0)
    within = events.withColumn("_found", F.last("_found", ignorenulls=True).over(so_far)).where("_row is not null")
    return within.join(carried, [key, "_slice"]).select("_row.*", F.coalesce("_found", "_carried").alias(value))
