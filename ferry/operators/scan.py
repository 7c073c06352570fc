"""Distributed ordered scans: positions and running sums in an arrival order.

A window over the whole table would put every row in one task.  Instead the
order key is cut into value-range buckets; each (group, bucket) is one window
partition, per-bucket totals form a small table whose exclusive prefix gives
each bucket its offset, and the offsets are joined back.  A hot group is thus
split over many tasks, and the only single-partition step works on at most
``groups x buckets`` summary rows.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 1000

BUCKET = "_bucket"


def add_buckets(df: DataFrame, order: str, rows_per_bucket: int = ROWS_PER_BUCKET, *, buckets: int | None = None) -> DataFrame:
    """Add ``_bucket``, a value-range bucket of the integer column ``order``
    that is monotone in it.  One small aggregate job sizes the buckets.

    The ranges end at quantiles, so that buckets hold about as many rows each,
    whatever gaps and clusters the values have."""
    steps = buckets or MAX_BUCKETS
    stats = df.agg(F.percentile_approx(order, [i / steps for i in range(steps)], 10 * steps + 1000).alias("ends"),
                   F.count(F.lit(1)).alias("n")).first()
    buckets = buckets or max(1, min(MAX_BUCKETS, -(-stats["n"] // rows_per_bucket)))
    if not stats["ends"] or buckets == 1:
        return df.withColumn(BUCKET, F.lit(0).cast("long"))
    splits = [-math.inf, *sorted({float(stats["ends"][i * steps // buckets]) for i in range(1, buckets)}), math.inf]
    dealt = Bucketizer(splits=splits, inputCol=order, outputCol=BUCKET, handleInvalid="keep").transform(df)
    return dealt.withColumn(BUCKET, F.least(F.col(BUCKET), F.lit(len(splits) - 2)).cast("long"))


def _bucket_offsets(summary: DataFrame, by: list[str], sums: list[str]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.coalesce(F.sum(s).over(w), F.lit(0)).alias(f"_off_{s}") for s in sums]
    return summary.select(*by, BUCKET, *cols)


def join_groups(df: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Add the columns of ``groups`` to each row of ``df``; a null key is a group like any other."""
    renamed = groups.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return df.join(renamed, same, "inner").drop(*[f"_of_{k}" for k in keys])


def prefix_sums(df: DataFrame, by: list[str], order: str, values: dict[str, Column], *,
                inclusive: bool = False) -> DataFrame:
    """For each name -> numeric expression in ``values``, add that name holding
    the sum of the expression over earlier rows of the same ``by`` group in
    ``order`` (and the row itself when ``inclusive``).  Rows tied on ``order``
    are taken in an arbitrary but consistent order, which is exact when tied
    rows are copies of each other."""
    names = list(values)
    tmp = {n: f"_v_{n}" for n in names}
    df = add_buckets(df.select("*", *[values[n].alias(tmp[n]) for n in names]), order)
    part = by + [BUCKET]
    frame = (Window.unboundedPreceding, 0) if inclusive else (Window.unboundedPreceding, -1)
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(*frame)
    local = df.select("*", *[F.coalesce(F.sum(tmp[n]).over(w), F.lit(0)).alias(f"_loc_{n}") for n in names])
    summary = local.groupBy(*part).agg(*[F.sum(tmp[n]).alias(tmp[n]) for n in names])
    offsets = _bucket_offsets(summary, by, [tmp[n] for n in names])
    joined = join_groups(local, offsets, part)
    out = joined.select(*[c for c in df.columns if c not in tmp.values() and c != BUCKET],
                        *[(F.col(f"_loc_{n}") + F.col(f"_off_{tmp[n]}")).alias(n) for n in names])
    return out


def positions(df: DataFrame, by: list[str], order: str, name: str = "pos") -> DataFrame:
    """0-based position of each row within its ``by`` group in ``order``."""
    return prefix_sums(df, by, order, {name: F.lit(1).cast("long")})


def change_numbers(df: DataFrame, by: list[str], order: str, key: str, name: str = "run_no") -> DataFrame:
    """Number the runs of equal consecutive ``key`` values (gaps and islands):
    0 for the first run of each group, +1 whenever ``key`` differs from the
    previous row's value.  ``key`` must not be null."""
    df = add_buckets(df, order)
    part = by + [BUCKET]
    w = Window.partitionBy(*part).orderBy(order)
    wcum = w.rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag(key).over(w)
    local = df.withColumn("_chg", F.when(prev.isNull() | (prev != F.col(key)), 1).otherwise(0)) \
        .withColumn("_first", prev.isNull()) \
        .withColumn("_loc", F.sum(F.when(F.col("_first"), 0).otherwise(F.col("_chg"))).over(wcum))
    summary = local.groupBy(*part).agg(
        F.sum(F.when(F.col("_first"), 0).otherwise(F.col("_chg"))).alias("_inner"),
        F.min_by(key, order).alias("_first_key"),
        F.max_by(key, order).alias("_last_key"))
    wb = Window.partitionBy(*by).orderBy(BUCKET)
    prev_last = F.lag("_last_key").over(wb)
    summary = summary.withColumn("_head", F.when(prev_last.isNull(), 0)
                                 .when(prev_last != F.col("_first_key"), 1).otherwise(0))
    wb_ex = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(*part, (F.coalesce(F.sum(F.col("_inner") + F.col("_head")).over(wb_ex), F.lit(0))
                                     + F.col("_head")).alias("_off"))
    out = join_groups(local, offsets, part)
    return out.select(*[c for c in df.columns if c != BUCKET], (F.col("_off") + F.col("_loc")).alias(name))


def last_before(df: DataFrame, by: list[str], order: str, value: str, name: str) -> DataFrame:
    """Add the last ``value`` that is not null among earlier rows of the same
    ``by`` group in ``order``; null if there is none.  A group may be of any size."""
    df = add_buckets(df, order)
    part = by + [BUCKET]
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ends = df.groupBy(*part).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_end"))
    wb = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*part, F.last("_end", ignorenulls=True).over(wb).alias("_carried"))
    out = join_groups(df.withColumn("_own", F.last(value, ignorenulls=True).over(w)), carried, part)
    return out.withColumn(name, F.coalesce("_own", "_carried")).drop("_own", "_carried", BUCKET)
