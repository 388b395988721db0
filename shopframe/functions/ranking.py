"""Global order statistics without a single-task window.

A window with an ``orderBy`` and no ``partitionBy`` sends every row to one
task. For customer- or line-level data that does not scale, so global ranks,
running totals and exact percentiles are computed in three distributed steps:

1. Range-partition the rows by the ordering tuple, so that every partition
   holds one stretch of the order. The tuple includes a unique key where ties
   are possible, so a value shared by a third of the rows still spreads over
   many partitions.
2. Tag every row with its partition and materialise the frame once, so every
   branch of the plan sees the same tags. Total each partition and turn the
   totals (one row per partition) into offsets.
3. Rank or sum within each partition's rows, then add the offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used for intermediate frames that a plan consumes several times, so the
    upstream work runs once and the lineage is cut for recovery.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def running_totals(df: DataFrame, order_cols: list[str], weights: dict[str, str | Column | None],
                   buckets: int | None = None) -> DataFrame:
    """Add, for each ``out_col: weight`` pair, the inclusive running sum of the
    weight in ascending ``order_cols`` order, all in one distributed pass.

    A ``None`` weight counts rows (a 1-based row number); ``order_cols`` must
    then identify rows uniquely for the result to be deterministic. Order
    columns must not be null.
    """
    outs = list(weights)
    w_cols = {f"_w{i}": (F.lit(1).cast("long") if w is None else (F.col(w) if isinstance(w, str) else w))
              for i, w in enumerate(weights.values())}
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.withColumns(w_cols).repartitionByRange(buckets, *order_cols)
    tagged = materialize(ordered.withColumn("_bucket", F.spark_partition_id()))
    totals = tagged.groupBy("_bucket").agg(*[F.sum(w).alias(f"{w}_t") for w in w_cols])
    # One row per partition: a single-partition window over them is cheap.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"{w}_t").over(before), F.lit(0)).alias(f"{w}_o")
                                         for w in w_cols])
    within = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.withColumns({f"{w}_l": F.sum(w).over(within) for w in w_cols}).join(F.broadcast(offsets), "_bucket")
    out = out.withColumns({o: F.col(f"{w}_o") + F.col(f"{w}_l") for o, w in zip(outs, w_cols)})
    return out.drop("_bucket", *w_cols, *[f"{w}_o" for w in w_cols], *[f"{w}_l" for w in w_cols])


def running_total(df: DataFrame, order_cols: list[str], weight: str | Column | None = None,
                  out_col: str = "running_total", buckets: int | None = None) -> DataFrame:
    """Inclusive running sum of one ``weight`` (row number when None); see ``running_totals``."""
    return running_totals(df, order_cols, {out_col: weight}, buckets)


def global_rank(df: DataFrame, order_cols: list[str], out_col: str = "rank",
                buckets: int | None = None) -> DataFrame:
    """1-based position of each row in ascending ``order_cols`` order (a total order)."""
    return running_total(df, order_cols, None, out_col, buckets).withColumn(out_col, F.col(out_col).cast("long"))


def exact_percentiles(df: DataFrame, value_col: str, probs: list[float],
                      names: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """One-row frame of exact percentiles of ``value_col`` (nulls skipped).

    Linear interpolation between order statistics at 0-based position
    ``p * (n - 1)``, the same rule as ``percentile`` and pandas' default. The
    work is a distributed count per distinct value followed by a distributed
    running total, so no task buffers all values. Null output when empty.
    """
    names = names or [f"p{int(round(p * 100))}" for p in probs]
    counts = (df.select(F.col(value_col).cast("double").alias("_v"))
              .where(F.col("_v").isNotNull())
              .groupBy("_v").agg(F.count(F.lit(1)).alias("_c")))
    cum = running_total(counts, ["_v"], "_c", "_cum", buckets)
    n = cum.agg(F.sum("_c").alias("_n"))
    joined = cum.crossJoin(F.broadcast(n))
    aggs = []
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (F.col("_n") - F.lit(1))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        start = F.col("_cum") - F.col("_c")
        aggs.append(F.max(F.when((start <= lo) & (lo < F.col("_cum")), F.col("_v"))).alias(f"{name}__lo"))
        aggs.append(F.max(F.when((start <= hi) & (hi < F.col("_cum")), F.col("_v"))).alias(f"{name}__hi"))
        aggs.append(F.first(pos - lo).alias(f"{name}__frac"))
    stats = joined.agg(*aggs)
    out = []
    for name in names:
        lo_v, hi_v, frac = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__frac")
        out.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return stats.select(*out)
