"""Histogram helpers: equal-width bins over a range, and fixed-width bins anchored at 0.

Both emit empty bins. Counting is a distributed ``groupBy``; only the
per-group ranges (one row per group) are broadcast, and the spine of bins is
generated from those ranges, so its size is ``groups x bins``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(df: DataFrame, value_col: str, bins: int,
                          group_cols: list[str] | None = None) -> DataFrame:
    """Equal-width histogram of ``value_col`` per group over the group's own range.

    lo, hi are the group's min and max (widened by 0.5 each side when equal);
    bin b covers [lo + b*w, lo + (b+1)*w) and the last bin also holds hi.
    Returns ``group_cols + [bin, lower, upper, count]``, one row per bin.
    """
    groups = list(group_cols or [])
    vals = df.select(*groups, F.col(value_col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    rng = (vals.groupBy(*groups).agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0"))
           .select(*groups,
                   F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                   F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
           .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins)))
    b = F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")).cast("int")
    counted = (vals.join(F.broadcast(rng), groups) if groups else vals.crossJoin(F.broadcast(rng)))
    counts = (counted.withColumn("bin", F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)))
              .groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("count")))
    spine = rng.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = (spine.join(counts, groups + ["bin"], "left")
           .select(*groups, F.col("bin").cast("int").alias("bin"),
                   (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
                   (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
                   F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))
    return out


def fixed_width_histogram(df: DataFrame, value_col: str, width: float,
                          group_cols: list[str] | None = None) -> DataFrame:
    """Bins of ``width`` anchored at 0: bin = floor(x / width), empty bins between
    the lowest and highest non-empty bin included."""
    groups = list(group_cols or [])
    vals = (df.select(*groups, F.col(value_col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
            .withColumn("bin", F.floor(F.col("_x") / F.lit(float(width))).cast("long")))
    counts = vals.groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("count"))
    rng = counts.groupBy(*groups).agg(F.min("bin").alias("_b0"), F.max("bin").alias("_b1"))
    spine = rng.select(*groups, F.explode(F.sequence("_b0", "_b1")).alias("bin"))
    return (spine.join(counts, groups + ["bin"], "left")
            .select(*groups, F.col("bin").cast("long").alias("bin"),
                    (F.col("bin") * F.lit(float(width))).alias("lower"),
                    ((F.col("bin") + 1) * F.lit(float(width))).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))
