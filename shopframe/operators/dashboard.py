"""House-sales dashboard tables: price histograms, daily and calendar averages,
category heatmap, zip-code map and the calendar cross-filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions import flag_extreme, ordinal_of
from shopframe.functions.histogram import fixed_width_histogram

# Bin widths of the dashboard's histograms (price in dollars, rooms in counts).
PRICE_BIN_WIDTHS = {"price": 31258.0, "bedrooms": 1.226, "bathrooms": 0.699}
# Manual sort orders of the heatmap axes, best first.
VIEW_ORDER = ["Excellent", "Good", "Average", "Fair", "No View"]
CONDITION_ORDER = ["Poor- Worn out", "Fair- Badly worn", "Average", "Good", "Very Good"]


def price_bins(slice_rows: DataFrame, widths: dict[str, float] = PRICE_BIN_WIDTHS) -> DataFrame:
    """Fixed-width histograms (anchored at 0) of price, bedrooms and bathrooms."""
    parts = []
    for measure, width in widths.items():
        h = fixed_width_histogram(slice_rows, measure, width)
        parts.append(h.select(F.lit(measure).alias("measure"), "bin", "lower", "upper", "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_average(month_rows: DataFrame) -> DataFrame:
    """Mean price and sales per sale_date; the day with the highest mean is the peak."""
    per = month_rows.groupBy("sale_date").agg(F.avg("price").alias("avg_price"),
                                              F.count(F.lit(1)).cast("long").alias("sales"))
    return per.select("sale_date", "avg_price", "sales", flag_extreme("avg_price", "sale_date").alias("is_peak"))


def sunday_week(d: Column) -> Column:
    """Week of year with weeks starting on Sunday and week 1 holding 1 January."""
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    offset = F.dayofweek(jan1) - 1
    return (F.floor((F.dayofyear(d) - 1 + offset) / 7) + 1).cast("int")


def calendar_cells(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    d = F.col(date_col)
    return df.withColumns({"week": sunday_week(d), "weekday": F.dayofweek(d).cast("int"),
                           "day": F.dayofmonth(d).cast("int")})


def calendar_heatmap(slice_rows: DataFrame) -> DataFrame:
    """Mean price and sales per day, with its (week, weekday) cell and day of month."""
    per = slice_rows.groupBy("sale_date").agg(F.avg("price").alias("avg_price"),
                                              F.count(F.lit(1)).cast("long").alias("sales"))
    return calendar_cells(per).select("sale_date", "week", "weekday", "day", "avg_price", "sales")


def category_heatmap(slice_rows: DataFrame) -> DataFrame:
    """Mean price and sales per (view, condition), with the axes' manual order."""
    per = slice_rows.groupBy("view", "condition").agg(F.avg("price").alias("avg_price"),
                                                      F.count(F.lit(1)).cast("long").alias("sales"))
    return per.select("view", "condition", ordinal_of("view", VIEW_ORDER).alias("view_order"),
                      ordinal_of("condition", CONDITION_ORDER).alias("condition_order"), "avg_price", "sales")


def area_average(month_rows: DataFrame) -> DataFrame:
    """Mean price and sales per zero-padded 5-character zip code."""
    return month_rows.groupBy(F.lpad(F.col("zipcode").cast("string"), 5, "0").alias("zip")).agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).cast("long").alias("sales"))


def cross_filter(slice_rows: DataFrame, picks: DataFrame | None) -> DataFrame:
    """Rows whose sale_date falls in a picked (day, week, weekday) cell; all rows
    when nothing is picked. The pick set is a small user selection, broadcast."""
    if picks is None:
        return slice_rows
    cells = calendar_cells(slice_rows)
    kept = cells.join(F.broadcast(picks.select("day", "week", "weekday").distinct()),
                      ["day", "week", "weekday"], "left_semi")
    # An empty pick set keeps everything: test emptiness lazily with a one-row count.
    n_picks = picks.agg(F.count(F.lit(1)).alias("_n"))
    everything = cells.crossJoin(F.broadcast(n_picks)).where(F.col("_n") == 0).drop("_n")
    return kept.unionByName(everything).select(*slice_rows.columns)
