"""Column expressions shared by the operators.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation. Distributed helpers that need more than one expression live in
``shopframe.functions.ranking`` and ``shopframe.functions.histogram``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode white-space code points (those Python's str.isspace accepts):
# controls U+0009-U+000D and U+001C-U+001F, space U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CODEPOINTS = ([*range(0x09, 0x0E), *range(0x1C, 0x20), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                          0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
WHITESPACE_CHARS = "".join(map(chr, WHITESPACE_CODEPOINTS))

DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept.

    ``btrim`` with a character set is a plain scan from both ends, cheaper per
    row than a regular expression.
    """
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end`` (truncated toward 0)."""
    return F.timestamp_diff("DAY", col_of(start), col_of(end)).cast("int")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that yields null instead of failing on a zero denominator."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


MONEY_SCALE = 10_000


def money_sum(c: str | Column) -> Column:
    """Exact, order-independent sum of money amounts (up to 4 decimals), as double.

    Amounts are scaled to integer ten-thousandths and summed as ``long``, so
    equal totals compare equal whatever the summation order (ties in rankings
    stay ties) while the aggregation stays in fast integer code.
    """
    return F.sum(F.round(col_of(c) * F.lit(MONEY_SCALE)).cast("long")) / F.lit(float(MONEY_SCALE))


def pct(num: str | Column, den: str | Column) -> Column:
    """100 x num / den, null on a zero denominator."""
    return safe_div(col_of(num) * F.lit(100.0), den)


def month_label(ts: str | Column) -> Column:
    """``yyyy-MM`` label of a timestamp or date."""
    return F.date_format(col_of(ts), "yyyy-MM")


def day_name(ts: str | Column) -> Column:
    """English full weekday name (``Monday`` ... ``Sunday``)."""
    return F.date_format(col_of(ts), "EEEE")


def iso_day_index(ts: str | Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(col_of(ts)) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def ordinal_of(c: str | Column, levels: list[str]) -> Column:
    """1-based position of the value in ``levels``; null when absent or null."""
    arr = F.array(*[F.lit(v) for v in levels])
    pos = F.array_position(arr, col_of(c))
    return F.when(pos > 0, pos.cast("int"))


def first_by_order(value: str | Column, *order: str | Column) -> Column:
    """Value of the row with the smallest ``order`` tuple (nulls in value skipped by caller)."""
    key = F.struct(*[col_of(o) for o in order], col_of(value).alias("_v"))
    return F.min(key)["_v"]


def flag_extreme(value: str | Column, tie: str | Column, partition: list[str] | None = None,
                 largest: bool = True) -> Column:
    """Boolean column true on the single row holding the extreme ``value``.

    Ties go to the smallest ``tie``. Without ``partition`` the window runs
    over the whole frame, so use it only on bounded results (hours, months,
    segments), never on customer- or line-level rows.
    """
    from pyspark.sql import Window
    v = col_of(value)
    order = [v.desc_nulls_last() if largest else v.asc_nulls_last(), col_of(tie).asc()]
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    return (F.row_number().over(w) == 1) & v.isNotNull()
