"""Scalar column expressions: time parsing, missing values, unit conversion, indices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_SENTINEL = -9999.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_timestamp(c: str | Column) -> Column:
    """``yyyyMMddHHmm`` text to a naive timestamp; anything else gives null.

    Built from the digits so the wall-clock time never passes through a time zone.
    """
    s = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).try_cast("int")

    parsed = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2),
                                      part(11, 2), F.lit(0))
    return F.when(s.rlike(r"^[0-9]{12}$"), parsed)


def parse_day_first_date(c: str | Column) -> Column:
    """Strict ``dd/MM/yyyy``: two-digit day and month, four-digit year, a real date."""
    s = _col(c)
    return F.when(s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(s, "dd/MM/yyyy"))


def epoch_ms_to_date(c: str | Column) -> Column:
    """Epoch milliseconds to the UTC calendar day, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86_400_000)).cast("int"))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; Spark would otherwise sort and compare NaN above every number."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def coerce_numeric(c: str | Column) -> Column:
    """Text of a plain decimal number to double; anything else, ``NaN`` and ``41.5d`` too, to null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def sentinel_to_null(c: str | Column, sentinel: float = MISSING_SENTINEL) -> Column:
    """The file's missing marker (``-9999``) and NaN both become null."""
    x = nan_to_null(c)
    return F.when(x != F.lit(sentinel), x)


def convert_units(c: str | Column, scale: float = 1.0, offset: float = 0.0) -> Column:
    """Linear unit conversion ``c * scale + offset``."""
    x = _col(c)
    if scale != 1.0:
        x = x * F.lit(scale)
    if offset != 0.0:
        x = x + F.lit(offset)
    return x


def mean_across(cols: list[str | Column]) -> Column:
    """Row-wise mean of the non-null columns, null when none has a value."""
    cols = [_col(c) for c in cols]
    if not cols:
        return F.lit(None).cast("double")
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cols])
    count = count_present(cols)
    return F.when(count > 0, total / count)


def count_present(cols: list[str | Column]) -> Column:
    """Number of non-null columns in the row, as int."""
    cols = [_col(c) for c in cols]
    if not cols:
        return F.lit(0)
    return reduce(lambda a, b: a + b, [F.when(c.isNotNull(), 1).otherwise(0) for c in cols])


def normalized_difference(a: str | Column, b: str | Column) -> Column:
    """``(a - b) / (a + b)``; null when a band is null or the sum is zero."""
    a, b = _col(a), _col(b)
    return F.try_divide(a - b, a + b)


def is_good_reading(flag: str = "flag", value: str = "value", good_flag: str = "G") -> Column:
    """Flag exactly ``G`` (no trimming, case matters) and a value that is neither null nor NaN."""
    v = F.col(value)
    return (F.col(flag) == F.lit(good_flag)) & v.isNotNull() & ~F.isnan(v)
