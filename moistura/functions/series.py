"""Per-site daily series: calendars and the row-window recipes.

All windows run on the daily grain, partitioned by site, so a window partition
holds one site's days (a few thousand rows) however many readings the site has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Differences up to this size count as equal.
ROUNDING = 1e-9


def daily_calendar(spans: DataFrame, keys: list[str], start: str = "start_date",
                   end: str = "end_date", date_col: str = "date") -> DataFrame:
    """One row per key and calendar day from ``start`` to ``end``, both inclusive."""
    return spans.select(*keys, F.explode(F.sequence(F.col(start), F.col(end))).alias(date_col))


def first_per_group(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each group in the given order, whatever its values."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def interpolate_gaps(df: DataFrame, value: str, limit: int, keys: list[str] | None = None,
                     order: str = "date", out: str | None = None) -> DataFrame:
    """Linear gap filling by row position, bounded by ``limit`` rows.

    A null at row ``i`` with nearest known rows ``p`` before and ``n`` after is
    filled when ``i - p <= limit`` or ``n - i <= limit``: linearly between both
    anchors when both exist (however far the other one is), else with the one
    anchor's value. Longer gaps keep null middles. Run it on a dense calendar.
    """
    keys = keys or ["site"]
    out = out or value
    asc = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    running_asc = asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_desc = desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    known_rn = F.when(v.isNotNull(), F.col("_i"))
    staged = (df.withColumn("_i", F.row_number().over(asc))
              .withColumn("_p", F.last(known_rn, ignorenulls=True).over(running_asc))
              .withColumn("_vp", F.last(v, ignorenulls=True).over(running_asc))
              .withColumn("_n", F.last(known_rn, ignorenulls=True).over(running_desc))
              .withColumn("_vn", F.last(v, ignorenulls=True).over(running_desc)))
    i, p, n, vp, vn = (F.col(c) for c in ("_i", "_p", "_n", "_vp", "_vn"))
    near_prev = (i - p) <= limit
    near_next = (n - i) <= limit
    both = p.isNotNull() & n.isNotNull()
    filled = (F.when(v.isNotNull(), v)
              .when(both & (near_prev | near_next), vp + (vn - vp) * (i - p) / (n - p))
              .when(p.isNotNull() & n.isNull() & near_prev, vp)
              .when(n.isNotNull() & p.isNull() & near_next, vn))
    return staged.withColumn(out, filled).drop("_i", "_p", "_vp", "_n", "_vn")


def dry_days(df: DataFrame, precip: str = "P", keys: list[str] | None = None,
             order: str = "date", out: str = "DD") -> DataFrame:
    """Consecutive dry days: 0 when precipitation > 0, else previous + 1.

    A null counts as dry and a dry first row counts 1. Computed as the distance
    to the last wet row, so it is one running window rather than a loop.
    """
    keys = keys or ["site"]
    w = Window.partitionBy(*keys).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rn = F.row_number().over(w)
    last_wet = F.max(F.when(F.col(precip) > 0, F.col("_rn"))).over(running)
    return (df.withColumn("_rn", rn)
            .withColumn(out, (F.col("_rn") - F.coalesce(last_wet, F.lit(0))).cast("double"))
            .drop("_rn"))


def smooth_series(df: DataFrame, cols: list[str], size: int = 15, lead: int = 3,
                  keys: list[str] | None = None, order: str = "date",
                  suffix: str = "_smooth") -> DataFrame:
    """Moving mean over rows ``i-(size-1-lead) .. i+lead``, null unless all rows are present."""
    keys = keys or ["site"]
    frame = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(size - 1 - lead), lead)
    for c in cols:
        df = df.withColumn(c + suffix, F.when(F.count(c).over(frame) == size, F.avg(c).over(frame)))
    return df


def departures(df: DataFrame, value: str, expected: str, deviations: float, keys: list[str] | None = None,
               out: str = "score") -> DataFrame:
    """Rows where ``value`` is more than ``deviations`` sample deviations of its own series off ``expected``.

    ``out`` is the signed number of deviations. Series whose differences are all
    equal, but for rounding, have no such rows.
    """
    whole = Window.partitionBy(*(keys or ["site"]))
    off = F.col(value) - F.col(expected)
    spread = F.when(F.max("_off").over(whole) - F.min("_off").over(whole) > ROUNDING, F.stddev_samp("_off").over(whole))
    return (df.withColumn("_off", off).withColumn("_spread", spread)
            .where(F.abs("_off") > deviations * F.col("_spread"))
            .withColumn(out, F.col("_off") / F.col("_spread")).drop("_off", "_spread"))


def seasonal_percentile(df: DataFrame, value: str, keys: list[str] | None = None, reach: int = 15,
                        date_col: str = "date") -> DataFrame:
    """Rank each day's ``value`` among the same season's days of all years of its series.

    A day belongs to the season of every calendar day at most ``reach`` days
    away, across the turn of the year too; 29 February shares the season of the
    28th. Adds ``percentile`` (share of lower values plus half of the equal
    ones, in %), ``season_days`` and ``years``. Every season is ranked by itself,
    so no task holds more than one season of one series.
    """
    keys = keys or ["site"]
    number = lambda day: F.month(day) * 100 + F.dayofmonth(day)
    near = F.explode(F.sequence(F.date_sub(date_col, reach), F.date_add(date_col, reach)))
    own = F.when(number(date_col) == 229, 228).otherwise(number(date_col))
    members = df.withColumn("_near", near).withColumn("_season", number("_near")).where("_season != 229").drop("_near")
    season = Window.partitionBy(*keys, "_season")
    group = ", ".join(f"`{k}`" for k in [*keys, "_season"])
    up_to = lambda end: F.expr(f"count(*) OVER (PARTITION BY {group} ORDER BY `{value}` RANGE BETWEEN UNBOUNDED PRECEDING AND {end})")
    lower, not_higher = up_to(f"{ROUNDING}D PRECEDING"), up_to(f"{ROUNDING}D FOLLOWING")
    return (members.withColumns({"_lower": lower, "_not_higher": not_higher, "season_days": F.count("*").over(season),
                                 "years": F.size(F.collect_set(F.year(date_col)).over(season))})
            .where(F.col("_season") == own)
            .withColumn("percentile", 50.0 * (F.col("_lower") + F.col("_not_higher")) / F.col("season_days"))
            .drop("_season", "_lower", "_not_higher"))


def fill_calendar_gaps(daily: DataFrame, keys: list[str], date_col: str = "date") -> DataFrame:
    """Add the missing days between each key's first and last day, with null values.

    A ``lead`` window over each key's days (daily grain, so bounded) stretches
    every row up to the day before the next one; the added days keep the keys
    only. The source of ``daily`` is read once.
    """
    following = F.date_sub(F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col)), 1)
    days = F.sequence(F.col(date_col), F.greatest(F.col(date_col), following))
    stretched = daily.withColumn("_days", days).select("*", F.explode_outer("_days").alias("_day"))
    own = F.col("_day").eqNullSafe(F.col(date_col))
    return stretched.select(*[
        F.col("_day").alias(c) if c == date_col else F.col(c) if c in keys else F.when(own, F.col(c)).alias(c)
        for c in daily.columns])
