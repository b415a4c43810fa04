"""Calendar and holiday-season features of week-start dates.

Features are computed once per *distinct* date and joined back, so the work
grows with the number of weeks in the history, not with the number of rows.

Holiday seasons are a range join: a holiday row is in season for date ``w``
when ``-6 <= holiday - w <= pre_window_days``, that is ``w`` lies in
``[holiday - pre_window_days, holiday + 6]``. Each holiday is expanded to the
days of that interval (at most ``pre_window_days + 7`` rows) and equi-joined to
the dates, so no cross product is formed. The distance to the nearest holiday is
an as-of join: dates and holidays are put on one timeline and the previous and
next holiday are found with ``last``/``first`` over row frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ("year", "month", "quarter", "weekofyear", "is_month_start", "is_month_end", "is_year_end")
HOLIDAY_COLUMNS = ("is_tet_season", "is_mid_autumn_season", "is_national_day", "is_holiday_season",
                   "days_to_nearest_holiday")
# Holidays with a flag of their own, and the flag's column.
NAMED_SEASONS = (("tet", "is_tet_season"), ("mid_autumn", "is_mid_autumn_season"),
                 ("national_day", "is_national_day"))
# Days after a holiday that still count as its season.
DAYS_AFTER_HOLIDAY = 6


def calendar_columns(date_col: str = "week_start") -> list[F.Column]:
    """Calendar attributes of the date itself; calendar year next to the ISO week on purpose."""
    d = F.col(date_col)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.quarter(d).alias("quarter"),
            F.weekofyear(d).alias("weekofyear"),
            (F.dayofmonth(d) == 1).cast("int").alias("is_month_start"),
            (d == F.last_day(d)).cast("int").alias("is_month_end"),
            F.month(d).isin(11, 12).cast("int").alias("is_year_end")]


def add_calendar_features(df: DataFrame, date_col: str = "week_start") -> DataFrame:
    """Append the seven calendar columns (pure expressions, no shuffle)."""
    return df.select("*", *calendar_columns(date_col))


def calendar_features(dates: DataFrame, date_col: str = "week_start") -> DataFrame:
    """One row per distinct date with its calendar columns."""
    return dates.select(date_col).distinct().select(date_col, *calendar_columns(date_col))


def _season_days(calendar: DataFrame) -> DataFrame:
    """Each holiday expanded to the days whose season it covers."""
    h = F.col("date").cast("date")
    days = F.sequence(F.date_sub(h, F.col("pre_window_days")), F.date_add(h, DAYS_AFTER_HOLIDAY))
    return calendar.select(F.col("name"), F.explode(days).alias("day"))


def holiday_features(dates: DataFrame, calendar: DataFrame, date_col: str = "week_start") -> DataFrame:
    """One row per distinct date: season flags and days to the nearest holiday.

    Flags are 0 for dates no calendar row covers; the distance keeps growing
    away from the covered years. Repeated calendar rows change nothing.
    """
    d = dates.select(F.col(date_col).cast("date").alias("d")).where(F.col("d").isNotNull()).distinct()
    seasons = _season_days(calendar)
    flags = seasons.groupBy(F.col("day").alias("d")).agg(
        *[F.max((F.col("name") == name).cast("int")).alias(col) for name, col in NAMED_SEASONS],
        F.lit(1).alias("is_holiday_season"))
    # As-of join on one timeline of dates and holidays (both bounded by the calendar
    # span, not by the data volume): the nearest holiday before and after each date.
    holidays = calendar.select(F.col("date").cast("date").alias("h")).distinct()
    timeline = (d.select(F.col("d").alias("t"), F.lit(None).cast("date").alias("h"))
                .unionByName(holidays.select(F.col("h").alias("t"), F.col("h"))))
    # A holiday on the date itself sorts next to it inside both frames.
    before = Window.orderBy("t", F.col("h").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.orderBy("t", F.col("h").asc_nulls_first()).rowsBetween(0, Window.unboundedFollowing)
    nearest = (timeline
               .select("t", "h", F.last("h", ignorenulls=True).over(before).alias("prev_h"),
                       F.first("h", ignorenulls=True).over(after).alias("next_h"))
               .where(F.col("h").isNull())
               .select(F.col("t").alias("d"),
                       F.least(F.datediff(F.col("t"), F.col("prev_h")),
                               F.datediff(F.col("next_h"), F.col("t"))).alias("days_to_nearest_holiday")))
    out = d.join(flags, "d", "left").join(nearest, "d", "left")
    return out.select(
        F.col("d").alias(date_col),
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in HOLIDAY_COLUMNS[:-1]],
        F.col("days_to_nearest_holiday").cast("int").alias("days_to_nearest_holiday"))


def add_holiday_features(df: DataFrame, calendar: DataFrame, date_col: str = "week_start") -> DataFrame:
    """Append the holiday columns by joining the per-date table back on the date.

    The per-date table has one row per distinct date, so adaptive execution
    broadcasts it once its measured size is known.
    """
    per_date = holiday_features(df.select(date_col), calendar, date_col)
    return df.join(per_date, date_col, "left")


def holiday_calendar_coverage(panel: DataFrame, calendar: DataFrame, date_col: str = "week_start") -> DataFrame:
    """Per year of history: weeks, holiday rows dated that year, and whether any exist."""
    weeks = panel.groupBy(F.year(date_col).cast("int").alias("year")).agg(
        F.count_distinct(date_col).alias("weeks"))
    holidays = calendar.groupBy(F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("holidays"))
    joined = weeks.join(holidays, "year", "left")
    n = F.coalesce(F.col("holidays"), F.lit(0)).cast("long")
    return joined.select("year", F.col("weeks").cast("long").alias("weeks"), n.alias("holidays"),
                         (n > 0).alias("covered"))


def holiday_uplift(panel: DataFrame, calendar: DataFrame, after_days: int = 6) -> DataFrame:
    """Mean weekly volume of each warehouse in each holiday's season against its normal weeks of that year.

    A season runs from ``pre_window_days`` before the holiday to ``after_days`` after it,
    and counts if it lies between the panel's first and last week. Seasons overlap; normal
    are the weeks in none of them. A week without shipments counts as 0.
    """
    span = panel.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).first()
    first, last = F.lit(span.first).cast("date"), F.lit(span.last).cast("date")
    days = F.sequence(F.date_sub("date", F.col("pre_window_days")), F.date_add("date", after_days))
    whole = (F.date_sub("date", F.col("pre_window_days")) >= first) & (F.date_add("date", after_days) <= last)
    seasons = (calendar.select("name", "date", whole.alias("whole"), F.explode(days).alias("week_start"))
               .where(F.weekday("week_start") == 0))
    shipped = panel.groupBy("whseid", "week_start").agg(F.sum("total_cbm").alias("cbm"))
    mondays = F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))
    volume = (panel.select("whseid").distinct().select("whseid", F.explode(mondays).alias("week_start"))
              .join(shipped, ["whseid", "week_start"], "left").select("whseid", "week_start", F.coalesce("cbm", F.lit(0.0)).alias("cbm")))
    normal = (volume.join(seasons.select("week_start").distinct(), "week_start", "left_anti")
              .groupBy("whseid", F.year("week_start").alias("year")).agg(F.avg("cbm").alias("normal_cbm")))
    peaks = (volume.join(seasons.where("whole"), "week_start").groupBy("whseid", "name", "date")
             .agg(F.count(F.lit(1)).cast("int").alias("season_weeks"), F.avg("cbm").alias("season_cbm")))
    return peaks.withColumn("year", F.year("date")).join(normal, ["whseid", "year"], "left").select(
        "whseid", "name", "date", "season_weeks", "season_cbm", "normal_cbm",
        (F.try_divide("season_cbm", "normal_cbm") - 1).alias("uplift"))
