"""Per-city time-series operators over observations and daily rows.

All groupings are on plain keys and use partial (map-side) aggregation, so a
city holding a large share of the rows adds no skew after the map stage.
Per-city top-n windows are written as ``row_number() <= n`` filters, which
Spark plans with a per-partition group limit before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvia.functions import clamp, nan_to_null

CITY = "city_name"
DAILY_MEASURES = ["temperature", "rainfall", "wind_speed", "clouds_all", "visibility"]


def daily_rollup(obs: DataFrame, ts_col: str = "datetime") -> DataFrame:
    """One row per exact city text and calendar date.

    Temperature, wind, clouds and visibility are means of non-null values
    (NaN counts as missing); rain is the sum with NaN and null as 0. Rows
    with a null city or timestamp have no day and are left out.
    """
    keyed = obs.where(F.col(CITY).isNotNull() & F.col(ts_col).isNotNull())
    return keyed.groupBy(CITY, F.to_date(ts_col).alias("date")).agg(
        F.avg(nan_to_null(F.col("temperature"))).alias("temperature"),
        F.sum(F.coalesce(nan_to_null(F.col("rainfall")), F.lit(0.0))).alias("rainfall"),
        F.avg(nan_to_null(F.col("wind_speed"))).alias("wind_speed"),
        F.avg(nan_to_null(F.col("clouds_all"))).alias("clouds_all"),
        F.avg(nan_to_null(F.col("visibility"))).alias("visibility"),
    )


def days_per_city(obs: DataFrame, ts_col: str = "datetime") -> DataFrame:
    """Distinct calendar days with at least one observation, per city."""
    days = obs.select(CITY, F.to_date(ts_col).alias("date")).distinct()
    return days.groupBy(CITY).agg(F.count("date").alias("days"))


def distinct_cities(df: DataFrame) -> DataFrame:
    """Every distinct city text, compared exactly."""
    return df.select(CITY).distinct()


def dataset_summary(obs: DataFrame, ts_col: str = "datetime") -> DataFrame:
    """Cities, rows, first and last timestamp (null when empty), as one row."""
    return obs.agg(
        F.count_distinct(CITY).alias("cities"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(ts_col).alias("first_ts"),
        F.max(ts_col).alias("last_ts"),
    )


def approx_dataset_summary(obs: DataFrame, ts_col: str = "datetime", rsd: float = 0.01) -> DataFrame:
    """As ``dataset_summary`` with a HyperLogLog++ city count (relative error about ``rsd``)."""
    return obs.agg(
        F.approx_count_distinct(CITY, rsd).cast("bigint").alias("cities"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(ts_col).alias("first_ts"),
        F.max(ts_col).alias("last_ts"),
    )


# Messages of the dataset fitness checks.
MSG_EMPTY = "No valid weather data found"
MSG_CITIES = "At least 2 cities required for meaningful analysis"
MSG_SPAN = "At least 7 days of data required for forecast generation"


def dataset_checks(obs: DataFrame, ts_col: str = "datetime", min_cities: int = 2, min_days: int = 7) -> DataFrame:
    """One row per failed check; an empty table reports only that it is empty."""
    stats = obs.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(CITY).alias("cities"),
        (F.max(ts_col) - F.min(ts_col)).alias("span"),
    )
    messages = F.when(F.col("n") == 0, F.array(F.lit(MSG_EMPTY))).otherwise(
        F.array_compact(F.array(
            F.when(F.col("cities") < min_cities, F.lit(MSG_CITIES)),
            F.when(F.coalesce(F.col("span"), F.make_dt_interval()) < F.make_dt_interval(F.lit(min_days)), F.lit(MSG_SPAN)),
        )))
    return stats.select(F.explode(messages).alias("message"))


def eligible_cities(obs: DataFrame, ts_col: str = "datetime", train_days: int = 5,
                    seed_days: int = 5, average_rows: int = 5) -> DataFrame:
    """Rows and distinct days per city with the three history thresholds."""
    per_day = obs.groupBy(CITY, F.to_date(ts_col).alias("date")).agg(F.count(F.lit(1)).alias("n"))
    per_city = per_day.groupBy(CITY).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count("date").alias("n_days"),
    )
    return per_city.select(
        CITY, "n_rows", "n_days",
        (F.col("n_days") > train_days).alias("can_train"),
        (F.col("n_days") >= seed_days).alias("can_seed"),
        (F.col("n_rows") >= average_rows).alias("can_average"),
    )


def last_n_per_city(obs: DataFrame, n: int = 5, ts_col: str = "datetime") -> DataFrame:
    """The n newest rows of each city (by time, then id), ranked 1 for the newest."""
    w = Window.partitionBy(CITY).orderBy(F.col(ts_col).desc(), F.col("id").desc())
    return obs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def trailing_stats(obs: DataFrame, n: int = 5, lo: float = 0.6, hi: float = 0.95) -> DataFrame:
    """Over each city's n newest rows: means, population spread of temperature and its confidence."""
    recent = last_n_per_city(obs, n)
    stats = recent.groupBy(CITY).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(nan_to_null(F.col("temperature"))).alias("temperature"),
        F.avg(F.coalesce(nan_to_null(F.col("rainfall")), F.lit(0.0))).alias("rainfall"),
        F.avg(nan_to_null(F.col("wind_speed"))).alias("wind_speed"),
        F.avg(nan_to_null(F.col("humidity"))).alias("humidity"),
        F.stddev_pop(nan_to_null(F.col("temperature"))).alias("temp_sd"),
    )
    return stats.withColumn("confidence", clamp(F.lit(1.0) - F.col("temp_sd") / 10.0, lo, hi))


def city_history(daily: DataFrame, name: str) -> DataFrame:
    """Daily rows of the city a typed name refers to.

    The name is trimmed and compared case-insensitively; among matching
    stored spellings the smallest in binary order is chosen.
    """
    wanted = name.strip().lower()
    matches = daily.where(F.lower(F.col(CITY)) == F.lit(wanted))
    chosen = matches.agg(F.min(CITY).alias(CITY))
    return matches.join(F.broadcast(chosen), CITY, "left_semi")


def seed_readings(obs: DataFrame, last_date: _dt.date | str, days: int = 5, ts_col: str = "datetime") -> DataFrame:
    """The readings that ``forecast_seeds`` needs for ``last_date``: those of the ``days`` dates ending there."""
    end = F.lit(str(last_date)).cast("date")
    return obs.where((F.col(ts_col) >= F.date_sub(end, days - 1).cast("timestamp_ntz"))
                     & (F.col(ts_col) < F.date_add(end, 1).cast("timestamp_ntz")))


def forecast_seeds(daily: DataFrame, last_date: _dt.date | str | None = None, days: int = 5,
                   measures: list[str] | None = None) -> DataFrame:
    """Each city's ``days`` daily rows ending at ``last_date``, steps 1 (oldest) to ``days``.

    A city is kept only with a row on every date of the window and no null
    measure in it. ``last_date`` defaults to the latest daily date.
    """
    measures = measures or DAILY_MEASURES
    if last_date is None:
        end = daily.agg(F.max("date").alias("end"))
    else:
        end = daily.sparkSession.range(1).select(F.lit(str(last_date)).cast("date").alias("end"))
    windowed = (daily.crossJoin(F.broadcast(end))
                .where((F.col("date") > F.date_sub("end", days)) & (F.col("date") <= F.col("end")))
                .withColumn("step", (F.datediff("date", "end") + days).cast("int")))
    complete = F.lit(True)
    for m in measures:
        complete = complete & F.col(m).isNotNull()
    per_city = windowed.groupBy(CITY).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(~complete).alias("_bad"))
    good = per_city.where((F.col("_n") == days) & (F.col("_bad") == 0)).select(CITY)
    return windowed.join(good, CITY, "left_semi").select(CITY, "date", "step", *measures)


def complete_days(daily: DataFrame, first_date: _dt.date | str, last_date: _dt.date | str,
                  measures: list[str] | None = None) -> DataFrame:
    """Every city's daily rows on all dates from ``first_date`` to ``last_date``, gaps filled.

    ``daily`` has at most one row per city and date; cities without a row in
    the span are left out. ``observed`` tells the days that had a row. A missing
    day or a null is a gap, filled for each measure on its own: linearly by date
    between the nearest earlier and later values in the span, with the only
    neighbour at either end, and not at all where the span holds no value.
    """
    measures = measures or DAILY_MEASURES
    first, last = (F.lit(str(d)).cast("date") for d in (first_date, last_date))
    within = daily.where(F.col("date").between(first, last)).select(CITY, "date", F.lit(True).alias("observed"), *measures)
    dates = within.select(CITY).distinct().select(CITY, F.explode(F.sequence(first, last)).alias("date"))
    rows = dates.join(within, [CITY, "date"], "left")
    # both windows run forwards in their own order, so each row costs the same however long the span is
    earlier = Window.partitionBy(CITY).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy(CITY).orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    known = {m: F.when(F.col(m).isNotNull(), F.struct("date", F.col(m).alias("value"))) for m in measures}
    rows = rows.withColumns({f"{m}_before": F.last(v, ignorenulls=True).over(earlier) for m, v in known.items()})
    rows = rows.withColumns({f"{m}_after": F.last(v, ignorenulls=True).over(later) for m, v in known.items()})
    return rows.select(CITY, "date", F.coalesce("observed", F.lit(False)).alias("observed"), *(_between(m).alias(m) for m in measures))


def _between(measure: str) -> Column:
    """The measure, or its value on the line between the days before and after; never outside the two."""
    a, b = F.col(f"{measure}_before"), F.col(f"{measure}_after")
    share = F.datediff("date", a["date"]) / F.datediff(b["date"], a["date"])
    return F.when(F.col(measure).isNotNull(), F.col(measure)).when(
        a.isNotNull() & b.isNotNull(),
        F.greatest(F.least(a["value"], b["value"]), F.least(F.greatest(a["value"], b["value"]), a["value"] + (b["value"] - a["value"]) * share)),
    ).otherwise(F.coalesce(a["value"], b["value"]))
