"""Moving-average and baseline forecasters, written as native column expressions.

* ``seasonal_mean_forecast``: mean of each city's five latest observations
  plus a 30-day sine, with optional noise draws.
* ``recursive_mean_forecast``: a five-value queue that takes in each of its
  own predictions; the recurrence is an ``aggregate`` fold over the horizon
  inside one row per city, so no step needs a join or a Python worker.
* ``baseline_forecast``: expected values from a table of climate normals.

Each produces one row per city and horizon day.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvia.functions import clamp, nan_to_null, seasonal_term
from pluvia.operators.series import last_n_per_city

CITY = "city_name"
FORECAST_COLUMNS = ["city_name", "date", "temperature", "rainfall", "confidence", "model_version"]

# Bounds of the moving-average forecasters.
TEMP_BOUNDS = (15.0, 40.0)
SEASONAL_CONFIDENCE = 0.9
SEASONAL_CONFIDENCE_BOUNDS = (0.7, 0.95)
RECURSIVE_CONFIDENCE_BOUNDS = (0.6, 0.95)
MEAN_MODEL_VERSION = "1.0"
# Baseline forecaster: defaults for cities without normals, version and confidence.
BASELINE_DEFAULT_TEMP = 28.0
BASELINE_DEFAULT_RAIN = 4.0
BASELINE_CONFIDENCE = 0.85
BASELINE_MODEL_VERSION = "v1.0"


def _date(value: _dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def forecast_calendar(cities: DataFrame, start: _dt.date | str, days: int = 30) -> DataFrame:
    """Every city paired with steps 0..days-1 and their dates (a generator, not a join)."""
    return cities.select(CITY).select(
        CITY, F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("step")
    ).select(CITY, F.col("step").cast("int").alias("step"), F.date_add(_date(start), F.col("step")).alias("date"))


def _recent(obs: DataFrame, n: int) -> DataFrame:
    """Last n rows of each city, NaN rain as 0 (cities with fewer rows are dropped by the callers)."""
    recent = last_n_per_city(obs, n)
    return recent.withColumn("rainfall", F.coalesce(nan_to_null(F.col("rainfall")), F.lit(0.0)))


def _with_steps(df: DataFrame, start: _dt.date | str, days: int) -> DataFrame:
    """Each row repeated for steps 0..days-1 with its date (a generator, no join)."""
    return (df.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
            .withColumn("step", F.col("step").cast("int"))
            .withColumn("date", F.date_add(_date(start), F.col("step"))))


def seasonal_mean_forecast(obs: DataFrame, start: _dt.date | str, days: int = 30, n: int = 5,
                           period: float = 30.0, noise: DataFrame | None = None) -> DataFrame:
    """Mean of the n latest observations plus ``2 sin(2 pi d / period)``, bounded.

    Cities with fewer than n rows are not forecast. ``noise`` may supply
    columns ``city_name, step, u1, u2`` of uniform draws; without it the
    forecast is the expected value (u1 = 0.5, u2 = 0).
    """
    means = (_recent(obs, n).groupBy(CITY)
             .agg(F.avg("temperature").alias("_t"), F.avg("rainfall").alias("_r"), F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") >= n))
    cal = _with_steps(means, start, days)
    if noise is not None:
        cal = cal.join(noise.select(CITY, "step", "u1", "u2"), [CITY, "step"], "left")
        u1 = F.coalesce(F.col("u1"), F.lit(0.5))
        u2 = F.coalesce(F.col("u2"), F.lit(0.0))
    else:
        u1, u2 = F.lit(0.5), F.lit(0.0)
    e = F.lit(3.0) * (u1 - F.lit(0.5))
    temperature = clamp(F.col("_t") + seasonal_term(F.col("step"), period) + e, *TEMP_BOUNDS)
    rainfall = F.greatest(F.lit(0.0), F.col("_r") + F.lit(0.5) * u2 * F.col("_r"))
    confidence = clamp(F.lit(SEASONAL_CONFIDENCE) - e / F.lit(10.0), *SEASONAL_CONFIDENCE_BOUNDS)
    return cal.select(
        CITY, "date", temperature.alias("temperature"), rainfall.alias("rainfall"),
        confidence.alias("confidence"), F.lit(MEAN_MODEL_VERSION).alias("model_version"),
    )


def _mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)


def _sd_pop(arr: Column) -> Column:
    m = _mean(arr)
    return F.sqrt(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m)) / F.size(arr))


def recursive_mean_forecast(obs: DataFrame, start: _dt.date | str, days: int = 30, n: int = 5,
                            seasonal_offset: float = 0.0, noise: DataFrame | None = None) -> DataFrame:
    """Moving average over a queue of the n latest (temperature, rain) pairs.

    For each day: confidence = 1 - sd_pop(queue temperatures) / 10 bounded to
    [0.6, 0.95]; temperature = queue mean + ``seasonal_offset`` + e bounded to
    [15, 40] with e = 3 (u1 - 0.5); rain = max(0, R + 0.5 u2 R) for the queue
    rain mean R; the prediction joins the queue and the oldest value leaves.
    ``noise`` may supply ``city_name, step, u1, u2``; without it u1 = 0.5 and
    u2 = 0, the expected path.
    """
    recent = _recent(obs, n)
    queues = recent.groupBy(CITY).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank").alias("k"), "temperature", "rainfall"))).alias("_q"),
        F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= n)
    # rank 1 is the newest, so reverse to put the oldest first
    queues = queues.select(
        CITY,
        F.reverse(F.transform("_q", lambda s: s["temperature"])).alias("qt"),
        F.reverse(F.transform("_q", lambda s: s["rainfall"])).alias("qr"),
    )
    if noise is not None:
        draws = noise.where(F.col("step").between(0, days - 1)).groupBy(CITY).agg(
            F.map_from_entries(F.collect_list(F.struct(F.col("step").cast("int"), F.struct("u1", "u2")))).alias("_u"))
        queues = queues.join(draws, CITY, "left")
    else:
        queues = queues.withColumn("_u", F.lit(None).cast("map<int,struct<u1:double,u2:double>>"))
    init = F.struct(
        F.col("qt").alias("qt"), F.col("qr").alias("qr"),
        F.array().cast("array<struct<t:double,r:double,c:double>>").alias("out"),
    )

    def step(acc: Column, d: Column) -> Column:
        qt, qr = acc["qt"], acc["qr"]
        u = F.col("_u")[d]
        u1 = F.coalesce(u["u1"], F.lit(0.5))
        u2 = F.coalesce(u["u2"], F.lit(0.0))
        e = F.lit(3.0) * (u1 - F.lit(0.5))
        conf = clamp(F.lit(1.0) - _sd_pop(qt) / F.lit(10.0), *RECURSIVE_CONFIDENCE_BOUNDS)
        t = clamp(_mean(qt) + F.lit(float(seasonal_offset)) + e, *TEMP_BOUNDS)
        r = F.greatest(F.lit(0.0), _mean(qr) + F.lit(0.5) * u2 * _mean(qr))
        return F.struct(
            F.concat(F.slice(qt, 2, n - 1), F.array(t)).alias("qt"),
            F.concat(F.slice(qr, 2, n - 1), F.array(r)).alias("qr"),
            F.concat(acc["out"], F.array(F.struct(t.alias("t"), r.alias("r"), conf.alias("c")))).alias("out"),
        )

    folded = queues.select(CITY, F.aggregate(F.sequence(F.lit(0), F.lit(days - 1)), init, step)["out"].alias("out"))
    rows = folded.select(CITY, F.posexplode("out").alias("d", "p"))
    return rows.select(
        CITY, F.date_add(_date(start), F.col("d")).alias("date"),
        F.col("p.t").alias("temperature"), F.col("p.r").alias("rainfall"), F.col("p.c").alias("confidence"),
        F.lit(MEAN_MODEL_VERSION).alias("model_version"),
    )


def baseline_forecast(cities: DataFrame, normals: DataFrame, start: _dt.date | str, days: int = 30) -> DataFrame:
    """Expected baseline from climate normals: bounded base temperature, half the base rain.

    Cities without normals use 28 °C and 4 mm; normals of cities not in
    ``cities`` give no rows.
    """
    base = cities.select(CITY).distinct().join(normals.select(CITY, "base_temp", "base_rain"), CITY, "left")
    cal = _with_steps(base, start, days)
    temp = clamp(F.coalesce("base_temp", F.lit(BASELINE_DEFAULT_TEMP)), *TEMP_BOUNDS)
    rain = F.coalesce("base_rain", F.lit(BASELINE_DEFAULT_RAIN)) / F.lit(2.0)
    return cal.select(
        CITY, "date", temp.alias("temperature"), rain.alias("rainfall"),
        F.lit(BASELINE_CONFIDENCE).alias("confidence"), F.lit(BASELINE_MODEL_VERSION).alias("model_version"),
    )


def hottest_cities(forecast: DataFrame, k: int = 5) -> DataFrame:
    """The k cities with the highest mean forecast temperature, ties by name."""
    means = forecast.groupBy(CITY).agg(F.avg("temperature").alias("avg_temperature"),
                                       F.avg("rainfall").alias("avg_rainfall"))
    order = [F.col("avg_temperature").desc(), F.col(CITY).asc()]
    top = means.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      CITY, "avg_temperature", "avg_rainfall")


def stored_draws(draws: DataFrame) -> DataFrame:
    """Draws ready for the ``noise`` argument: the smallest id of each city and step, NaN as missing."""
    first = draws.groupBy(CITY, "step").agg(F.min_by(F.struct("u1", "u2"), "id").alias("u"))
    return first.select(CITY, "step", nan_to_null(F.col("u.u1")).alias("u1"), nan_to_null(F.col("u.u2")).alias("u2"))


def yearly_offset(as_of: _dt.date | str) -> float:
    """Seasonal offset of a date in °C: ``2 sin(2 pi D / 365.25)``, D the days since 1970-01-01."""
    days = (_dt.date.fromisoformat(str(as_of)) - _dt.date(1970, 1, 1)).days
    return 2 * math.sin(2 * math.pi * days / 365.25)


def forecast_errors(forecasts: DataFrame, daily: DataFrame, start: _dt.date | str, forecasters: int) -> DataFrame:
    """Temperature error of each forecaster by days ahead.

    ``forecasts`` has ``forecaster, city_name, date, temperature``, one row
    per key. Only city days that all ``forecasters`` forecast and ``daily``
    observed count, so every forecaster is measured on the same ones.
    """
    together = forecasts.groupBy(CITY, "date").agg(
        F.collect_list(F.struct("forecaster", "temperature")).alias("f")).where(F.size("f") == forecasters)
    observed = daily.where(F.col("temperature").isNotNull()).select(CITY, "date", F.col("temperature").alias("observed"))
    errors = together.join(observed, [CITY, "date"]).select("date", "observed", F.explode("f").alias("f")).select(
        F.col("f.forecaster").alias("forecaster"), F.datediff("date", _date(start)).alias("step"),
        (F.col("f.temperature") - F.col("observed")).alias("error"))
    return errors.groupBy("forecaster", "step").agg(
        F.count(F.lit(1)).alias("cities"), F.avg("error").alias("bias"),
        F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))


def best_forecasters(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Each city's forecaster with the smallest mean absolute temperature error, and that error.

    ``forecasts`` has ``forecaster, city_name, date, temperature``. Errors are
    taken over the days that ``daily`` observed and rounded to six decimals;
    ties go to the first name. Cities without any such day are left out.
    """
    observed = daily.where(F.col("temperature").isNotNull()).select(CITY, "date", F.col("temperature").alias("observed"))
    errors = forecasts.join(observed, [CITY, "date"]).groupBy(CITY, "forecaster").agg(
        F.round(F.avg(F.abs(F.col("temperature") - F.col("observed"))), 6).alias("error"))
    best = errors.where(F.col("error").isNotNull()).groupBy(CITY).agg(F.min(F.struct("error", "forecaster")).alias("best"))
    return best.select(CITY, "best.forecaster", F.col("best.error").alias("held_out_error"))


def score_runs(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """How far each stored forecast run lies from the days observed since.

    Rows that share a ``created_at`` are one run; rows without one are left
    out. Of several rows of a run for one city and date the smallest id counts.
    A run without any observed day has null errors.
    """
    counted = forecasts.where(F.col("created_at").isNotNull()).groupBy("created_at", CITY, "date").agg(
        F.min_by(F.struct("temperature", "rainfall"), "id").alias("forecast"))
    observed = daily.select(CITY, "date", F.struct("temperature", "rainfall").alias("observed"))
    rows = counted.join(observed, [CITY, "date"], "left")
    scored = F.col("observed").isNotNull()
    errors = []
    for m in ("temperature", "rainfall"):
        error = nan_to_null(F.col("forecast")[m]) - F.col("observed")[m]
        errors += [F.avg(error).alias(f"{m}_bias"), F.avg(F.abs(error)).alias(f"{m}_mae"), F.sqrt(F.avg(error * error)).alias(f"{m}_rmse")]
    return rows.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("forecast_days"), F.count_if(scored).alias("scored_days"),
        F.count_distinct(F.when(scored, F.col(CITY))).alias("scored_cities"), *errors)


def error_ranges(forecasts: DataFrame, past: DataFrame, daily: DataFrame, start: _dt.date | str, past_start: _dt.date | str,
                 low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Forecast rows with a range that past errors of the same forecaster give them.

    ``past`` holds earlier forecasts from ``past_start`` on, ``daily`` what was
    observed. Errors (observed minus forecast) of all cities are pooled by days
    ahead; a row's range is its forecast plus the pooled errors at the shares
    ``low`` and ``high``. ``errors`` counts the cities pooled; with none the
    range is null. Each pool holds one error per city.
    """
    observed = daily.select(CITY, "date", F.struct("temperature", "rainfall").alias("observed"))
    measures = ("temperature", "rainfall")
    errors = past.join(observed, [CITY, "date"]).select(
        F.datediff("date", _date(past_start)).alias("ahead"), *((F.col("observed")[m] - F.col(m)).alias(m) for m in measures))
    errors = errors.where(F.col("temperature").isNotNull() & F.col("rainfall").isNotNull())
    at = lambda m, share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {m})")
    pools = errors.groupBy("ahead").agg(F.count(F.lit(1)).alias("errors"), *(
        at(m, share).alias(f"{m}_{side}_error") for m in measures for side, share in (("low", low), ("high", high))))
    rows = forecasts.withColumn("ahead", F.datediff("date", _date(start))).join(pools, "ahead", "left")
    limit = lambda m, side: F.col(m) + F.col(f"{m}_{side}_error")
    # greatest() skips nulls, so a missing range has to stay missing by hand
    rain = lambda side: F.when(F.col("errors").isNotNull(), F.greatest(F.lit(0.0), limit("rainfall", side)))
    return rows.select(
        CITY, "date", "temperature", limit("temperature", "low").alias("temperature_low"), limit("temperature", "high").alias("temperature_high"),
        "rainfall", rain("low").alias("rainfall_low"), rain("high").alias("rainfall_high"), F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"))
