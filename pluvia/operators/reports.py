"""Forecast and run reports: lookups, rankings, chart series, labels, map markers.

Dimension tables (coordinates) join without hints, so Spark broadcasts them
when their measured size is under the broadcast threshold and falls back to a
sort-merge join beyond it. Hints are used only on frames with a proven bound
(one-row aggregates, the five chosen cities).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvia.functions import (
    confidence_badge, format_date_long, rainfall_band, temperature_band, with_unit,
)
from pluvia.operators.ordering import with_position

CITY = "city_name"


def _date(value: _dt.date | str) -> F.Column:
    return F.lit(str(value)).cast("date")


def observations_by_city(obs: DataFrame, city: str) -> DataFrame:
    """Rows whose city equals ``city`` exactly (case-sensitive, untrimmed)."""
    return obs.where(F.col(CITY) == F.lit(city))


def forecasts_by_city(forecasts: DataFrame, city: str | None) -> DataFrame:
    """Rows of one city; ``'all'`` or None keeps every row."""
    if city is None or city == "all":
        return forecasts
    return forecasts.where(F.col(CITY) == F.lit(city))


def forecasts_by_date_range(forecasts: DataFrame, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """Rows with start <= date <= end."""
    return forecasts.where(F.col("date").between(_date(start), _date(end)))


def query_forecasts(forecasts: DataFrame, city: str | None = None,
                    start_date: _dt.date | str | None = None, end_date: _dt.date | str | None = None) -> DataFrame:
    """City wins over a date range; a range needs both ends; otherwise all rows."""
    if city is not None:
        return forecasts.where(F.col(CITY) == F.lit(city))
    if start_date is not None and end_date is not None:
        return forecasts_by_date_range(forecasts, start_date, end_date)
    return forecasts


def search_cities(forecasts: DataFrame, term: str) -> DataFrame:
    """Rows whose lower-cased city contains the lower-cased term as a literal substring."""
    if term == "":
        return forecasts
    return forecasts.where(F.lower(F.col(CITY)).contains(F.lit(term.lower())))


def _table_order() -> list[F.Column]:
    return [F.col("date").asc(), F.collate(F.col(CITY), "UNICODE").asc(), F.col("id").asc()]


def sort_forecasts(forecasts: DataFrame) -> DataFrame:
    """Forecast rows numbered in table order: date, city by the Unicode root collation, id."""
    return with_position(forecasts, _table_order())


def forecast_page(forecasts: DataFrame, term: str = "", page: int = 1, page_size: int = 10) -> DataFrame:
    """One 1-based page of the searched, sorted table, with total rows and pages.

    The table is sorted by date first, so the row counts of its days tell on
    which of them the page lies. Only their rows are read again and sorted: a
    late page costs as much as an early one. A page behind the end is empty.
    """
    found = search_cities(forecasts, term)
    skipped, before, days = (page - 1) * page_size, 0, []
    for day, count in found.groupBy("date").count().orderBy("date").collect():
        if before < skipped + page_size and skipped < before + count:
            days.append((day, before))
        before += count
    order = _table_order()
    first, start = days[0] if days else (None, 0)
    on_page = F.col("date").eqNullSafe(first) | F.col("date").between(first, days[-1][0]) if days else F.lit(False)
    if first is None and len(days) > 1:
        on_page = F.col("date").isNull() | (F.col("date") <= days[-1][0])
    rows = found.where(on_page).orderBy(*order).offset(skipped - start if days else 0).limit(page_size)
    return rows.withColumns({
        "position": (F.row_number().over(Window.orderBy(*order)) + skipped).cast("bigint"),
        "total_rows": F.lit(before).cast("bigint"), "total_pages": F.lit(-(-before // page_size)).cast("bigint"),
    })


def city_forecast_means(forecasts: DataFrame) -> DataFrame:
    """Mean forecast temperature and rain and the row count, per city."""
    return forecasts.groupBy(CITY).agg(
        F.avg("temperature").alias("avg_temperature"),
        F.avg("rainfall").alias("avg_rainfall"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def top_k(df: DataFrame, value_col: str, k: int = 5) -> DataFrame:
    """The k rows with the largest ``value_col`` (ties by city), ranked from 1."""
    top = df.orderBy(F.col(value_col).desc(), F.col(CITY).asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(value_col).desc(), F.col(CITY).asc())).cast("int"))


def top_cities(forecasts: DataFrame, k: int = 5) -> DataFrame:
    """Top k cities by mean forecast temperature and by mean forecast rainfall."""
    means = city_forecast_means(forecasts)
    parts = []
    for measure, col in (("temperature", "avg_temperature"), ("rainfall", "avg_rainfall")):
        ranked = top_k(means.select(CITY, F.col(col).alias("value")), "value", k)
        parts.append(ranked.select(F.lit(measure).alias("measure"), "rank", CITY, "value"))
    return parts[0].unionByName(parts[1])


def latest_model_run(runs: DataFrame) -> DataFrame:
    """The run with the greatest created_at (then id); null created_at last."""
    return runs.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc()).limit(1)


def model_run_history(runs: DataFrame) -> DataFrame:
    """All runs numbered from 1 for the newest; null created_at last."""
    return with_position(runs, [F.col("created_at").desc_nulls_last(), F.col("id").desc()])


def forecast_metrics(forecasts: DataFrame) -> DataFrame:
    """Mean confidence (null as 0), accuracy = 100 x that, mean temperature, total rain."""
    return forecasts.agg(
        F.avg(F.coalesce("confidence", F.lit(0.0))).alias("confidence"),
        (F.avg(F.coalesce("confidence", F.lit(0.0))) * 100).alias("accuracy"),
        F.avg("temperature").alias("avg_temperature"),
        F.sum("rainfall").alias("total_rainfall"),
    )


def forecast_kpis(obs: DataFrame, forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """Observed cities, latest run accuracy, mean forecast temperature, total forecast rain."""
    cities = obs.agg(F.count_distinct(CITY).alias("cities"))
    latest = latest_model_run(runs).select(F.col("accuracy").alias("_acc"))
    accuracy = latest.agg(F.coalesce(F.max("_acc"), F.lit(0.0)).alias("accuracy"))
    fc = forecasts.agg(
        F.coalesce(F.avg("temperature"), F.lit(0.0)).alias("avg_temperature"),
        F.coalesce(F.sum("rainfall"), F.lit(0.0)).alias("total_rainfall"),
    )
    return cities.crossJoin(F.broadcast(accuracy)).crossJoin(F.broadcast(fc))


def daily_mean_rainfall(forecasts: DataFrame) -> DataFrame:
    """Mean forecast rainfall over all rows of each date."""
    return forecasts.groupBy("date").agg(F.avg("rainfall").alias("avg_rainfall"))


def first_value_per_date(forecasts: DataFrame, cols: list[str]) -> DataFrame:
    """Per city and date, the values of the row with the smallest id."""
    return forecasts.groupBy(CITY, "date").agg(*[F.min_by(c, "id").alias(c) for c in cols])


def temperature_series(forecasts: DataFrame, n_cities: int = 5) -> DataFrame:
    """Date x city matrix (long form) for the n cities with the earliest first date.

    Every distinct forecast date pairs with each chosen city; the value is the
    temperature of that city's smallest-id row on the date, null if none. One
    aggregate per (city, date) feeds all three parts, so forecasts are read once.
    """
    per_day = first_value_per_date(forecasts, ["temperature"])
    firsts = per_day.groupBy(CITY).agg(F.min("date").alias("_first"))
    chosen = firsts.orderBy("_first", CITY).limit(n_cities).select(CITY)
    values = per_day.join(F.broadcast(chosen), CITY, "left_semi")
    dates = per_day.select("date").distinct()
    grid = dates.crossJoin(F.broadcast(chosen))
    return grid.join(values, [CITY, "date"], "left").select("date", CITY, "temperature")


def city_series(forecasts: DataFrame, city: str) -> DataFrame:
    """One city's temperature and rainfall per date, from its smallest-id row that date."""
    one = forecasts_by_city(forecasts, city)
    return one.groupBy("date").agg(F.min_by("temperature", "id").alias("temperature"),
                                   F.min_by("rainfall", "id").alias("rainfall"))


def latest_forecast_per_city(forecasts: DataFrame) -> DataFrame:
    """Each city's row with the greatest date; the smallest id wins a tie."""
    w = Window.partitionBy(CITY).orderBy(F.col("date").desc(), F.col("id").asc())
    return forecasts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def forecast_labels(forecasts: DataFrame) -> DataFrame:
    """Temperature band, rainfall band and confidence badge for every row."""
    return forecasts.select(
        "id",
        temperature_band("temperature").alias("temp_band"),
        rainfall_band("rainfall").alias("rain_band"),
        confidence_badge("confidence").alias("badge"),
    )


def forecast_preview(forecasts: DataFrame, days: int = 7) -> DataFrame:
    """The first ``days`` rows of each city by date, then id, numbered from 1."""
    w = Window.partitionBy(CITY).orderBy(F.col("date").asc(), F.col("id").asc())
    return (forecasts.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= days)
            .select(CITY, F.col("position").cast("int").alias("position"), "id", "date", "temperature", "rainfall"))


def forecast_display_rows(forecasts: DataFrame) -> DataFrame:
    """Table text: long date label, measures with one decimal and units, whole-percent confidence."""
    return forecasts.select(
        "id",
        format_date_long("date").alias("date_label"),
        with_unit("temperature", "°C").alias("temperature_text"),
        with_unit("rainfall", "mm").alias("rainfall_text"),
        F.when(F.col("confidence").isNotNull(), with_unit(F.col("confidence") * 100, "%", 0)).alias("confidence_text"),
    )


def forecast_runs(forecasts: DataFrame) -> DataFrame:
    """Runs told apart by created_at (null is its own run): size, cities, span, versions."""
    return forecasts.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(CITY).alias("cities"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.array_sort(F.collect_set("model_version")).alias("versions"),
    )


def latest_run_forecasts(forecasts: DataFrame) -> DataFrame:
    """Rows whose created_at equals the greatest non-null created_at."""
    newest = forecasts.agg(F.max("created_at").alias("_newest"))
    return (forecasts.crossJoin(F.broadcast(newest))
            .where(F.col("created_at") == F.col("_newest")).drop("_newest"))


def forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """Newest forecast of each city and date beside the one of the run before it.

    Rows of one created_at are one run (the smallest id counts where it repeats
    a city and date); rows without created_at are left out, as are dates that
    only one run forecast.
    """
    per_run = forecasts.where(F.col("created_at").isNotNull()).groupBy(CITY, "date", "created_at").agg(
        F.min_by(F.struct("temperature", "rainfall"), "id").alias("now"))
    key = Window.partitionBy(CITY, "date")
    newest_first = key.orderBy(F.col("created_at").desc())
    ranked = per_run.select(
        CITY, "date", "now", F.lead("now").over(newest_first).alias("before"),
        F.row_number().over(newest_first).alias("rank"), F.count(F.lit(1)).over(key).alias("runs"))
    return ranked.where((F.col("rank") == 1) & (F.col("runs") > 1)).select(CITY, "date", "runs", *[
        c for m in ("temperature", "rainfall") for c in (
            F.col(f"now.{m}").alias(m), F.col(f"before.{m}").alias(f"previous_{m}"),
            (F.col(f"now.{m}") - F.col(f"before.{m}")).alias(f"{m}_change"))])


def loss_curve(runs: DataFrame) -> DataFrame:
    """One row per run and history position, padded to the longest of the three arrays."""
    h = F.col("training_history")
    given = lambda name, kind: F.coalesce(h[name], F.array().cast(f"array<{kind}>"))
    zipped = F.arrays_zip(given("epochs", "int").alias("epoch"), given("trainLoss", "double").alias("train_loss"), given("valLoss", "double").alias("val_loss"))
    exploded = runs.select(F.col("id").alias("run_id"), F.posexplode(zipped).alias("_pos", "_e"))
    return exploded.select(
        "run_id", (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_e.epoch").alias("epoch"), F.col("_e.train_loss").alias("train_loss"),
        F.col("_e.val_loss").alias("val_loss"),
    )


def attach_coords(df: DataFrame, coords: DataFrame) -> DataFrame:
    """Distinct cities of ``df`` with lat, lon (0, 0 when unknown) and has_coords."""
    cities = df.select(CITY).distinct()
    joined = cities.join(coords.select(CITY, "lat", "lon"), CITY, "left")
    return joined.select(
        CITY,
        F.coalesce("lat", F.lit(0.0)).alias("lat"),
        F.coalesce("lon", F.lit(0.0)).alias("lon"),
        F.col("lat").isNotNull().alias("has_coords"),
    )


def missing_coords(df: DataFrame, coords: DataFrame) -> DataFrame:
    """Distinct cities of ``df`` without a coordinate entry of the same text."""
    return df.select(CITY).distinct().join(coords.select(CITY), CITY, "left_anti")


def map_markers(forecasts: DataFrame, coords: DataFrame) -> DataFrame:
    """Latest forecast per city with position and bands; cities without coordinates are left out."""
    latest = latest_forecast_per_city(forecasts)
    return latest.join(coords.select(CITY, "lat", "lon"), CITY, "inner").select(
        CITY, "lat", "lon", "date", "temperature", "rainfall",
        temperature_band("temperature").alias("temp_band"),
        rainfall_band("rainfall").alias("rain_band"),
    )


def city_report_spans(daily: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per city in either input: slug, daily history span and forecast span and count."""
    from pluvia.functions import report_slug

    hist = daily.groupBy(CITY).agg(F.min("date").alias("history_start"), F.max("date").alias("history_end"))
    fc = forecasts.groupBy(CITY).agg(F.min("date").alias("forecast_start"), F.max("date").alias("forecast_end"),
                                     F.count(F.lit(1)).alias("forecast_rows"))
    both = hist.join(fc, CITY, "full_outer")
    return both.select(
        CITY, report_slug(CITY).alias("slug"), "history_start", "history_end",
        "forecast_start", "forecast_end", F.coalesce("forecast_rows", F.lit(0)).cast("bigint").alias("forecast_rows"),
    )
