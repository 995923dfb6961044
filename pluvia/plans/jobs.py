"""End-to-end jobs over a folder of tables.

Each job takes a session and the folder holding ``<table>.parquet`` datasets,
reads the tables it needs, composes operators and returns a DataFrame. Jobs
that store results write them under a fresh run folder beside the session's
checkpoint folder and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.operators import cleaning, features, forecast, lstm, reports, series, spatial
from pluvia.session import new_run_dir
from pluvia.sources import exports, uploads
from pluvia.sources.sinks import (
    EXPORT_HEADER, append_forecasts, append_observations, model_run_row, write_city_forecast_csvs, write_forecast_csv,
)
from pluvia.sources.tables import Tables

FORECAST_START = "2026-05-01"
SEED_END = "2026-04-30"
HISTORY_START = "2026-03-01"
HOLDOUT_START = "2026-04-01"
EXAMPLE_CITY = "Malinawon City"


def _tables(spark: SparkSession, base_dir: str, run: str | None = None, store_dir: str | None = None) -> Tables:
    """Base tables, with appends going to ``store_dir`` when given, else to a fresh run folder."""
    if store_dir is not None:
        return Tables(spark, base_dir, store_dir)
    return Tables(spark, base_dir, new_run_dir(spark, run) if run else None)


def _next_created_at(tables: Tables) -> _dt.datetime:
    """The current time in UTC, or a second after the newest stored run if that is later."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    stored = [tables.read(name).agg(F.max("created_at")).first()[0] for name in ("forecasts", "model_runs")]
    return max([now] + [t + _dt.timedelta(seconds=1) for t in stored if t is not None])


# ---------------------------------------------------------------- observations

def distinct_cities(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every distinct city text of the stored observations."""
    return series.distinct_cities(_tables(spark, base_dir, store_dir=store_dir).read("observations"))


def dataset_summary(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Cities, rows and first and last timestamp of the stored observations."""
    return series.dataset_summary(_tables(spark, base_dir, store_dir=store_dir).read("observations"))


def approx_dataset_summary(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The summary with an approximate distinct-city count, for very large tables."""
    return series.approx_dataset_summary(_tables(spark, base_dir, store_dir=store_dir).read("observations"))


def dataset_checks(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fitness checks of the stored observations for forecasting."""
    return series.dataset_checks(_tables(spark, base_dir, store_dir=store_dir).read("observations"))


def days_per_city(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Distinct observed days per city."""
    return series.days_per_city(_tables(spark, base_dir, store_dir=store_dir).read("observations"))


def eligible_cities(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per city: enough history to train, to seed a model forecast, to average."""
    return series.eligible_cities(_tables(spark, base_dir, store_dir=store_dir).read("observations"))


def last_n_per_city(spark: SparkSession, base_dir: str, n: int = 5, store_dir: str | None = None) -> DataFrame:
    """The n newest observation rows of each city."""
    obs = _tables(spark, base_dir, store_dir=store_dir).read("observations")
    return series.last_n_per_city(obs, n).select("id", "city_name", "datetime", "temperature", "rainfall",
                                                 F.col("rank").cast("int").alias("rank"))


def trailing_stats(spark: SparkSession, base_dir: str, n: int = 5, store_dir: str | None = None) -> DataFrame:
    """Means, temperature spread and confidence over each city's n newest rows."""
    return series.trailing_stats(_tables(spark, base_dir, store_dir=store_dir).read("observations"), n)


def observations_by_city(spark: SparkSession, base_dir: str, city: str = EXAMPLE_CITY, store_dir: str | None = None) -> DataFrame:
    """All stored observations of one exactly named city."""
    return reports.observations_by_city(_tables(spark, base_dir, store_dir=store_dir).read("observations"), city)


def preprocess_observations(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Observations prepared for modelling (rain gaps 0, median visibility, calendar fields)."""
    return cleaning.preprocess_observations(_tables(spark, base_dir, store_dir=store_dir).read("observations"))


def approx_median_fill(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Visibility and wind gaps filled with approximate whole-table medians."""
    obs = _tables(spark, base_dir, store_dir=store_dir).read("observations").select("id", "visibility", "wind_speed")
    return cleaning.approx_median_fill(obs, ["visibility", "wind_speed"])


def daily_rollup(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Daily roll-up of the stored observations, written as a table and read back."""
    tables = _tables(spark, base_dir, "daily", store_dir)
    daily = series.daily_rollup(tables.read("observations"))
    return tables.write_result("daily", daily)


def _modelling_daily(spark: SparkSession, base_dir: str, store_dir: str | None) -> DataFrame:
    return series.daily_rollup(cleaning.preprocess_observations(_tables(spark, base_dir, store_dir=store_dir).read("observations")))


def city_history(spark: SparkSession, base_dir: str, name: str = "  malinawon CITY ", store_dir: str | None = None) -> DataFrame:
    """Daily history of the city a typed name refers to."""
    daily = series.daily_rollup(_tables(spark, base_dir, store_dir=store_dir).read("observations"))
    return series.city_history(daily, name)


def forecast_seeds(spark: SparkSession, base_dir: str, last_date: str | None = SEED_END, store_dir: str | None = None) -> DataFrame:
    """The five consecutive seed days per city for a model forecast."""
    return series.forecast_seeds(_modelling_daily(spark, base_dir, store_dir), last_date)


def consolidate_observations(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Observations with one spelling per city and repeated loads removed, written as a table."""
    tables = _tables(spark, base_dir, "consolidated", store_dir)
    return tables.write_result("consolidated", cleaning.consolidate_observations(tables.read("observations")))


def complete_daily_history(spark: SparkSession, base_dir: str, first_date: str = HISTORY_START, last_date: str = SEED_END,
                           store_dir: str | None = None) -> DataFrame:
    """Every city's daily rows without a missing day, gaps filled from the days around them; written as a table.

    A single missing day costs a city its model forecast. Spellings and
    repeated loads are consolidated first.
    """
    tables = _tables(spark, base_dir, "complete-history", store_dir)
    readings = tables.write_result("consolidated", cleaning.consolidate_observations(tables.read("observations")))
    daily = series.daily_rollup(cleaning.preprocess_observations(readings))
    return tables.write_result("complete_daily", series.complete_days(daily, first_date, last_date))


# ---------------------------------------------------------------- ingest

def ingest_uploads_zero_fill(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Parse uploads leniently, append kept rows to observations, return the rows appended.

    The number of rows inserted is stored as ``inserted``. Appends go to
    ``store_dir`` when given (runs sharing it accumulate), else to a fresh run
    folder.
    """
    tables = _tables(spark, base_dir, "ingest-zero-fill", store_dir)
    stored = append_observations(tables, uploads.parse_uploads(tables.read("csv_uploads"), "zero_fill"))
    tables.write_result("inserted", stored.agg(F.count(F.lit(1)).alias("rows_inserted")))
    return stored.select(*uploads.UPLOAD_READING_COLUMNS)


def ingest_uploads_sparse(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Parse uploads keeping optional measures sparse, append them, and store the new table summary."""
    tables = _tables(spark, base_dir, "ingest-sparse", store_dir)
    readings = uploads.parse_uploads(tables.read("csv_uploads"), "sparse")
    stored = append_observations(tables, readings)
    tables.write_result("summary", series.dataset_summary(tables.read("observations")))
    return stored.select(*uploads.UPLOAD_READING_COLUMNS)


def ingest_uploads_validated(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Validate every upload line; quarantine rejects, append valid rows, keep parser complaints."""
    tables = _tables(spark, base_dir, "ingest-validated", store_dir)
    stored = tables.add_run("validated_lines", uploads.validate_uploads(tables.read("csv_uploads")))
    tables.add_run("quarantine", stored.where(F.col("reason").isNotNull()).select(
        "upload_id", "file_name", "line", "raw_line", "reason", *[c for c in stored.columns if c.startswith("f_")]))
    append_observations(tables, stored.where(F.col("reason").isNull()))
    tables.add_run("parser_complaints", uploads.parser_complaints(stored))
    return stored.select(*uploads.VALIDATED_COLUMNS)


def ingest_summary(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per upload: data lines, valid lines and distinct cities among valid lines."""
    return uploads.upload_summary(_tables(spark, base_dir, store_dir=store_dir).read("csv_uploads"))


def upload_and_summarize(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Zero-fill ingest appended to observations, then the new table summary.

    With a shared ``store_dir`` every run appends again and the summary counts
    all appended rows; by default each run appends to a fresh folder.
    """
    tables = _tables(spark, base_dir, "upload", store_dir)
    readings = uploads.parse_uploads(tables.read("csv_uploads"), "zero_fill")
    inserted = append_observations(tables, readings).agg(F.count(F.lit(1)).alias("rows_inserted"))
    summary = series.dataset_summary(tables.read("observations"))
    return inserted.crossJoin(summary)


def load_uploads_once(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append only those uploaded readings that the store doesn't hold yet; per upload, what became of its readings.

    Loading the same files again into one ``store_dir`` adds nothing.
    """
    tables = _tables(spark, base_dir, "load-once", store_dir)
    files = tables.read("csv_uploads")
    marked = tables.write_result("marked_readings", uploads.mark_stored(
        uploads.parse_uploads(files, "zero_fill"), tables.read("observations")))
    new = F.col("first") & ~F.col("stored")
    append_observations(tables, marked.where(new))
    counts = marked.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("stored").alias("already_stored"), F.count_if(new).alias("inserted"),
        F.count_if(~F.col("first") & ~F.col("stored")).alias("repeated"))
    return files.select("upload_id", "file_name").join(counts, "upload_id", "left").fillna(0, counts.columns[1:])


def ingest_exports_inferred(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Export rows typed and cleaned as the training loader does, with calendar fields."""
    tables = _tables(spark, base_dir, "exports", store_dir)
    typed = tables.write_result("typed", exports.type_exports(tables.read("raw_readings")))
    filled = cleaning.impute_median(typed, ["wind_gust", "visibility"])
    return cleaning.calendar_features(filled)


# ---------------------------------------------------------------- forecasts table

def _forecasts(spark: SparkSession, base_dir: str, store_dir: str | None) -> DataFrame:
    return _tables(spark, base_dir, store_dir=store_dir).read("forecasts")


def query_forecasts(spark: SparkSession, base_dir: str, city: str | None = None,
                    start_date: str | None = "2026-05-10", end_date: str | None = "2026-05-12", store_dir: str | None = None) -> DataFrame:
    """Forecast lookup by city, else by inclusive date range, else all rows."""
    out = reports.query_forecasts(_forecasts(spark, base_dir, store_dir), city, start_date, end_date)
    return out.select("id", "city_name", "date", "temperature", "rainfall", "confidence")


def search_cities(spark: SparkSession, base_dir: str, term: str = "SAN", store_dir: str | None = None) -> DataFrame:
    """Forecast rows of cities whose name contains a term, ignoring case."""
    return reports.search_cities(_forecasts(spark, base_dir, store_dir), term).select("id", "city_name", "date")


def sort_forecasts(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """All forecast rows numbered in table order."""
    return reports.sort_forecasts(_forecasts(spark, base_dir, store_dir)).select("position", "id", "date", "city_name")


def forecast_page(spark: SparkSession, base_dir: str, term: str = "la", page: int = 3, store_dir: str | None = None) -> DataFrame:
    """One page of ten rows of the searched and sorted forecast table."""
    out = reports.forecast_page(_forecasts(spark, base_dir, store_dir), term, page)
    return out.select("position", "id", "city_name", "date", "temperature", "rainfall", "confidence",
                      "total_rows", "total_pages")


def city_forecast_means(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Mean forecast temperature and rainfall per city."""
    return reports.city_forecast_means(_forecasts(spark, base_dir, store_dir))


def top_cities(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Top five cities by mean forecast temperature and by mean forecast rainfall."""
    return reports.top_cities(_forecasts(spark, base_dir, store_dir))


def forecast_metrics(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Mean confidence, derived accuracy, mean temperature and total rain of all forecasts."""
    return reports.forecast_metrics(_forecasts(spark, base_dir, store_dir))


def forecast_kpis(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Dashboard headline figures."""
    t = _tables(spark, base_dir, store_dir=store_dir)
    return reports.forecast_kpis(t.read("observations"), t.read("forecasts"), t.read("model_runs"))


def daily_mean_rainfall(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Mean forecast rainfall per forecast date."""
    return reports.daily_mean_rainfall(_forecasts(spark, base_dir, store_dir))


def temperature_series(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Forecast temperature by date for the first five cities."""
    return reports.temperature_series(_forecasts(spark, base_dir, store_dir))


def city_series(spark: SparkSession, base_dir: str, city: str = EXAMPLE_CITY, store_dir: str | None = None) -> DataFrame:
    """One city's forecast temperature and rainfall per date."""
    return reports.city_series(_forecasts(spark, base_dir, store_dir), city)


def latest_forecast_per_city(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Each city's forecast row with the latest date."""
    out = reports.latest_forecast_per_city(_forecasts(spark, base_dir, store_dir))
    return out.select("city_name", "id", "date", "temperature", "rainfall", "confidence")


def forecast_labels(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Temperature band, rainfall band and confidence badge of every forecast row."""
    return reports.forecast_labels(_forecasts(spark, base_dir, store_dir))


def forecast_preview(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The first seven forecast days of each city."""
    return reports.forecast_preview(_forecasts(spark, base_dir, store_dir))


def forecast_display_rows(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Forecast rows formatted for the table view."""
    return reports.forecast_display_rows(_forecasts(spark, base_dir, store_dir))


def forecast_runs(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Forecast runs told apart by creation time, with size and span."""
    return reports.forecast_runs(_forecasts(spark, base_dir, store_dir))


def latest_run_forecasts(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Forecast rows written by the most recent run."""
    return reports.latest_run_forecasts(_forecasts(spark, base_dir, store_dir))


def forecast_revisions(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """How each city and date's newest forecast differs from the run before it."""
    return reports.forecast_revisions(_forecasts(spark, base_dir, store_dir))


def missing_coords(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Forecast cities without coordinates."""
    t = _tables(spark, base_dir, store_dir=store_dir)
    return reports.missing_coords(t.read("forecasts"), t.read("city_coords"))


def attach_coords(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Observed cities with their position and a has_coords flag."""
    t = _tables(spark, base_dir, store_dir=store_dir)
    return reports.attach_coords(t.read("observations"), t.read("city_coords"))


def map_markers(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Latest forecast per mapped city with position and bands."""
    t = _tables(spark, base_dir, store_dir=store_dir)
    return reports.map_markers(t.read("forecasts"), t.read("city_coords"))


def export_city_reports(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per-city report spans, with one forecast CSV per city written under its slug."""
    tables = _tables(spark, base_dir, "city-reports", store_dir)
    daily = series.daily_rollup(tables.read("observations"))
    fc = tables.read("forecasts")
    spans = reports.city_report_spans(daily, fc)
    write_city_forecast_csvs(fc, tables.result_path("reports"))
    return spans


# ---------------------------------------------------------------- model runs

def latest_model_run(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The newest recorded model run, or no row."""
    runs = _tables(spark, base_dir, store_dir=store_dir).read("model_runs")
    return reports.latest_model_run(runs).select(
        "id", "model_id", "accuracy", "loss", "val_loss", "cities_count", "data_points_count", "created_at")


def model_run_history(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """All recorded model runs, newest first."""
    runs = _tables(spark, base_dir, store_dir=store_dir).read("model_runs")
    return reports.model_run_history(runs).select(
        "position", "id", "model_id", "accuracy", "loss", "val_loss", "created_at")


def loss_curve(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Each run's training history as one row per epoch."""
    return reports.loss_curve(_tables(spark, base_dir, store_dir=store_dir).read("model_runs"))


# ---------------------------------------------------------------- forecasters

def forecast_calendar(spark: SparkSession, base_dir: str, start: str = FORECAST_START, days: int = 30, store_dir: str | None = None) -> DataFrame:
    """Every observed city paired with each horizon day."""
    cities = series.distinct_cities(_tables(spark, base_dir, store_dir=store_dir).read("observations"))
    return forecast.forecast_calendar(cities, start, days)


def seasonal_mean_forecast(spark: SparkSession, base_dir: str, start: str = FORECAST_START, store_dir: str | None = None) -> DataFrame:
    """30-day seasonal moving-mean forecast per city, without noise."""
    return forecast.seasonal_mean_forecast(_tables(spark, base_dir, store_dir=store_dir).read("observations"), start)


def recursive_mean_forecast(spark: SparkSession, base_dir: str, start: str = FORECAST_START, store_dir: str | None = None) -> DataFrame:
    """30-day recursive moving-average forecast per city."""
    return forecast.recursive_mean_forecast(_tables(spark, base_dir, store_dir=store_dir).read("observations"), start)


def hottest_cities_forecast(spark: SparkSession, base_dir: str, start: str = FORECAST_START, store_dir: str | None = None) -> DataFrame:
    """The five cities expected to be hottest under the seasonal mean forecast."""
    fc = forecast.seasonal_mean_forecast(_tables(spark, base_dir, store_dir=store_dir).read("observations"), start)
    return forecast.hottest_cities(fc)


def generate_baseline_forecast(spark: SparkSession, base_dir: str, start: str = FORECAST_START,
                               model_id: str = "baseline-v1.0", created_at: _dt.datetime | None = None,
                               store_dir: str | None = None) -> DataFrame:
    """Baseline forecast from climate normals, appended as one run with its model_runs row."""
    tables = _tables(spark, base_dir, "baseline", store_dir)
    obs = tables.read("observations")
    created = created_at or _next_created_at(tables)
    fc = forecast.baseline_forecast(series.distinct_cities(obs), tables.read("city_normals"), start)
    written = append_forecasts(tables, fc, created)

    counts = obs.agg(F.count_distinct("city_name").alias("cities"), F.count(F.lit(1)).alias("rows")).first()
    run = model_run_row(
        tables, model_id=model_id, created_at=created,
        cities=counts["cities"], data_points=counts["rows"],
        accuracy=written.agg(F.avg(F.coalesce("confidence", F.lit(0.0))) * 100).first()[0],
    )
    tables.append("model_runs", run)
    return written.select(*forecast.FORECAST_COLUMNS)


def seasonal_mean_forecast_noisy(spark: SparkSession, base_dir: str, start: str = FORECAST_START,
                                 store_dir: str | None = None) -> DataFrame:
    """The seasonal mean forecast with variation from the stored draws, equal on every run."""
    t = _tables(spark, base_dir, store_dir=store_dir)
    return forecast.seasonal_mean_forecast(t.read("observations"), start,
                                           noise=forecast.stored_draws(t.read("forecast_draws")))


def recursive_mean_forecast_noisy(spark: SparkSession, base_dir: str, start: str = FORECAST_START,
                                  as_of: str = "2026-06-25", store_dir: str | None = None) -> DataFrame:
    """The recursive forecast with stored draws and the seasonal offset of the ``as_of`` date."""
    t = _tables(spark, base_dir, store_dir=store_dir)
    return forecast.recursive_mean_forecast(t.read("observations"), start, seasonal_offset=forecast.yearly_offset(as_of),
                                            noise=forecast.stored_draws(t.read("forecast_draws")))


def _formula_forecasts(obs: DataFrame, normals: DataFrame, start: str) -> DataFrame:
    """The rows of all three formula forecasters, told apart by ``forecaster``."""
    baseline = forecast.baseline_forecast(series.distinct_cities(obs), normals, start).withColumn("forecaster", F.lit("baseline"))
    recursive = forecast.recursive_mean_forecast(obs, start).withColumn("forecaster", F.lit("recursive"))
    return baseline.union(recursive).union(forecast.seasonal_mean_forecast(obs, start).withColumn("forecaster", F.lit("seasonal")))


def _before(obs: DataFrame, start: str) -> DataFrame:
    return obs.where(F.col("datetime") < F.lit(start).cast("timestamp_ntz"))


def forecaster_backtest(spark: SparkSession, base_dir: str, start: str = HOLDOUT_START,
                        store_dir: str | None = None) -> DataFrame:
    """Temperature error by days ahead of the three formula forecasters, run on readings before ``start``."""
    t = _tables(spark, base_dir, store_dir=store_dir)
    obs = t.read("observations")
    rows = _formula_forecasts(_before(obs, start), t.read("city_normals"), start)
    return forecast.forecast_errors(rows, series.daily_rollup(obs), start, 3)


def forecast_with_best_method(spark: SparkSession, base_dir: str, start: str = FORECAST_START, trial_start: str = HOLDOUT_START,
                              model_id: str = "best-formula", store_dir: str | None = None) -> DataFrame:
    """Forecast every city with the formula forecaster that did best for it in a held-out month, and store the run.

    A city on which no forecaster could be measured gets the baseline.
    """
    tables = _tables(spark, base_dir, "best-method", store_dir)
    obs, normals = tables.read("observations"), tables.read("city_normals")
    trial = _formula_forecasts(_before(obs, trial_start), normals, trial_start)
    best = forecast.best_forecasters(trial, series.daily_rollup(_before(obs, start)))
    chosen = series.distinct_cities(obs).join(best, "city_name", "left").fillna("baseline", ["forecaster"])
    rows = tables.write_result("best_forecasts", _formula_forecasts(obs, normals, start).join(chosen, ["city_name", "forecaster"]).select(
        "city_name", "date", "forecaster", "held_out_error", "temperature", "rainfall", "confidence", "model_version"))
    created = _next_created_at(tables)
    append_forecasts(tables, rows, created)
    counts = obs.agg(F.count_distinct("city_name").alias("cities"), F.count(F.lit(1)).alias("rows")).first()
    tables.append("model_runs", model_run_row(tables, model_id=model_id, created_at=created, cities=counts["cities"], data_points=counts["rows"]))
    return rows


def score_stored_forecasts(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Error of each stored forecast run against the days observed since, as recorded accuracies are mostly constants."""
    t = _tables(spark, base_dir, store_dir=store_dir)
    return forecast.score_runs(t.read("forecasts"), series.daily_rollup(t.read("observations")))


def upload_to_dashboard(spark: SparkSession, base_dir: str, start: str = FORECAST_START,
                        store_dir: str | None = None) -> DataFrame:
    """Append the uploads, forecast every city, record the run and read the dashboard figures back.

    A second run on the same ``store_dir`` appends everything again.
    """
    store = store_dir or new_run_dir(spark, "dashboard")
    tables = _tables(spark, base_dir, store_dir=store)
    stored = append_observations(tables, uploads.parse_uploads(tables.read("csv_uploads"), "zero_fill"))
    generate_baseline_forecast(spark, base_dir, start, store_dir=store)
    forecasts = tables.read("forecasts")
    return (stored.agg(F.count(F.lit(1)).alias("readings_inserted"))
            .crossJoin(tables.read("observations").agg(F.count_distinct("city_name").alias("cities")))
            .crossJoin(reports.latest_run_forecasts(forecasts).agg(F.count(F.lit(1)).alias("forecasts_generated")))
            .crossJoin(reports.latest_model_run(tables.read("model_runs")).select("accuracy"))
            .crossJoin(forecasts.agg(F.avg("temperature").alias("avg_temperature"),
                                     F.sum("rainfall").alias("total_rainfall"))))


# ---------------------------------------------------------------- model features and training

def minmax_fit(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Scaler bounds of the model features over the modelling daily rows."""
    return features.minmax_fit(_modelling_daily(spark, base_dir, store_dir))


def minmax_scale(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Modelling daily rows scaled to the unit range."""
    daily = _modelling_daily(spark, base_dir, store_dir)
    return features.minmax_scale(daily, features.minmax_fit(daily))


def _samples(spark: SparkSession, base_dir: str, store_dir: str | None) -> DataFrame:
    daily = _modelling_daily(spark, base_dir, store_dir)
    return features.training_sequences(features.minmax_scale(daily, features.minmax_fit(daily)))


def training_sequences(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Five-day scaled windows with next-day scaled targets."""
    return _samples(spark, base_dir, store_dir)


def train_val_split(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Training samples split 80/20 in (city, target_date) order."""
    return features.train_val_split(_samples(spark, base_dir, store_dir)).select("city_name", "target_date", "split")


def _fit(tables: Tables, daily: DataFrame, data_points: int, model_id: str) -> lstm.SavedModel:
    """Fit scaler and model on stored daily rows, save both and record the run; the model as read back."""
    bounds = tables.write_result("scaler", features.minmax_fit(daily))
    samples = features.train_val_split(features.training_sequences(features.minmax_scale(daily, bounds)))
    model = lstm.train_model(samples)
    created = _next_created_at(tables)
    lstm.save_model(tables, model, bounds, created)
    tables.append("model_runs", model_run_row(
        tables, model_id=model_id, created_at=created,
        cities=features.cities_with_samples(daily).count(), data_points=data_points,
        loss=model.loss, val_loss=model.val_loss, history=model.history))
    return lstm.saved_model(tables)


def _train(tables: Tables, obs: DataFrame, model_id: str = "lstm-shared") -> tuple[lstm.SavedModel, DataFrame]:
    """A model of the observations, and their daily rows as stored for it."""
    daily = tables.write_result("daily", series.daily_rollup(cleaning.preprocess_observations(obs)))
    return _fit(tables, daily, obs.count(), model_id), daily


def _stored_daily(tables: Tables) -> DataFrame:
    return series.daily_rollup(cleaning.preprocess_observations(tables.read("observations")))


def _model_and_daily(tables: Tables) -> tuple[lstm.SavedModel, DataFrame]:
    """The newest saved model and the daily rows of the stored observations.

    Only if no model is saved, one is trained on these rows first; they are then not rolled up again.
    """
    model = lstm.saved_model(tables)
    return (model, _stored_daily(tables)) if model else _train(tables, tables.read("observations"))


def train_forecast_model(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Train the shared LSTM with early stopping and save it; return its per-epoch losses."""
    tables = _tables(spark, base_dir, "train", store_dir)
    _train(tables, tables.read("observations"))
    curve = reports.loss_curve(reports.latest_model_run(tables.read("model_runs")))
    return curve.select("epoch", "train_loss", "val_loss")


def lstm_predict(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Next-day temperature and rain after every five-day window, the newest of each city included.

    Uses the model saved in ``store_dir``; one is trained only if none is saved.
    """
    tables = _tables(spark, base_dir, "predict", store_dir)
    model, daily = _model_and_daily(tables)
    windows = features.scoring_windows(features.minmax_scale(daily, model.bounds))
    return lstm.predict_windows(windows, model.params, model.bounds)


def _forecast_with(tables: Tables, model: lstm.SavedModel, seeds: DataFrame, start: str, days: int) -> DataFrame:
    """Forecast the seeded cities, append the rows as one run and return them as stored."""
    fc = lstm.forecast_cities(seeds, model.params, model.bounds, start, days)
    return append_forecasts(tables, fc, _next_created_at(tables)).select(*forecast.FORECAST_COLUMNS)


def lstm_forecast_run(spark: SparkSession, base_dir: str, last_date: str = SEED_END,
                      start: str = FORECAST_START, days: int = 30, store_dir: str | None = None) -> DataFrame:
    """Forecast 30 days for every seeded city with the saved model and append the run's rows.

    The model saved in ``store_dir`` is used; one is trained only if none is saved.
    """
    tables = _tables(spark, base_dir, "lstm-forecast", store_dir)
    model, daily = _model_and_daily(tables)
    return _forecast_with(tables, model, series.forecast_seeds(daily, last_date), start, days)


def reforecast_after_upload(spark: SparkSession, base_dir: str, last_date: str = SEED_END,
                            start: str = FORECAST_START, days: int = 30, store_dir: str | None = None) -> DataFrame:
    """Append the uploaded readings, then forecast the cities they touch again with the saved model.

    The model is read back from ``store_dir``; one is trained, before the
    upload, only if none is saved. Touched cities without five complete seed
    days give no rows.
    """
    tables = _tables(spark, base_dir, "reforecast", store_dir)
    model = lstm.saved_model(tables) or _train(tables, tables.read("observations"))[0]
    readings = append_observations(tables, uploads.parse_uploads(tables.read("csv_uploads"), "zero_fill"))
    touched = readings.select("city_name").distinct()
    # gaps are filled from the whole table, but only the seed days of these cities are rolled up
    recent = series.seed_readings(cleaning.preprocess_observations(tables.read("observations")), last_date)
    seeds = series.forecast_seeds(series.daily_rollup(recent.join(touched, "city_name", "left_semi")), last_date)
    return _forecast_with(tables, model, seeds, start, days)


def _held_out_forecast(spark: SparkSession, base_dir: str, obs: DataFrame, start: str, days: int) -> DataFrame:
    """The model forecast from ``start`` on, trained on earlier readings only."""
    # A model of part of the history is no forecasting model: it stays out of the shared store.
    trial = _tables(spark, base_dir, "accuracy")
    history = _before(obs, start)
    daily = trial.write_result("history", series.daily_rollup(cleaning.preprocess_observations(history)))
    model = _fit(trial, daily, history.count(), "lstm-holdout")
    last_date = (_dt.date.fromisoformat(start) - _dt.timedelta(days=1)).isoformat()
    return lstm.forecast_cities(series.forecast_seeds(daily, last_date), model.params, model.bounds, start, days)


def lstm_forecast_accuracy(spark: SparkSession, base_dir: str, start: str = HOLDOUT_START, days: int = 30,
                           store_dir: str | None = None) -> DataFrame:
    """Error of the model forecast per city over the days from ``start``, trained on earlier readings only."""
    obs = _tables(spark, base_dir, store_dir=store_dir).read("observations")
    return lstm.forecast_accuracy(_held_out_forecast(spark, base_dir, obs, start, days), series.daily_rollup(obs))


def model_forecast_ranges(spark: SparkSession, base_dir: str, start: str = FORECAST_START, trial_start: str = HOLDOUT_START,
                          days: int = 30, store_dir: str | None = None) -> DataFrame:
    """The model forecast with a range for each day, measured on a held-out month; the model itself gives no confidence."""
    obs = _tables(spark, base_dir, store_dir=store_dir).read("observations")
    last_date = (_dt.date.fromisoformat(start) - _dt.timedelta(days=1)).isoformat()
    fc = lstm_forecast_run(spark, base_dir, last_date, start, days, store_dir)
    past = _held_out_forecast(spark, base_dir, obs, trial_start, days)
    return forecast.error_ranges(fc, past, series.daily_rollup(obs), start, trial_start)


# ---------------------------------------------------------------- surfaces

def _mapped_means(spark: SparkSession, base_dir: str, store_dir: str | None) -> DataFrame:
    t = _tables(spark, base_dir, store_dir=store_dir)
    means = reports.city_forecast_means(t.read("forecasts"))
    return means.join(t.read("city_coords").select("city_name", "lat", "lon"), "city_name")


def spatial_grid(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """100 x 100 grid over the bounding box of the mapped forecast cities."""
    return spatial.spatial_grid(_mapped_means(spark, base_dir, store_dir))


def _surface(spark: SparkSession, base_dir: str, store_dir: str | None) -> DataFrame:
    pts = _mapped_means(spark, base_dir, store_dir).select(
        F.lit("mean").alias("surface"), "lon", "lat",
        F.col("avg_temperature").alias("temperature"), F.col("avg_rainfall").alias("rainfall"))
    grid = spatial.spatial_grid(pts)
    return spatial.interpolate(pts, grid, ["temperature", "rainfall"])


def interpolate_surface(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Mean forecast temperature and rainfall interpolated over the grid."""
    return _surface(spark, base_dir, store_dir).select("i", "j", "lat", "lon", "temperature", "rainfall")


def contour_bands(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Twenty equal-width bands of the interpolated mean temperature."""
    return spatial.contour_bands(_surface(spark, base_dir, store_dir), "temperature")


def interpolate_daily(spark: SparkSession, base_dir: str, days: int = 5, store_dir: str | None = None) -> DataFrame:
    """Forecast temperature interpolated over the grid for each of the first five dates."""
    t = _tables(spark, base_dir, store_dir=store_dir)
    fc = t.read("forecasts")
    coords = t.read("city_coords").select("city_name", "lat", "lon")
    first_dates = fc.select("date").distinct().orderBy("date").limit(days)
    per_city = (fc.join(F.broadcast(first_dates), "date", "left_semi")
                .groupBy("date", "city_name").agg(F.avg("temperature").alias("temperature"))
                .join(coords, "city_name"))
    enough = per_city.groupBy("date").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 3).select("date")
    per_city = per_city.join(F.broadcast(enough), "date", "left_semi")
    grid = spatial.spatial_grid(_mapped_means(spark, base_dir, store_dir))
    surf = spatial.interpolate(per_city.withColumn("surface", F.col("date").cast("string")), grid, ["temperature"])
    return surf.select(F.col("surface").cast("date").alias("date"), "i", "j", "temperature")


# ---------------------------------------------------------------- the batch script end to end

def script_batch_run(spark: SparkSession, base_dir: str, last_date: str = SEED_END, days: int = 30,
                     model_id: str = "lstm-script", store_dir: str | None = None) -> DataFrame:
    """Exports to forecasts: load, clean, roll up, train, forecast, interpolate and report.

    Writes the daily table, scaler, weights, run record, forecasts, the mean
    and first-five-days surfaces, contour bands and one CSV per city under
    the run folder; returns the forecast rows.
    """
    tables = _tables(spark, base_dir, "script", store_dir)
    typed = tables.write_result("typed", exports.type_exports(tables.read("raw_readings")))
    readings = cleaning.calendar_features(cleaning.impute_median(typed, ["wind_gust", "visibility"]))
    daily = tables.write_result("daily", series.daily_rollup(cleaning.drop_unused_columns(readings)))
    model = _fit(tables, daily, readings.count(), model_id)
    start = (_dt.date.fromisoformat(last_date) + _dt.timedelta(days=1)).isoformat()
    fc = tables.write_result("script_forecasts", lstm.forecast_cities(
        series.forecast_seeds(daily, last_date), model.params, model.bounds, start, days))
    coords = tables.read("city_coords").select("city_name", "lat", "lon")
    means = reports.city_forecast_means(fc).join(coords, "city_name")
    pts = means.select(F.lit("mean").alias("surface"), "lon", "lat",
                       F.col("avg_temperature").alias("temperature"), F.col("avg_rainfall").alias("rainfall"))
    grid = spatial.spatial_grid(pts)
    surface = tables.write_result("surface", spatial.interpolate(pts, grid, ["temperature", "rainfall"]))
    tables.write_result("contours", spatial.contour_bands(surface, "temperature"))
    first_dates = fc.select("date").distinct().orderBy("date").limit(5)
    per_day = (fc.join(F.broadcast(first_dates), "date", "left_semi").join(coords, "city_name")
               .select(F.col("date").cast("string").alias("surface"), "lon", "lat", "temperature"))
    tables.write_result("daily_surfaces", spatial.interpolate(per_day, grid, ["temperature"]))
    tables.write_result("report_spans", reports.city_report_spans(daily, fc))
    write_city_forecast_csvs(fc, tables.result_path("reports"))
    return fc.select("city_name", "date", "temperature", "rainfall")


# ---------------------------------------------------------------- exports and draws

def export_forecast_csv(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write the forecast CSV export and return it as read back from the written files."""
    tables = _tables(spark, base_dir, "export", store_dir)
    path = tables.result_path("forecast_export")
    write_forecast_csv(tables.read("forecasts"), path)
    schema = ", ".join(f"`{c}` string" for c in EXPORT_HEADER)
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
