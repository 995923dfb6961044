"""The daily city roll-up maintained over a stream of observations.

A streaming aggregation keeps per (city, day) sums and counts in the state
store; there is no watermark, because late rows must update old days. In
update mode each micro-batch emits the full state of the city days it touched.
These go to a small folder of their own, and every few batches all folders are
merged into one new daily table. A reader takes the newest merged table and the
few folders since then, so reading costs the same after any number of batches.
Restarts resume from the checkpointed state, so no row counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.functions import nan_to_null
from pluvia.session import names_in, path_exists
from pluvia.sources.tables import OBSERVATIONS
from pluvia.streaming.sinks import drop_folders, run_query, write_batch

CITY = "city_name"
MEAN_MEASURES = ["temperature", "wind_speed", "clouds_all", "visibility"]
#: A batch folds in up to so many files; its fixed costs are the same for one file.
FILES_PER_BATCH = 64
#: After so many batches their folders are merged.
BATCHES_PER_MERGE = 16


# Sums in the state are exact decimals, so the result does not depend on how
# rows were split into micro-batches (double sums depend on the order of adds).
STATE_DECIMAL = "decimal(38,12)"


STATE = [f"sum_{m} {STATE_DECIMAL}, n_{m} bigint" for m in MEAN_MEASURES] + [f"rainfall {STATE_DECIMAL}"]
STORED_STATE = ", ".join([f"{CITY} string, date date", *STATE, "batch_id bigint"])


def _state_aggregates():
    aggs = []
    for m in MEAN_MEASURES:
        v = nan_to_null(F.col(m))
        aggs.append(F.sum(v.cast(STATE_DECIMAL)).alias(f"sum_{m}"))
        aggs.append(F.count(v).alias(f"n_{m}"))
    aggs.append(F.sum(F.coalesce(nan_to_null(F.col("rainfall")), F.lit(0.0)).cast(STATE_DECIMAL)).alias("rainfall"))
    return aggs


def _merged_until(spark: SparkSession, store_dir: str, batch_id: int) -> int:
    """The last batch in the newest complete merged table up to ``batch_id``; -1 without one."""
    found = [int(x.removeprefix("batch_id=")) for x in names_in(spark, f"{store_dir}/daily") if x.startswith("batch_id=")]
    complete = (b for b in sorted(found, reverse=True) if b <= batch_id and path_exists(spark, f"{store_dir}/daily/batch_id={b}/_SUCCESS"))
    return next(complete, -1)


def _states(spark: SparkSession, store_dir: str, batch_id: int) -> DataFrame:
    """The newest state of every city day, as of ``batch_id``."""
    merged = _merged_until(spark, store_dir, batch_id)
    stored = spark.read.schema(STORED_STATE)
    rows = stored.parquet(f"{store_dir}/updates").where(F.col("batch_id").between(merged + 1, batch_id))
    if merged >= 0:
        rows = rows.unionByName(stored.parquet(f"{store_dir}/daily").where(F.col("batch_id") == merged))
    state = F.struct(*[c for c in rows.columns if c not in (CITY, "date", "batch_id")])
    return rows.groupBy(CITY, "date").agg(F.max_by(state, "batch_id").alias("state")).select(CITY, "date", "state.*")


def store_batch(updates: DataFrame, batch_id: int, store_dir: str, written: list[tuple[int, str]] | None = None) -> None:
    """Store the new states of one micro-batch, and merge all batches when it is time.

    A replayed batch replaces its own folder and keeps a finished merge.
    ``written`` collects the folders of this run. Those that the merge before
    the newest one made needless are removed; whoever still reads from that
    merge finds its files in place. Folders of earlier runs stay.
    """
    spark, written = updates.sparkSession, [] if written is None else written
    write_batch(updates, f"{store_dir}/updates", batch_id)
    written.append((batch_id, f"{store_dir}/updates/batch_id={batch_id}"))
    if (batch_id + 1) % BATCHES_PER_MERGE:
        return
    before = _merged_until(spark, store_dir, batch_id - 1)
    if _merged_until(spark, store_dir, batch_id) != batch_id:
        write_batch(_states(spark, store_dir, batch_id), f"{store_dir}/daily", batch_id)
    # a merged table is needless once the next one is complete, a batch's folder once it is merged
    needless = [(b, path) for b, path in written if b < before or (b == before and "/updates/" in path)]
    drop_folders(spark, [path for _, path in needless])
    written[:] = [x for x in written if x not in needless] + [(batch_id, f"{store_dir}/daily/batch_id={batch_id}")]


def run_rollup_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                      files_per_trigger: int = FILES_PER_BATCH, continuous: bool = False, interval: str = "1 minute"):
    """Fold the observation files under ``source_dir`` into the daily table: until caught up, or continuously."""
    stream = (spark.readStream.schema(OBSERVATIONS).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    keyed = stream.where(F.col(CITY).isNotNull() & F.col("datetime").isNotNull())
    state = keyed.groupBy(CITY, F.to_date("datetime").alias("date")).agg(*_state_aggregates())
    written: list[tuple[int, str]] = []
    writer = (state.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: store_batch(df, bid, store_dir, written))
              .option("checkpointLocation", checkpoint_dir))
    return run_query(writer, continuous, interval)


def _mean(m: str):
    """Exact sum (as the nearest double) over the count; null when the day has no value."""
    return F.try_divide(F.col(f"sum_{m}").cast("double"), F.col(f"n_{m}").cast("double"))


def current_daily(spark: SparkSession, store_dir: str) -> DataFrame:
    """The daily table after the last finished batch, as means and the rain sum."""
    done = [int(x.removeprefix("batch_id=")) for x in names_in(spark, f"{store_dir}/updates") if x.startswith("batch_id=")]
    last = max(b for b in done if path_exists(spark, f"{store_dir}/updates/batch_id={b}/_SUCCESS"))
    return _states(spark, store_dir, last).select(
        CITY, "date",
        _mean("temperature").alias("temperature"),
        F.col("rainfall").cast("double").alias("rainfall"),
        *[_mean(m).alias(m) for m in ["wind_speed", "clouds_all", "visibility"]],
    )
