"""Cleaning operators: rain gaps, median imputation, calendar fields.

Exact medians are a distributed selection. One scan sketches the quantiles of
all columns at once, which brackets each middle rank between two close values.
The next counts the values in the brackets, and the medians are read off those
counts. Only where a bracket still holds very many values does a scan in between
sketch the brackets again. No step gathers a column in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.functions import nan_to_null

APPROX_ACCURACY = 10000
#: Parts that a bracket is cut into if it holds too many values to count.
BRACKET_PARTS = 1000
#: The driver gets the counts of about so many different values at most.
COUNTED_VALUES = 1 << 20


def fill_rain_zero(df: DataFrame, col: str = "rainfall") -> DataFrame:
    """Missing rain means no rain: null and NaN become 0."""
    return df.withColumn(col, F.coalesce(nan_to_null(F.col(col)), F.lit(0.0)))


def _narrowed(values: DataFrame, brackets: dict[str, tuple], ranks: dict[str, tuple[int, int]]) -> dict[str, tuple]:
    """Brackets that hold a few thousandths of the values, from one scan over all columns."""
    steps = [k / BRACKET_PARTS for k in range(BRACKET_PARTS + 1)]
    within = {c: F.when(F.col(c).between(lo, hi), F.col(c)) for c, (lo, hi) in brackets.items()}
    row = values.agg(*(F.struct(F.count_if(F.col(c) < brackets[c][0]).alias("below"), F.count(v).alias("n"),
                                F.percentile_approx(v, steps, APPROX_ACCURACY).alias("at")).alias(c) for c, v in within.items())).first()
    place = lambda c, rank: (rank - row[c]["below"]) * BRACKET_PARTS // max(row[c]["n"], 1)
    part = lambda c, k: row[c]["at"][min(max(k, 0), BRACKET_PARTS)]
    return {c: (part(c, place(c, ranks[c][0]) - 2), part(c, place(c, ranks[c][1]) + 3)) for c in brackets}


def _at_ranks(values: DataFrame, brackets: dict[str, tuple], ranks: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Medians of the columns whose middle ranks lie in their brackets, from counts of the values there."""
    cells = [F.struct(F.lit(c).alias("column"), F.when(F.col(c) >= lo, F.col(c)).alias("value"), (F.col(c) <= hi).alias("kept"))
             for c, (lo, hi) in brackets.items()]
    counts = (values.select(F.explode(F.array(*cells)).alias("cell")).where("cell.kept")
              .groupBy("cell.column", "cell.value").count().orderBy("column", F.col("value").asc_nulls_first()).collect())
    found: dict[str, list] = {}
    before = dict.fromkeys(brackets, 0)
    for column, value, count in counts:
        here = range(before[column], before[column] + count)
        found.setdefault(column, []).extend(value for rank in ranks[column] if value is not None and rank in here)
        before[column] = here.stop
    return {c: (v[0] + v[1]) / 2.0 for c, v in found.items() if len(v) == 2}


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of each column's non-null, non-NaN values (mean of the middle two when even), in two or three scans.

    Each scan rereads only these columns from the source; pass a stored table
    rather than an expensive plan.
    """
    values = df.select(*(nan_to_null(F.col(c)).cast("double").alias(c) for c in cols))
    medians: dict[str, float | None] = dict.fromkeys(cols)
    wanted = cols
    # the sketch promises the first margin; the others would catch a broken promise, the last one in any case
    for margin in (3 / APPROX_ACCURACY, 30 / APPROX_ACCURACY, 0.5):
        row = values.agg(*(F.struct(F.count(c).alias("n"), F.percentile_approx(c, [0.5 - margin, 0.5 + margin], APPROX_ACCURACY).alias("at")).alias(c)
                           for c in wanted)).first()
        wanted = [c for c in wanted if row[c]["n"]]
        ranks = {c: ((row[c]["n"] - 1) // 2, row[c]["n"] // 2) for c in wanted}
        brackets = {c: tuple(row[c]["at"]) for c in wanted}
        inside = sum(row[c]["n"] for c in wanted) * 2 * (margin + 1 / APPROX_ACCURACY)
        while wanted and inside > COUNTED_VALUES:
            brackets, inside = _narrowed(values, brackets, ranks), inside * 7 / BRACKET_PARTS
        medians |= _at_ranks(values, brackets, ranks) if wanted else {}
        wanted = [c for c in wanted if medians[c] is None]
        if not wanted:
            break
    return medians


def exact_median(df: DataFrame, col: str) -> float | None:
    """The exact median of one column; see ``exact_medians``."""
    return exact_medians(df, [col])[col]


def impute_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace nulls in each column with that column's exact whole-table median."""
    known = {c: m for c, m in exact_medians(df, cols).items() if m is not None}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(m)) for c, m in known.items()}) if known else df


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = APPROX_ACCURACY) -> dict[str, float | None]:
    """Approximate medians of several columns in one pass (rank error about n / accuracy)."""
    row = df.agg(*[
        F.percentile_approx(nan_to_null(F.col(c)), 0.5, accuracy).alias(c) for c in cols
    ]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in cols}


def approx_median_fill(df: DataFrame, cols: list[str], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Fill nulls with approximate medians; the chosen values are added as ``<col>_fill``.

    The fill values come from one aggregate over the table and join back as a
    one-row broadcast, so the plan stays a single scan plus a map.
    """
    fills = df.agg(*[
        F.percentile_approx(nan_to_null(F.col(c)), 0.5, accuracy).alias(c + "_fill") for c in cols
    ])
    joined = df.crossJoin(F.broadcast(fills))
    for c in cols:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(c + "_fill")))
    return joined


def drop_unused_columns(df: DataFrame, cols: tuple[str, ...] = ("sys_sunrise", "sys_sunset", "weather_description")) -> DataFrame:
    """Drop the sunrise, sunset and description columns if present."""
    return df.drop(*[c for c in cols if c in df.columns])


def calendar_features(df: DataFrame, ts_col: str = "datetime") -> DataFrame:
    """Add hour, day (of month), month and day_of_year from a timestamp."""
    ts = F.col(ts_col)
    return (df.withColumn("hour", F.hour(ts)).withColumn("day", F.dayofmonth(ts))
            .withColumn("month", F.month(ts)).withColumn("day_of_year", F.dayofyear(ts)))


def preprocess_observations(obs: DataFrame, median_cols: tuple[str, ...] = ("visibility",)) -> DataFrame:
    """Observations ready for modelling: rain gaps to 0, median-filled gaps, calendar fields."""
    out = fill_rain_zero(obs)
    out = impute_median(out, list(median_cols))
    return calendar_features(out)


def consolidate_observations(obs: DataFrame) -> DataFrame:
    """One spelling per city, and one row per reading.

    Names equal after trimming white space and lower-casing mean one city;
    its most frequent stored spelling wins, ties by binary order. Rows equal
    in all columns but ``id`` are one reading and keep the smallest id.
    """
    trimmed = F.regexp_replace("city_name", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    spellings = obs.groupBy("city_name").agg(F.count(F.lit(1)).alias("n")).withColumn("key", F.lower(trimmed))
    best = spellings.groupBy("key").agg(
        F.collect_list("city_name").alias("spellings"),
        F.min_by("city_name", F.struct(-F.col("n"), "city_name")).alias("spelling"))
    chosen = best.select(F.explode("spellings").alias("city_name"), "spelling")
    renamed = obs.join(chosen, "city_name", "left").withColumn("city_name", F.coalesce("spelling", "city_name"))
    values = [c for c in obs.columns if c != "id"]
    return renamed.groupBy(*values).agg(F.min("id").alias("id")).select(*obs.columns)
