"""Mix sources to target weights by capped water-filling.

The mix holds as many words as the input. Each source's target is its weight's
share, but at most MAX_EPOCHS times its own size; what that frees goes to the
other sources by weight, until no target is above its limit. A source is then
repeated as often as its target asks: whole repetitions take every document,
and the fraction left takes documents in a seeded order, the last of them in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvia.llm.storage import stored

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
SEED = 17
#: A source is cut into so many random parts; only within the one where its fraction ends are documents put in order.
PARTS = 4096

WHITE_SPACE = r"[\x20\x09-\x0D]++"


def _words(text: str) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def _parted(docs: DataFrame) -> DataFrame:
    """Add a document's random part of its source, and its place there."""
    seeded = F.xxhash64(F.col("doc_id"), F.lit(SEED))
    return docs.withColumns({"_part": F.pmod(seeded, F.lit(PARTS)).cast("int"), "_place": F.shiftrightunsigned(seeded, 12)})


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_size", F.when(F.col("text").isNull(), 0).otherwise(F.size(_words("text"))).cast("long"))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source with ``source``, ``source_size`` and ``weight``.

    Sources fill up in the order of limit by weight. The water level is where
    the words not taken by full sources, by the weight of the rest, stay below
    the next source's limit: what repeated redistribution arrives at.
    """
    order = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limited = sources.withColumn("_limit", F.lit(float(max_epochs)) * F.col("source_size")).withColumn("_full_at", F.col("_limit") / F.col("weight"))
    levels = limited.withColumn(
        "_level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
    )
    level = F.min(F.when(F.col("_level") <= F.col("_full_at") * (1 + 1e-12), F.struct("_full_at", "_level"))).over(everything)["_level"]
    return levels.withColumn("target", F.least("_limit", F.col("weight") * F.coalesce(level, F.lit(0.0)))).drop("_limit", "_full_at", "_level")


def _plan(sized: DataFrame) -> DataFrame:
    """Per source: target, whole repetitions, and how far the seeded choice of the fraction goes."""
    parts = stored(sized.groupBy("source", "_part").agg(F.sum("_size").alias("words")), "source-parts")
    sources = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((rank - 1) % len(WEIGHTS) + 1).cast("int"))
    sources = water_fill(sources.withColumn("weight", weight))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = stored(sources.withColumn("_whole", F.floor(epochs + 1e-9)).withColumn("_rest", F.greatest(F.lit(0.0), F.col("target") - F.col("_whole") * F.col("source_size"))), "source-targets")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("_part")) - F.col("words")
    cut = (
        parts.withColumn("_before", before).withColumnRenamed("source", "_source")
        .join(sources.select(F.col("source").alias("_source2"), "_rest"), F.col("_source").eqNullSafe(F.col("_source2")))
        .where("words > 0 and _before <= _rest and _rest < _before + words")
        .select("_source", F.col("_part").alias("_cut"), F.floor(F.col("_rest") - F.col("_before") + 1e-6).alias("_left"))
    )
    plan = sources.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "_rest", "weight")
    return stored(plan.withColumnRenamed("source", "_source"), "mixing-plan")


def _taken(docs: DataFrame) -> DataFrame:
    """Add whole repetitions and the words of a partial one."""
    parted = _parted(docs)
    plan = _plan(_sized(parted))
    joined = parted.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    ends = F.coalesce(F.col("_part") == F.col("_cut"), F.lit(False))
    extra = F.coalesce((F.col("_part") < F.col("_cut")).cast("int"), F.lit(0))
    settled = _sized(joined.where(~ends)).withColumns({"_copies": (F.col("_whole") + extra).cast("int"), "_piece": F.lit(0).cast("long")})

    earlier = Window.partitionBy("_source").orderBy("_place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("_left") - F.coalesce(F.sum("_size").over(earlier), F.lit(0))
    last = _sized(joined.where(ends)).withColumn("_piece", F.greatest(F.lit(0), F.least(room, "_size")).cast("long"))
    fits = (F.col("_piece") > 0) & (F.col("_piece") == F.col("_size"))
    last = last.withColumn("_copies", (F.col("_whole") + fits.cast("int")).cast("int")).withColumn("_piece", F.when(fits, 0).otherwise(F.col("_piece")))
    return settled.unionByName(last)


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated or left out as their source's target asks.

    A partial repetition holds the document's first words, joined by one space.
    Null and empty texts have no words; they follow their source's repetitions.
    """
    used = ["doc_id", "source", "text"]
    # the other columns travel in one, so that their names can't clash with those of the mix
    taken = _taken(docs.select(*used, F.struct("doc_id", *(c for c in docs.columns if c not in used)).alias("_row")))
    piece = F.array_join(F.slice(_words("text"), 1, F.col("_piece").cast("int")), " ")
    copy = F.explode(F.sequence(F.lit(1), F.col("_copies") + (F.col("_piece") > 0).cast("int")))
    rows = taken.where("_copies > 0 or _piece > 0").withColumn("_copy", copy)
    changed = {"text": F.when(F.col("_copy") > F.col("_copies"), piece).otherwise(F.col("text"))}
    mixed = rows.withColumns(changed).select(*(F.col(c) if c in used else F.col("_row")[c].alias(c) for c in docs.columns))
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed


def source_mix(spark, folder: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return _taken(docs).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("_copies") * F.col("_size") + F.col("_piece")).alias("taken"), "source",
    )
