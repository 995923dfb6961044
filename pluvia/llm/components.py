"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every vertex that has a link.

    ``links`` has columns ``a`` and ``b``, in either order and with repeats.
    Returns ``id`` and ``component_id``. Every round each vertex, and the
    vertex it currently points to, takes the smallest label across its links,
    and then the label of its label; the number of rounds grows with the
    logarithm of the component's diameter. Null ends are ignored.
    """
    links = links.where("a is not null and b is not null and a <> b")
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("label"))
    while True:
        labels = stored(labels, "labels")
        from_a = labels.select(F.col("id").alias("a"), F.col("label").alias("label_a"))
        from_b = labels.select(F.col("id").alias("b"), F.col("label").alias("label_b"))
        better = (
            both.join(from_a, "a").join(from_b, "b").where("label_b < label_a")
            .select(F.explode(F.array("a", "label_a")).alias("id"), "label_b")
            .groupBy("id").agg(F.min("label_b").alias("offer"))
        )
        moved = labels.join(better, "id", "left").select("id", F.least("label", "offer").alias("label"), F.col("label").alias("old"))
        moved = stored(moved, "moved")
        target = moved.select(F.col("id").alias("label"), F.col("label").alias("next"))
        labels = moved.join(target, "label").select("id", F.least("label", "next").alias("label"), "old")
        labels = stored(labels, "jumped")
        if labels.where("label <> old").isEmpty():
            return labels.select("id", F.col("label").alias("component_id"))
        labels = labels.select("id", "label")
