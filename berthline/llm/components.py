"""Connected components of a link table, as joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthline.llm.rows import saved


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``; a component is named by its smallest id.

    Each round an id takes the smallest label among its neighbours and then
    that label's own label, which halves the distance left. It ends when no
    label changes.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        nearer = labels.join(near, "id").select("id", F.col("component").alias("before"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("id").alias("via"), F.col("component").alias("beyond"))
        after = saved(nearer.join(jump, "via").select("id", "before", F.least("via", "beyond").alias("component")), "labels")
        labels = after.select("id", "component")
        if after.where("component < before").isEmpty():
            return labels
