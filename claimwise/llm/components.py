"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.columns import stored


def connected_components(links: DataFrame) -> DataFrame:
    """doc_id and component_id (the smallest id of the component) for every end of a link a, b.

    Each step gives a node the smallest label among its neighbours, then the
    label of that label, so distances halve and few steps are needed. Labels
    are written out after each step; nothing is collected but one counter."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.first("a")).alias("component_id")),
                    "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("doc_id")).groupBy("a").agg(F.min("component_id").alias("near")))
        step = (labels.join(near, F.col("doc_id") == F.col("a"))
                .select("doc_id", F.col("component_id").alias("old"), F.least("component_id", "near").alias("new")))
        jump = labels.toDF("new", "beyond")
        following = stored(step.join(jump, "new", "left").select(
            "doc_id", "old", F.least("new", F.coalesce("beyond", "new")).alias("component_id")), "labels")
        labels = following.select("doc_id", "component_id")
        if following.filter("old != component_id").isEmpty():
            return labels
