"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.runtime import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(item, component)`` for edges ``(a, b)``, labelling components by minimum vertex.

    Those root vertices are omitted from the result. Each vertex takes its smallest neighbour as
    its parent. Each iteration points it to its grandparent and rewires its other edges to the
    parents of their endpoints (Liu and Tarjan, 2019), until every component is a star. The number
    of iterations is logarithmic in the diameter, and the edge count never grows. Edges of
    high-degree vertices are pre-aggregated, and split by the skew join.
    """
    a, b = F.col("a"), F.col("b")
    endpoints = [F.greatest(a, b).alias("item"), F.least(a, b).alias("component")]
    edges = materialize(links.filter(a != b).select(*endpoints))
    while True:
        parents = materialize(edges.groupBy("item").agg(F.min("component")))
        with_parents = edges.join(parents.toDF("item", "parent"), "item")
        with_parents = with_parents.join(
            parents.toDF("component", "above"), "component", "left"
        )
        is_parent_edge = F.col("component") == F.col("parent")
        rewired = with_parents.select(
            F.when(is_parent_edge, F.col("item")).otherwise(F.col("parent")).alias("a"),
            F.coalesce("above", "component").alias("b"),
            (~is_parent_edge | F.col("above").isNotNull()).alias("moved"),
        )
        edges = materialize(
            rewired.filter(a != b)
            .groupBy(*endpoints)
            .agg(F.max("moved").alias("moved"))
        )
        if not edges.filter("moved").count():
            return edges.drop("moved")
