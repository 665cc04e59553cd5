"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id that has a link.

    ``links`` holds pairs ``a, b`` in any order, repeats allowed. Returns
    ``id, component``. Alternates two steps until nothing changes: every id
    hands its larger neighbours to its smallest neighbour, then its smaller
    ones. Each step is an aggregation and a join, so an id with very many
    neighbours is never gathered in one task.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = written(smaller.where("a <> b").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            roots = edges.select(F.col("b").alias("id")).distinct()
            return edges.selectExpr("a as id", "b as component").unionAll(roots.selectExpr("id", "id as component"))
        before = state
