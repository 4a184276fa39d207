"""Connected components of a large undirected graph, as DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from payrecon.llm.tables import stored


def _link_to_least(edges: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours of every node to its least neighbour.

    ``keep`` is ``larger`` (neighbours above the node) or ``smaller``.
    """
    if keep == "larger":
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = edges.join(least, "a")
    if keep == "larger":
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return linked.where("a != b")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (columns ``a``, ``b``).

    The root is the least node of the component and is left out itself.  Each
    round links neighbours to the least node around, which halves distances;
    no node's neighbours are ever gathered in one place.  Edges are written to
    the shared folder after each round.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        written = Observation()
        total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        linked = _link_to_least(_link_to_least(now, "larger"), "smaller").distinct()
        now = stored(linked.observe(written, F.count("*").alias("edges"), total.alias("total")), "components")
        mark = written.get
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
