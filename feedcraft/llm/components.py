"""Connected groups of a link table, worked out by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcraft.llm.storage import Stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two columns of node numbers (long); direction, repeats and loops do not matter, and links
    with a null end are ignored.  Returns ``node`` and ``component``, one row per node that has a link; an
    empty link table gives an empty result.

    Each round gives a node the smallest label among its neighbours and then the label of that label, so
    even long chains settle in a few rounds.  Both joins read stored tables, so a node with very many links
    is split over tasks by adaptive execution.
    """
    a, b = (F.col(c).cast("long") for c in links.columns)
    one_way = links.select(a.alias("node"), b.alias("other")).where("node <> other")
    both_ways = one_way.union(one_way.select("other", "node")).distinct()
    edges = Stored(both_ways, "links")
    labels = Stored(edges.rows.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    total = _total(labels)
    while total is not None:
        heard = edges.rows.join(labels.rows, "node").select(F.col("other").alias("node"), "component")
        nearest = Stored(heard.union(labels.rows).groupBy("node").agg(F.min("component").alias("component")), "labels")
        far = nearest.rows.select(F.col("node").alias("component"), F.col("component").alias("further"))
        jumped = Stored(
            nearest.rows.join(far, "component").select("node", F.col("further").alias("component")), "labels"
        )
        for old in (labels, nearest):
            old.remove()
        labels, before, total = jumped, total, _total(jumped)
        if total == before:  # labels only ever fall, so an equal sum means that none has changed
            break
    edges.remove()
    return labels.rows


def _total(labels: Stored):
    return labels.rows.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
