"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.staging import staged


def _hang_on_least(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's neighbours (all, or the smaller ones and itself) to the least of them."""
    both = links if only_smaller else links.union(links.select("b", "a"))  # a: the node, b: its neighbour
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    hung = both.join(least, "a")
    if only_smaller:
        return hung.select("b", "least").union(least.select("a", "least"))
    return hung.filter("b > a").select("b", "least")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns); the component is its least node.

    Alternates between hanging larger and smaller neighbours on the least one, which halves
    distances each time and keeps the links about as many as the nodes.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    links = staged(links, "links")
    while True:
        larger = _hang_on_least(links, only_smaller=False).toDF("a", "b")
        after = staged(_hang_on_least(larger.filter("a > b"), only_smaller=True).toDF("a", "b").filter("a > b").distinct(),
                       "links")
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            break
        links = after
    return links.toDF("node", "component").union(links.select("b", "b")).distinct()
