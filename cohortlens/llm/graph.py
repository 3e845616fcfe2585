"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize


def _attach_least(links: DataFrame) -> DataFrame:
    """Each link (node, other) with the least of the node and all its others."""
    least = links.groupBy("node").agg(F.least(F.first("node"), F.min("other")).alias("least"))
    return links.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every linked node; component is the least node reachable.

    ``links`` has the columns node and other, in either direction and with repeats;
    links with a null end are ignored.  Neighbourhoods are rewired to their least
    node, first upwards and then downwards, until every component is a star.
    The number of passes grows with the logarithm of the component sizes.
    """
    arcs = materialize(
        links.filter("node <> other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    )
    state = None
    while True:
        both = arcs.union(arcs.select("other", "node"))
        up = (
            _attach_least(both.toDF("node", "other")).filter("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        )
        down = _attach_least(up)
        arcs = materialize(
            down.select("node", F.col("least").alias("other"))
            .union(down.select("other", "least")).filter("node <> other").distinct()
        )
        before, state = state, arcs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return arcs.select("node", F.col("other").alias("component"))
