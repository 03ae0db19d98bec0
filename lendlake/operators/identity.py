"""Connected components over shared attributes.

Nodes (customers, say) are linked through attribute values they share: a national
id, a phone number, an e-mail.  No pair of nodes sharing a value is written out.
Each value names the smallest node that holds it as its hub, and every other
holder gets one edge to that hub; values with a single holder vanish, so only
linked nodes take part in the rounds.

A round rewires the edges twice.  First every node hands its larger neighbours to
the smallest node it knows, then its smaller ones.  Edges stay inside their
component, and after a number of rounds that grows with the logarithm of its size
each component is a star around its smallest node.  Minima are combined before the
shuffle, and each round's edges are checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.config import checkpoint_root


def _rewired(edges: DataFrame) -> DataFrame:
    """One round over edges (high, low), of which high is the larger node."""
    both = edges.select(F.col("high").alias("at"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("at"), F.col("high").alias("other")))
    least = both.groupBy("at").agg(F.min("other").alias("least"))
    larger = (both.join(least, "at").filter(F.col("other") > F.col("at"))
                  .select(F.col("other").alias("high"), F.least("at", "least").alias("low")).distinct())
    least = larger.groupBy("high").agg(F.min("low").alias("least"))
    smaller = larger.join(least, "high").filter(F.col("low") > F.col("least"))
    return least.select("high", F.col("least").alias("low")).unionByName(
        smaller.select(F.col("low").alias("high"), F.col("least").alias("low"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def min_label_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         attr: str = "attr") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has column ``node``; ``edges`` has ``node`` and ``attr`` and links
    each node to the attribute values it holds.  Returns (node, label).
    """
    checkpoint_root(edges.sparkSession)
    held = edges.select(F.col(node).alias("high"), F.col(attr).alias("attr")).dropna()
    hubs = (held.groupBy("attr").agg(F.min("high").alias("low"), F.max("high").alias("largest"))
                .filter("low < largest"))
    links = held.join(hubs, "attr").filter("high > low").select("high", "low").distinct().checkpoint()
    before, now = None, _fingerprint(links)
    while now != before:
        links, before = _rewired(links).checkpoint(), now
        now = _fingerprint(links)
    return (nodes.select(F.col(node).alias("node")).distinct()
                 .join(links.withColumnRenamed("high", "node"), "node", "left")
                 .select("node", F.coalesce("low", "node").alias("label")))
