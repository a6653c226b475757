"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns id and component.

    ``links`` has columns a and b.  Each pass hangs the neighbours of every id
    under the smallest of them, first the larger ones, then the smaller ones,
    until only stars are left.  A pass moves a row for each link, so an id with
    very many links is no group that has to fit one task.  Ids without links,
    and links with a null, are not in the result.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        under = larger.join(least, "a")
        smaller = under.select("a", F.col("m").alias("b")).unionByName(
            under.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        )
        links = stored(smaller.distinct(), "links")
