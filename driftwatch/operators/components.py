"""Connected components of a table of links, by alternating star operations.

Each round replaces links by links to smaller ids: first every node ties its larger neighbours
to its smallest one, then its smaller neighbours. Links end as one star per component, whose centre is
the component's smallest id. The rounds needed grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _are_stars(links: DataFrame) -> bool:
    """Whether every node links either to one centre or is a centre itself."""
    ends = links.select(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("v").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 1 or up + down > 1").isEmpty()


def component_roots(links: DataFrame) -> DataFrame:
    """id and root (smallest id of its component, itself included) for every id in the links (u, v)."""
    low, high = F.least("u", "v"), F.greatest("u", "v")
    links = links.select(high.alias("u"), low.alias("v")).filter("u > v").distinct().checkpoint()
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter("u > v").distinct().checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct(F.col("u"), F.col("m").alias("v"))
        )).alias("e")).select("e.*")
        links = small.filter("u > v").distinct().checkpoint()
    return links.select(F.col("u").alias("id"), F.col("v").alias("root")).unionByName(
        links.select(F.col("v").alias("id"), F.col("v").alias("root")).distinct()
    )
