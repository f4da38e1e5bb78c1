"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hexatlas.session import staging_path


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b), where root is
    the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it has.  Both
    are grouped minimums and joins, so hubs are reduced before the shuffle and
    split by adaptive execution; each round is written, which cuts the lineage.
    """
    spark = links.sparkSession

    def star(links: DataFrame, large: bool) -> DataFrame:
        if large:
            both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        joined = both.join(least, "a")
        out = joined.where(F.col("b") > F.col("a")) if large else joined
        out = out.select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not large:
            out = out.union(least.select("a", F.col("m").alias("b")))
        return out.where("a <> b").distinct()

    before = None
    while True:
        path = staging_path(spark, "components")
        star(star(links, True), False).write.parquet(path)
        links = spark.read.schema("a long, b long").parquet(path)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
