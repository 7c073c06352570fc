"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.plans.workspace import run_dir


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, comp) for an undirected edge list; comp is the least node of the node's component.

    Every round hangs each node's larger neighbours under its least one, then
    its smaller ones likewise, so long chains halve instead of shrinking by one
    and the graph turns into stars.  It runs until nothing changes, however
    many rounds that takes.  Each round starts from files in shared storage.
    Edges with a null end are ignored; a node linked to itself alone is kept.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    both = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    alone = both.where("u = v").select("u")
    now = both.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before, turn = None, 0
    while True:
        now.write.parquet(f"{folder}/{turn}")
        now = spark.read.schema(now.schema).parquet(f"{folder}/{turn}")
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before, turn = state, turn + 1
        around = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = around.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(least, "u")
        now = hung.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(least.select("u", F.col("m").alias("v"))).distinct()
    stars = now.select(F.col("u").alias("node"), F.col("v").alias("comp"))
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("comp"))
    return stars.unionByName(roots).unionByName(alone.join(stars, alone["u"] == stars["node"], "left_anti").select(
        F.col("u").alias("node"), F.col("u").alias("comp"))).distinct()
