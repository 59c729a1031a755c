"""Where the operators keep intermediate tables, and connected components."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Whether Spark deletes a query's shuffle files when it ends. Else they stay until
# the driver's garbage collector finds their plan.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below ``spark.checkpoint.dir``, which all executors share.

    Only a local session without that setting gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the cluster shares")
        root = tempfile.mkdtemp(prefix="vaxspark-llm-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/llm/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back: later steps start
    from the files, also after an executor is lost. So the shuffles behind the
    table are of no more use, and their files go as soon as it is written."""
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of a graph with a member of their component.

    ``edges`` has long columns a and b; the result has node and component.
    Every round hooks each node onto its smallest neighbour, twice, and
    contracts the graph, so the number of rounds grows with the logarithm of
    the largest component when node numbers are random (hashes). Each step is
    an aggregation or a join; no component is gathered anywhere.
    """
    edges = stored(
        edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges"
    )
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        hooks = edges.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("p"))
        second = hooks.select(F.col("u").alias("p"), F.col("p").alias("pp"))
        hooks = stored(hooks.join(second, "p", "left").select("u", F.coalesce("pp", "p").alias("p")), "hooks")

        def follow(df: DataFrame, column: str) -> DataFrame:
            step = hooks.select(F.col("u").alias(column), F.col("p").alias("_to"))
            return df.join(step, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")

        labels = stored(follow(labels, "component"), "labels")
        moved = follow(follow(edges, "a"), "b").where("a <> b")
        edges = stored(moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    return labels
