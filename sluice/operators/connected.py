"""Groups of linked rows, however long the chain that links them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.sinks.warehouse import stage
from sluice.workspace import Run


def connected_groups(links: DataFrame, run: Run) -> DataFrame:
    """``node, group`` for every node of ``links`` (``a, b``); a group is named after its smallest node.

    Every node follows its smallest neighbour, if that is smaller, and on to
    the end of that trail; each step doubles the distance, so a chain of a
    thousand nodes takes ten.  All nodes with one end then count as one node, and
    the links left between them start the next round.  A link of a node to
    itself makes a group of one.
    """
    groups = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("group", F.col("node"))
    while True:
        links = stage(links.where("a <> b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link")).select("link.*").distinct(), run.staging("links"))
        if links.isEmpty():
            return groups
        ends = links.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("b"))
        moved = True
        while moved:
            ends = stage(ends, run.staging("trail"))
            further = ends.select(F.col("a").alias("b"), F.col("b").alias("end"))
            moved = not ends.join(further, "b").where("b <> end").isEmpty()
            if moved:
                ends = ends.join(further, "b").select("a", F.col("end").alias("b"))
        named = {side: ends.select(F.col("a").alias(side), F.col("b").alias(f"{side}_end")) for side in ("a", "b", "group")}
        groups = stage(groups.join(named["group"], "group", "left").select("node", F.coalesce("group_end", "group").alias("group")), run.staging("groups"))
        links = links.join(named["a"], "a").join(named["b"], "b").select(F.col("a_end").alias("a"), F.col("b_end").alias("b"))
