"""Find groups of territories connected by shared customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.operators.components import connected_components
from routebook.operators.keyed import lookup
from routebook.operators.schedule import with_customer
from routebook.sources.tables import Tables
from routebook.workspace import materialize


def territory_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group territories that share customers, directly or transitively, and so must be replanned together.

    ``group_id`` is the group's minimum territory code. Each customer adds edges from its territories to
    its minimum territory only, which yields the same connected components as adding all pairwise edges.
    """
    stops = Tables(spark, data_dir).stops.where(F.col("territory").isNotNull())
    shared_customers = (
        stops.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("territory").alias("lowest"), F.max("territory").alias("highest"))
        .where(F.col("lowest") != F.col("highest"))
    )
    edges = materialize(
        with_customer(stops, shared_customers, "inner")
        .groupBy("territory", "lowest")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )

    components = connected_components(edges.select("territory", "lowest"))
    groups = components.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    connected_territories = (
        lookup(components, groups, ["root"])
        .withColumnRenamed("node", "territory")
        .join(
            edges.groupBy("territory").agg(
                F.sum("customers").alias("shared_customers")
            ),
            "territory",
        )
    )
    return (
        stops.select("territory")
        .distinct()
        .join(connected_territories, "territory", "left")
        .withColumn("group_id", F.coalesce("group_id", "territory"))
        .fillna({"group_size": 1, "shared_customers": 0})
        .select("territory", "group_id", "group_size", "shared_customers")
    )
