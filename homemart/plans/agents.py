"""Agents and offices: leader boards and the agent-office network.

The network groups agents and offices that share listings into connected
components of the distinct (agent, office) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homemart.operators.components import connected_components
from homemart.plans.listings import current_listings
from homemart.session import new_work_dir


def top_agents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` leading agents per market by listings, then total price, then name."""
    cur = current_listings(spark, data_dir)
    agent = F.trim(F.col("listing_agent_name"))
    per_agent = (cur.where(agent.isNotNull() & (agent != ""))
                 .groupBy("market", agent.alias("agent"))
                 .agg(F.count(F.lit(1)).alias("listings"), F.sum("price").alias("total_price"),
                      F.avg("days_on_market").alias("avg_days")))
    w = Window.partitionBy("market").orderBy(F.desc("listings"), F.desc("total_price"), F.asc("agent"))
    return (per_agent.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("market", "rank", "agent", "listings", "total_price", "avg_days"))


def top_offices(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` offices with most listings per market and county group, with their share."""
    cur = current_listings(spark, data_dir)
    office = F.trim(F.col("listing_office_name"))
    per_office = (cur.groupBy("market", "county_id", office.alias("office"))
                  .agg(F.count(F.lit(1)).alias("listings")))
    totals = per_office.groupBy("market", "county_id").agg(F.sum("listings").alias("of_group"))
    # Ranking directly after the counts lets every task drop all but its own best offices before the shuffle.
    w = Window.partitionBy("market", "county_id").orderBy(F.desc("listings"), F.asc("office"))
    best = (per_office.where(F.col("office").isNotNull() & (F.col("office") != ""))
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    return (best.join(totals, ["market", "county_id"])
            .select("market", "county_id", "rank", "office", "listings",
                    (F.col("listings") / F.col("of_group")).alias("share")))


def agent_office_edges(current: DataFrame) -> DataFrame:
    agent = F.trim(F.col("listing_agent_name"))
    office = F.trim(F.col("listing_office_name"))
    return (current.where(agent.isNotNull() & (agent != "") & office.isNotNull() & (office != ""))
            .select(agent.alias("agent"), office.alias("office")).distinct())


def agent_office_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent's network: smallest office name of its component, with its size."""
    folder = new_work_dir(spark, "agent_office_edges")
    agent_office_edges(current_listings(spark, data_dir)).write.parquet(folder)
    edges = spark.read.schema("agent string, office string").parquet(folder)
    # Offices sort before agents, so the smallest node of a component is an office.
    as_agent, as_office = F.concat(F.lit("2"), "agent"), F.concat(F.lit("1"), "office")
    network = (connected_components(edges.select(as_agent, as_office)).where(F.col("node").startswith("2"))
               .select(F.expr("substring(node, 2)").alias("agent"), F.expr("substring(component, 2)").alias("network")))
    sizes = (edges.join(network, "agent").groupBy("network")
             .agg(F.count_distinct("office").alias("offices"), F.count_distinct("agent").alias("agents")))
    return network.join(sizes, "network").select("agent", "network", "offices", "agents")
