"""Review ring detection: groups of users connected by unverified five-star reviews of the same products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.components import connected_components
from starmill.operators.joins import join_skewed_lookup
from starmill.schemas import MAX_RATING
from starmill.sources.scratch import checkpoint_to_parquet

# Node id prefixes prevent collisions between user ids and product ids.
_USER, _PRODUCT = "u", "p"


def find_review_rings(clean_df: DataFrame) -> DataFrame:
    """Return each connected user with their ring's id (its smallest user id), user count and product count.

    Ordinary users form one giant component. Small isolated rings with several products are worth investigating.
    """
    suspicious = clean_df.filter(
        (F.col("rating") == MAX_RATING) & ~F.col("verified_purchase")
    )
    edges = suspicious.select(
        F.concat(F.lit(_USER), "user_id"), F.concat(F.lit(_PRODUCT), "product_id")
    )
    nodes = connected_components(
        checkpoint_to_parquet(edges.toDF("src", "dst").distinct())
    )

    user_id = F.when(F.col("node").startswith(_USER), F.substr("node", F.lit(2)))
    members = nodes.select("component", user_id.alias("user_id"))
    rings = members.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        F.count("user_id").alias("ring_users"),
        F.count_if(F.isnull("user_id")).alias("ring_products"),
    )
    users = members.filter("user_id IS NOT NULL")
    return join_skewed_lookup(
        users, rings, ["component"], weight=F.col("ring_users"), spread_by=["user_id"]
    ).drop("component")
