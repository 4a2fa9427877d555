"""Product recommendations based on communities of customers with similar purchases.

Customers are clustered by label propagation on the customer-product graph. A product's score for a
customer is its purchase rate in their community, smoothed by its purchase rate across all customers.

There is no customer-product cross join. Each community has one ranked list, and for a customer who
has bought n products, the top k unpurchased ones lie within its first n + k positions, so the result
is exact and the cost is linear in the number of purchases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    least,
    lit,
    stack,
    when,
)

from orderlake.operators.dedup import top_per_key
from orderlake.operators.graph import bipartite_communities
from orderlake.operators.joins import lookup_join
from orderlake.operators.ranking import with_rank
from orderlake.operators.reshape import repeat_rows, union_all
from orderlake.workspace import materialize


def recommend(order_lines: DataFrame, top_k: int = 10, sweeps: int = 2) -> DataFrame:
    """Return each customer's `top_k` unpurchased products, drawing customers and products from `order_lines`."""
    purchases = materialize(
        order_lines.select("customer_id", "product_id").distinct(), "purchases"
    )
    memberships = bipartite_communities(purchases, sweeps)
    rankings = _ranked_lists(purchases, memberships)

    community_sizes = memberships.groupBy("community").agg(count("*").alias("peers"))
    search_depths = purchases.groupBy("customer_id").agg(
        (count("*") + top_k).alias("depth")
    )
    customers = lookup_join(
        memberships.join(search_depths, "customer_id"), community_sizes, "community"
    )
    positions = _candidate_positions(customers, rankings)

    # Purchases are unioned in with a null score, which excludes already purchased products from the candidates.
    candidates = lookup_join(positions, rankings.drop("community"), "place").select(
        "customer_id", "product_id", (col("votes") / (col("peers") + 1)).alias("score")
    )
    unpurchased = (
        union_all([candidates, purchases])
        .groupBy("customer_id", "product_id")
        .agg(when(count("score") == count("*"), F.max("score")).alias("score"))
        .filter(isnotnull("score"))
    )
    ranked = top_per_key(
        unpurchased,
        ["customer_id"],
        [desc("score"), "product_id"],
        top_k,
        "recommendation_rank",
    )
    return ranked.select("customer_id", "recommendation_rank", "product_id", "score")


def _ranked_lists(purchases: DataFrame, memberships: DataFrame) -> DataFrame:
    """Rank products globally and per community, numbered consecutively in `place` with the global list first.

    Lists are sorted by descending `votes`: the community's buyer count plus the product's global purchase rate.
    """
    purchase_rate = count("*") / memberships.select(count("*")).scalar()
    priors = purchases.groupBy("product_id").agg(purchase_rate.alias("votes"))
    votes = (
        lookup_join(purchases, memberships, "customer_id")
        .groupBy("community", "product_id")
        .count()
    )
    votes = (
        lookup_join(votes, priors, "product_id")
        .withColumn("votes", col("count") + col("votes"))
        .drop("count")
    )
    order_by = [asc_nulls_first("community"), desc("votes"), "product_id"]
    return with_rank(union_all([votes, priors]), order_by, "place")


def _candidate_positions(customers: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the top `depth` positions of each customer's community list and, if it is too short, the global list."""
    bounds = rankings.groupBy("community").agg(
        (F.min("place") - 1).alias("offset"), count("*").alias("length")
    )
    depth = col("depth")
    length = col("length")
    zero = lit(0).cast("long")
    community_range = col("offset"), least(depth, length)
    global_range = zero, when(length < depth, least(depth, "products")).otherwise(zero)
    product_count = rankings.filter(isnull("community")).select(count("*")).scalar()
    ranges = lookup_join(
        customers, bounds.withColumn("products", product_count), "community"
    ).select(
        "customer_id",
        "peers",
        stack(lit(2), *community_range, *global_range).alias("offset", "length"),
    )
    positions = repeat_rows(ranges, "length", "step")
    return positions.select(
        "customer_id", "peers", (col("offset") + col("step")).alias("place")
    )
