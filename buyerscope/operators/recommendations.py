"""Recommend the most popular products in each customer's segment that they have not bought.

Customers are never cross joined with products. Products are ranked once per segment, and a
customer's best unpurchased ranks must start at the top or directly follow a purchased rank.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from buyerscope.operators.ordered import top_n_per_group, with_rank
from buyerscope.sources.scratch import materialize


def recommend_products(
    segmented: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Return up to ``count`` recommended products per customer, ranked by ``place``.

    ``purchases`` holds ``customer_id`` and ``product_id``; duplicates and null products are
    ignored. ``buyers`` counts the segment's customers who bought the product; ties go to the lower
    product id.
    """
    customers = segmented.select("customer_id", "segment")
    pairs = purchases.select("customer_id", "product_id").dropna().distinct()
    purchased = materialize(pairs.join(customers, "customer_id"), "bought")
    popularity = purchased.groupBy("segment", "product_id").agg(
        F.count("*").alias("buyers")
    )
    popularity_order = [-col("buyers"), "product_id"]
    ranking = with_rank(
        materialize(popularity, "popularity"), popularity_order, ["segment"]
    )
    ranking = materialize(ranking, "product-ranks")

    # For a customer with n products, the first n + count ranks contain enough unpurchased ones.
    depths = purchased.groupBy("customer_id").agg((F.count("*") + count).alias("depth"))
    excluded = purchased.join(ranking, ["segment", "product_id"]).join(
        depths, "customer_id"
    )
    excluded = excluded.filter("rank <= depth").select("customer_id", "segment", "rank")
    next_ranks = explode(sequence(col("rank") + 1, col("rank") + count))
    candidates = excluded.union(customers.withColumn("rank", lit(0))).withColumn(
        "rank", next_ranks
    )
    top_ranks = top_n_per_group(
        candidates.subtract(excluded), ["rank"], ["customer_id"], count
    )
    recommendations = top_ranks.join(ranking, ["segment", "rank"])
    return recommendations.select(
        "customer_id", "place", "segment", "product_id", "buyers"
    )
