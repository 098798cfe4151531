"""Graph analytics, location inference and recommendations on the buyer-product graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyfold.models.locations import infer_locations
from keyfold.models.recommendations import recommend_products
from keyfold.operators import graph
from keyfold.operators.products import get_buyer_links
from keyfold.plans import shared_sql as sql
from keyfold.sources.feeds import read_purchases_and_users, read_table
from keyfold.sources.scratch import make_scratch_folder


def bought_together_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most co-purchased products for each of the top ten products by buyer count."""
    return graph.top_cooccurring_items(
        _load_purchase_graph(spark, data_dir), n_leaders=10, n=10
    ).select(
        col("leader").alias("product_id"),
        "rank_no",
        col("product_id").alias("other_product_id"),
        col("n_shared").alias("n_shared_buyers"),
    )


BOUGHT_TOGETHER_TOP_SQL = f"""
WITH links AS {sql.BUYER_LINKS}, leaders AS (
    SELECT product_id FROM links GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 10
)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)
           AS rank_no,
       b.product_id AS other_product_id, count(*) AS n_shared_buyers
FROM links a JOIN links b ON a.user_id = b.user_id AND a.product_id <> b.product_id
WHERE a.product_id IN (SELECT product_id FROM leaders)
GROUP BY a.product_id, b.product_id QUALIFY rank_no <= 10
"""


def purchase_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to its connected component in the buyer-product graph."""
    return graph.find_communities(_load_purchase_graph(spark, data_dir)).select(
        "product_id",
        "community_id",
        col("n_items").alias("n_products"),
        col("n_members").alias("n_buyers"),
    )


def product_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank score in the buyer-product graph after ten iterations."""
    scores = graph.compute_pagerank(_load_purchase_graph(spark, data_dir), steps=10)
    return scores.withColumnRenamed("degree", "n_buyers")


PRODUCT_WALK_RANK_SQL = f"""
WITH RECURSIVE arcs AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS degree
    FROM (
        SELECT 'u' || user_id AS source, 'p' || product_id AS target FROM {sql.BUYER_LINKS}
        UNION ALL
        SELECT 'p' || product_id, 'u' || user_id FROM {sql.BUYER_LINKS}
    )
), walk AS (
    SELECT DISTINCT 0 AS step, source AS node, degree AS n_neighbours, 1::DOUBLE AS score FROM arcs
    UNION ALL
    SELECT step + 1, target, count(*), 0.15 + 0.85 * sum(score / degree)
    FROM walk JOIN arcs ON node = source WHERE step < 10 GROUP BY step, target
)
SELECT substr(node, 2) AS product_id, n_neighbours AS n_buyers, score
FROM walk WHERE step = 10 AND starts_with(node, 'p')
"""


def predict_unknown_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's location from their purchases and report their training cohort."""
    return infer_locations(
        *read_purchases_and_users(spark, data_dir), make_scratch_folder(spark)
    )


def recommend_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per user, training on all but the last three batches."""
    return recommend_products(
        read_table(spark, data_dir, "purchases"), make_scratch_folder(spark)
    )


def _load_purchase_graph(spark: SparkSession, data_dir: str) -> graph.BipartiteGraph:
    edges = get_buyer_links(read_table(spark, data_dir, "purchases"))
    return graph.BipartiteGraph(edges, member="user_id", item="product_id")
