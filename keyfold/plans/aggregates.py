"""Per-key aggregations: sums, counts, lists, sets and custom folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    concat,
    count,
    count_distinct,
    lit,
    shiftright,
    size,
    struct,
)

from keyfold.functions.arrays import top_n_distinct
from keyfold.functions.nulls import all_not_null
from keyfold.operators.aggregates import concat_distinct_by_key, concat_text_by_key
from keyfold.operators.groups import Fold, fold_by_key, paged_lists
from keyfold.sources.feeds import PURCHASES, read_table

# seq is unique, so dropping its lowest 20 bits gives buckets of at most about a million rows.
SEQ_PIECE_BITS = 20


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's row count, amount count and exact total (null if all amounts are null)."""
    return (
        read_table(spark, data_dir, "tallies")
        .filter(all_not_null("tally_key"))
        .groupBy("tally_key")
        .agg(
            count("*").alias("n_rows"),
            count("amount").alias("n_amounts"),
            F.sum("amount").alias("total"),
        )
    )


SUM_BY_KEY_SQL = """
SELECT tally_key, count(*) AS n_rows, count(amount) AS n_amounts, sum(amount)::BIGINT AS total
FROM tallies WHERE tally_key IS NOT NULL GROUP BY tally_key
"""


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchase rows for each product, including duplicates."""
    purchases = read_table(spark, data_dir, "purchases").filter(
        all_not_null("product_id")
    )
    return purchases.groupBy("product_id").agg(count("*").alias("n_purchases"))


COUNT_BY_KEY_SQL = """
SELECT product_id, count(*) AS n_purchases FROM purchases
WHERE product_id IS NOT NULL GROUP BY product_id
"""


def count_distinct_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct cats for each name."""
    cat_weights = read_table(spark, data_dir, "cat_weights").filter(
        all_not_null("cat_name")
    )
    return cat_weights.groupBy("cat_name").agg(count_distinct("cat_id").alias("n_cats"))


COUNT_DISTINCT_BY_KEY_SQL = """
SELECT cat_name, count(DISTINCT cat_id) AS n_cats FROM cat_weights
WHERE cat_name IS NOT NULL GROUP BY cat_name
"""


def collect_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the cat names for each weight in arrival order, including duplicates."""
    return concat_text_by_key(
        read_table(spark, data_dir, "cat_weights").filter(all_not_null("weight")),
        ["weight"],
        col("cat_name"),
        order=col("seq"),
        piece=shiftright("seq", SEQ_PIECE_BITS),
        name="cat_names",
        count_name="n_names",
    )


COLLECT_BY_KEY_SQL = """
SELECT weight, count(*) AS n_names, string_agg(cat_name, ',' ORDER BY seq) AS cat_names
FROM cat_weights WHERE weight IS NOT NULL AND cat_name IS NOT NULL GROUP BY weight
"""


def collect_by_key_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the cat names for each weight in pages of 1000, to support groups of any size."""
    cat_weights = read_table(spark, data_dir, "cat_weights").filter(
        all_not_null("weight", "cat_name")
    )
    return paged_lists(
        cat_weights, ["weight"], "cat_name", ["seq"], page_size=1000
    ).select(
        "weight",
        "page_no",
        size("values").cast("bigint").alias("n_names"),
        array_join("values", ",").alias("cat_names"),
    )


COLLECT_BY_KEY_PAGES_SQL = """
SELECT weight, page_no, count(*) AS n_names, string_agg(cat_name, ',' ORDER BY seq) AS cat_names
FROM (
    SELECT *, (row_number() OVER (PARTITION BY weight ORDER BY seq) + 999) // 1000 AS page_no
    FROM cat_weights WHERE weight IS NOT NULL AND cat_name IS NOT NULL
)
GROUP BY weight, page_no
"""


def collect_set_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's distinct locations, showing whose purchases would fan out in a join."""
    users = read_table(spark, data_dir, "user_locations").filter(
        all_not_null("user_id")
    )
    return concat_distinct_by_key(
        users, ["user_id"], "user_location", name="locations", count_name="n_locations"
    )


COLLECT_SET_BY_KEY_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT user_location) AS n_locations,
       coalesce(string_agg(DISTINCT user_location, ',' ORDER BY user_location), '') AS locations
FROM user_locations WHERE user_id IS NOT NULL GROUP BY user_id
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchases, adding each one's occurrence count and first batch number."""
    return (
        read_table(spark, data_dir, "purchases")
        .groupBy(*PURCHASES.names)
        .agg(count("*").alias("n_copies"), F.min("batch_no").alias("first_batch_no"))
    )


DISTINCT_ROWS_SQL = """
SELECT transaction_id, product_id, user_id, quantity, price,
       count(*) AS n_copies, min(batch_no) AS first_batch_no
FROM purchases GROUP BY ALL
"""


def combine_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's count, total and top three distinct amounts in a single custom fold."""

    def make_state(n_amounts: Column, total: Column, top_amounts: Column) -> Column:
        return struct(
            n_amounts.cast("bigint").alias("n_amounts"),
            total.cast("bigint").alias("total"),
            top_n_distinct(top_amounts, 3).alias("top"),
        )

    def add_amount(acc: Column, amount: Column) -> Column:
        top_amounts = array_append(acc.top, amount)
        return make_state(acc.n_amounts + 1, acc.total + amount, top_amounts)

    def merge_states(a: Column, b: Column) -> Column:
        return make_state(
            a.n_amounts + b.n_amounts, a.total + b.total, concat(a.top, b.top)
        )

    fold = Fold(
        make_state(lit(0), lit(0), array().cast("array<int>")), add_amount, merge_states
    )
    tallies = read_table(spark, data_dir, "tallies").filter(
        all_not_null("tally_key", "amount")
    )
    return fold_by_key(tallies, "tally_key", "amount", fold).select(
        "tally_key",
        "state.n_amounts",
        "state.total",
        array_join(col("state.top").cast("array<string>"), ",").alias("top_amounts"),
    )


COMBINE_BY_KEY_SQL = """
SELECT tally_key, count(*) AS n_amounts, sum(amount)::BIGINT AS total,
       array_to_string(list(DISTINCT amount ORDER BY amount DESC)[1:3], ',') AS top_amounts
FROM tallies WHERE tally_key IS NOT NULL AND amount IS NOT NULL GROUP BY tally_key
"""
