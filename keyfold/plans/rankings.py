"""Sorting and top-N queries over weight records and per-key totals, with different tie handling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, asc, col, desc, flatten, size

from keyfold.functions.nulls import all_not_null
from keyfold.functions.text import split_fields
from keyfold.jobs.tables import publish_table, store_top_lists
from keyfold.operators import ranking
from keyfold.operators.aggregates import deduplicate_by_key, totals_by_key
from keyfold.operators.groups import paged_lists
from keyfold.operators.ordering import number_rows
from keyfold.plans import shared_sql as sql
from keyfold.sources.feeds import WEIGHTS, read_table
from keyfold.sources.scratch import materialize, make_scratch_folder

WEIGHING = ["seq", "cat_id", "cat_name", "weight"]
RANKED_RECORD = ["rank_no", "weight", "seq", "cat_id", "cat_name", "batch_no"]


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all weight records by descending weight, then arrival, and write them in order."""
    weights = _read_weights(spark, data_dir).select(*WEIGHING)
    numbered = number_rows(weights, _weight_desc_order(), "sort_no")
    return publish_table(numbered, make_scratch_folder(spark), "sorted_weighings")


SORT_BY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY weight DESC, seq) AS sort_no, seq, cat_id, cat_name, weight
FROM cat_weights WHERE weight IS NOT NULL
"""


def limit_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten records by weight, breaking ties by earliest arrival."""
    return ranking.top_rows(
        _read_weights(spark, data_dir).select(*WEIGHING), 10, _weight_desc_order()
    )


LIMIT_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY weight DESC, seq) AS rank_no, seq, cat_id, cat_name, weight
FROM cat_weights WHERE weight IS NOT NULL QUALIFY rank_no <= 10
"""


def top_n_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten distinct weights, each with the name from its latest record."""
    weights = _read_weights(spark, data_dir).select("weight", "cat_name", "seq")
    return ranking.top_distinct(weights, 10, "weight", "seq").select(
        "rank_no", "weight", "cat_name"
    )


TOP_N_SCORES_SQL = """
SELECT row_number() OVER (ORDER BY weight DESC) AS rank_no, weight,
       arg_max_null(cat_name, seq) AS cat_name
FROM cat_weights WHERE weight IS NOT NULL GROUP BY weight QUALIFY rank_no <= 10
"""


def top_n_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full record for each of the top ten distinct weights."""
    ranked = ranking.top_distinct(_read_weights(spark, data_dir), 10, "weight", "seq")
    return ranked.select(*RANKED_RECORD)


TOP_N_RECORDS_SQL = """
SELECT dense_rank() OVER (ORDER BY weight DESC) AS rank_no, weight, seq, cat_id, cat_name, batch_no
FROM cat_weights WHERE weight IS NOT NULL
QUALIFY rank_no <= 10 AND seq = max(seq) OVER (PARTITION BY weight)
"""


def merge_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the top ten weights per batch and merge them into a global top ten."""
    batch_top_n = store_top_lists(
        _read_weights(spark, data_dir), make_scratch_folder(spark)
    )
    return ranking.merge_top_lists([batch_top_n], 10, "weight", "seq").select(
        *RANKED_RECORD
    )


MERGE_TOP_N_SQL = TOP_N_RECORDS_SQL


def top_n_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with one of the top ten distinct weights, with no limit on ties."""
    ranked = ranking.top_with_ties(_read_weights(spark, data_dir), 10, "weight")
    return ranked.select("rank_no", "weight", "n_tied", "seq", "cat_id", "cat_name")


TOP_N_WITH_TIES_SQL = """
SELECT dense_rank() OVER (ORDER BY weight DESC) AS rank_no, weight,
       count(*) OVER (PARTITION BY weight) AS n_tied, seq, cat_id, cat_name
FROM cat_weights WHERE weight IS NOT NULL QUALIFY rank_no <= 10
"""


def array_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the fields of all lines tied at each of the top ten weights, 1000 lines per page."""
    raw_lines = read_table(spark, data_dir, WEIGHTS.feed)
    lines = WEIGHTS.accepted(
        raw_lines, f"{make_scratch_folder(spark)}/lines", keep=["seq", "raw_line"]
    )
    split = split_fields("raw_line", WEIGHTS.separator).alias("fields")
    top_lines = materialize(
        ranking.top_with_ties(lines, 10, "weight").select("weight", "seq", split)
    )
    fields = flatten("values")
    return paged_lists(top_lines, ["weight"], "fields", ["seq"], 1000).select(
        "weight",
        "page_no",
        size(fields).cast("bigint").alias("n_fields"),
        array_join(fields, ",").alias("field_texts"),
    )


ARRAY_FLATTEN_SQL = f"""
SELECT weight, page_no, sum(len(f))::BIGINT AS n_fields,
       array_to_string(flatten(list(f ORDER BY seq)), ',') AS field_texts
FROM (
    SELECT *, (row_number() OVER (PARTITION BY weight ORDER BY seq) - 1) // 1000 + 1 AS page_no
    FROM {sql.NEW_WEIGHTS} QUALIFY dense_rank() OVER (ORDER BY weight DESC) <= 10
)
GROUP BY weight, page_no
"""


def top_n_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten distinct weights per name, keeping the latest record for each."""
    weights = (
        _read_weights(spark, data_dir)
        .filter(all_not_null("cat_name"))
        .select(*WEIGHING)
    )
    ranked = ranking.top_distinct(weights, 10, "weight", "seq", within=["cat_name"])
    return ranked.select("cat_name", "rank_no", "weight", "seq", "cat_id")


TOP_N_PER_GROUP_SQL = """
SELECT cat_name, dense_rank() OVER (PARTITION BY cat_name ORDER BY weight DESC) AS rank_no,
       weight, seq, cat_id
FROM cat_weights WHERE cat_name IS NOT NULL AND weight IS NOT NULL
QUALIFY rank_no <= 10 AND seq = max(seq) OVER (PARTITION BY cat_name, weight)
"""


def top_cats_by_latest_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cats in the top ten dense ranks by latest recorded weight."""
    weights = (
        _read_weights(spark, data_dir).filter(all_not_null("cat_id")).select(*WEIGHING)
    )
    latest_weights = deduplicate_by_key(weights, ["cat_id"], "seq", with_order=False)
    ranked = ranking.top_with_ties(latest_weights, 10, "weight")
    return ranked.select("rank_no", "cat_id", "cat_name", "weight")


TOP_CATS_BY_LATEST_WEIGHT_SQL = """
SELECT dense_rank() OVER (ORDER BY weight DESC) AS rank_no, cat_id, cat_name, weight
FROM (
    SELECT * FROM cat_weights WHERE cat_id IS NOT NULL AND weight IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY cat_id)
)
QUALIFY rank_no <= 10
"""


def top_n_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five keys with the highest totals, breaking ties by ascending key."""
    return ranking.top_rows(
        _compute_totals(spark, data_dir), 5, [desc("total"), asc("tally_key")]
    )


TOP_N_TOTALS_SQL = f"""
SELECT row_number() OVER (ORDER BY total DESC, tally_key) AS rank_no, tally_key, total
FROM {sql.TOTALS} QUALIFY rank_no <= 5
"""


def bottom_n_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five keys with the lowest totals, breaking ties by ascending key."""
    return ranking.top_rows(
        _compute_totals(spark, data_dir), 5, [asc("total"), asc("tally_key")]
    )


BOTTOM_N_TOTALS_SQL = f"""
SELECT row_number() OVER (ORDER BY total, tally_key) AS rank_no, tally_key, total
FROM {sql.TOTALS} QUALIFY rank_no <= 5
"""


def top_n_totals_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten distinct totals, each with its smallest key."""
    return ranking.top_distinct(
        _compute_totals(spark, data_dir), 10, "total", "tally_key", keep="first"
    )


TOP_N_TOTALS_DISTINCT_SQL = f"""
SELECT row_number() OVER (ORDER BY total DESC) AS rank_no, total, min(tally_key) AS tally_key
FROM {sql.TOTALS} GROUP BY total QUALIFY rank_no <= 10
"""


def top_n_totals_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all keys with one of the top ten distinct totals."""
    ranked = ranking.top_with_ties(_compute_totals(spark, data_dir), 10, "total")
    return ranked.select("rank_no", "tally_key", "total")


TOP_N_TOTALS_WITH_TIES_SQL = f"""
SELECT dense_rank() OVER (ORDER BY total DESC) AS rank_no, tally_key, total
FROM {sql.TOTALS} QUALIFY rank_no <= 10
"""


def key_total_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all keys by total, so a simple filter gives the top N for any N and tie handling."""
    return ranking.rank_all(
        _compute_totals(spark, data_dir), "total", "tally_key"
    ).select(
        "tally_key",
        "total",
        "row_rank",
        col("score_rank").alias("total_rank"),
        "n_tied",
        "first_of_tie",
    )


KEY_TOTAL_RANKING_SQL = f"""
SELECT tally_key, total, row_number() OVER (ORDER BY total DESC, tally_key) AS row_rank,
       dense_rank() OVER (ORDER BY total DESC) AS total_rank,
       count(*) OVER (PARTITION BY total) AS n_tied,
       tally_key = min(tally_key) OVER (PARTITION BY total) AS first_of_tie
FROM {sql.TOTALS}
"""


def leaderboard_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten running totals per batch, with each key's rank in the previous top ten."""
    tallies = read_table(spark, data_dir, "tallies")
    return ranking.leaderboard_history(tallies, 10, "tally_key", "amount", "batch_no")


LEADERBOARD_BY_BATCH_SQL = """
WITH valid AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_no) AS step FROM tallies
    WHERE tally_key IS NOT NULL AND amount IS NOT NULL
), boards AS (
    SELECT b.step, b.batch_no, tally_key, sum(amount)::BIGINT AS total,
           row_number() OVER (PARTITION BY b.step ORDER BY sum(amount) DESC, tally_key) AS rank_no
    FROM (SELECT DISTINCT step, batch_no FROM valid) b JOIN valid v ON v.step <= b.step
    GROUP BY b.step, b.batch_no, tally_key QUALIFY rank_no <= 10
)
SELECT b.batch_no, b.rank_no, b.tally_key, b.total, earlier.rank_no AS previous_rank_no
FROM boards b
LEFT JOIN boards earlier ON earlier.step = b.step - 1 AND earlier.tally_key = b.tally_key
"""


def _read_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cat_weights").filter(all_not_null("weight"))


def _compute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_by_key(
        read_table(spark, data_dir, "tallies"), ["tally_key"], "amount"
    )


def _weight_desc_order() -> list[Column]:
    return [desc("weight"), asc("seq")]
