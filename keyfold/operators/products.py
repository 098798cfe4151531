"""Aggregations of purchases (``product_id``, ``user_id``) by buyer location.

A user may have zero or many location records. The per-product reports handle this differently:

* :func:`location_counts`: uses all of a user's locations; unmatched buyers count as ``unknown``.
* :func:`collect_location_sets`: uses the latest location; unmatched buyers count as ``unknown``.
* :func:`count_known_locations`: uses all of a user's locations; unmatched buyers are excluded.
* :func:`count_buyers`: counts buyers regardless of location.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from keyfold.functions.nulls import all_not_null
from keyfold.operators.aggregates import concat_distinct_by_key, deduplicate_by_key
from keyfold.operators.joins import (
    balanced_join,
    fill_defaults,
    join_with_defaults,
    union_tagged,
)
from keyfold.operators.ordering import aggregate_before

UNKNOWN = "unknown"
DEFAULT_LOCATION = {"user_location": UNKNOWN}

LINK_COLUMNS = ("user_id", "product_id")


def get_buyer_links(purchases: DataFrame) -> DataFrame:
    """Return the distinct, non-null pairs of ``user_id`` and ``product_id``."""
    return (
        purchases.select(*LINK_COLUMNS).filter(all_not_null(*LINK_COLUMNS)).distinct()
    )


def get_last_locations(users: DataFrame, order: str = "seq") -> DataFrame:
    """Return the ``user_location`` from each user's latest record, even if it is null."""
    valid_users = users.select("user_id", "user_location", order).filter(
        all_not_null("user_id")
    )
    return deduplicate_by_key(valid_users, ["user_id"], order, with_order=False)


def with_location(
    facts: DataFrame, locations: DataFrame, *, skew_like: DataFrame | None = None
) -> DataFrame:
    """Add ``user_location`` from a lookup with one row per user, defaulting to ``unknown``."""
    joined = balanced_join(
        facts, locations, "user_id", "left", right_is_unique=True, skew_like=skew_like
    )
    return fill_defaults(joined, DEFAULT_LOCATION)


def with_last_location(
    facts: DataFrame, users: DataFrame, *, skew_like: DataFrame | None = None
) -> DataFrame:
    """Add ``user_location`` from each user's latest record, defaulting to ``unknown``."""
    return with_location(facts, get_last_locations(users), skew_like=skew_like)


def location_counts(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Count distinct locations per product across all buyer records, including ``unknown``."""
    joined = join_with_defaults(
        _distinct_purchase_pairs(purchases),
        _distinct_user_locations(users),
        "user_id",
        DEFAULT_LOCATION,
        skew_like=purchases,
    )
    return joined.groupBy("product_id").agg(
        count_distinct("user_location").alias("n_locations")
    )


def collect_location_sets(purchases: DataFrame, locations: DataFrame) -> DataFrame:
    """Collect and count each product's distinct buyer locations, given one location per user."""
    sales = purchases.select("product_id", "user_id").filter(all_not_null("product_id"))
    location_sets = concat_distinct_by_key(
        with_location(sales, locations),
        ["product_id"],
        "user_location",
        name="locations",
        count_name="n_locations",
        separator=", ",
    )
    return location_sets.select("product_id", "locations", "n_locations")


def count_known_locations(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Count distinct known buyer locations per product, omitting products that have none."""
    known_locations = _distinct_user_locations(
        users.filter(all_not_null("user_location"))
    )
    joined = balanced_join(
        _distinct_purchase_pairs(purchases),
        known_locations,
        "user_id",
        skew_like=purchases,
    )
    return joined.groupBy("product_id").agg(
        count_distinct("user_location").alias("n_locations")
    )


def count_buyers(purchases: DataFrame) -> DataFrame:
    """Return the exact number of distinct buyers per product as ``n_buyers``."""
    return (
        get_buyer_links(purchases)
        .groupBy("product_id")
        .agg(count("*").alias("n_buyers"))
    )


def compare_reports(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the counts of all four per-product reports with a single join."""
    all_locations = users.select("user_id", "user_location")
    tagged = union_tagged({"any": all_locations, "last": get_last_locations(users)})
    user_locations = tagged.groupBy("user_id", "user_location").agg(
        bool_or(col("source_tag") == "last").alias("is_last")
    )
    # Each buyer has exactly one current row: the latest location, or the unmatched left join row.
    is_current = coalesce("is_last", lit(True))
    return (
        balanced_join(
            _distinct_purchase_pairs(purchases),
            user_locations,
            "user_id",
            "left",
            skew_like=purchases,
        )
        .groupBy("product_id", coalesce("user_location", lit(UNKNOWN)))
        .agg(
            bool_or(is_current).alias("is_current"),
            bool_or(col("user_location").isNotNull()).alias("is_known"),
            count(when(is_current, col("user_id"))).alias("n_buyers"),
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("n_all_locations"),
            count_if("is_current").alias("n_last_locations"),
            count_if("is_known").alias("n_known_locations"),
            F.sum("n_buyers").alias("n_buyers"),
        )
    )


def summarize_by_location(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate purchases, buyers, products, units and revenue by the buyer's latest location."""
    finite_price = when(F.abs("price") < float("inf"), col("price"))
    sales = purchases.select(
        "user_id",
        "product_id",
        "quantity",
        (col("quantity") * finite_price).alias("revenue"),
    )
    return (
        with_last_location(sales, users)
        .groupBy("user_location")
        .agg(
            count("*").alias("n_purchases"),
            count_distinct("user_id").alias("n_buyers"),
            count_distinct("product_id").alias("n_products"),
            coalesce(F.sum("quantity"), lit(0)).alias("units"),
            coalesce(F.sum("revenue"), lit(0.0)).alias("revenue"),
        )
    )


def audit_join_matches(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Report each user's match status and left join row count without running the join."""
    tagged = union_tagged(
        {"P": purchases.select("user_id"), "L": users.select("user_id")}
    )
    counts = (
        tagged.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            count_if(col("source_tag") == "P").alias("n_purchases"),
            count_if(col("source_tag") == "L").alias("n_location_rows"),
        )
    )
    status = (
        when(counts.n_location_rows == 0, "unlisted")
        .when(counts.n_purchases == 0, "idle")
        .when(counts.n_location_rows > 1, "repeated")
        .otherwise("matched")
    )
    n_joined_rows = counts.n_purchases * greatest(counts.n_location_rows, lit(1))
    return counts.withColumns({"match_status": status, "n_joined_rows": n_joined_rows})


def count_location_transitions(users: DataFrame) -> DataFrame:
    """Count transitions and distinct users for each ``origin`` and ``destination`` pair.

    A transition is a location change between a user's consecutive records. Records with a null
    location are skipped.
    """
    records = users.filter(all_not_null("user_id", "user_location")).select(
        "user_id", "seq", struct("seq", "user_location").alias("record")
    )
    transitions = aggregate_before(
        records, ["user_id"], ["seq"], "max", "record", "previous"
    ).select(
        "user_id",
        col("previous.user_location").alias("origin"),
        col("record.user_location").alias("destination"),
    )
    return (
        transitions.filter(transitions.origin != transitions.destination)
        .groupBy("origin", "destination")
        .agg(count("*").alias("n_moves"), count_distinct("user_id").alias("n_users"))
    )


def _distinct_purchase_pairs(purchases: DataFrame) -> DataFrame:
    """Deduplicate product-user pairs to limit join fan-out for users with multiple locations."""
    return (
        purchases.select("product_id", "user_id")
        .filter(all_not_null("product_id"))
        .distinct()
    )


def _distinct_user_locations(users: DataFrame) -> DataFrame:
    return users.select("user_id", "user_location").distinct()
