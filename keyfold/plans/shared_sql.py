"""DuckDB subqueries that the statements beside the queries have in common."""


def fields_sql(table: str, separator: str) -> str:
    """A line table with ``f``, the list of each line's fields, counted from 1."""
    content = f"rtrim(raw_line, chr({ord(separator)}))"
    fields = f"string_split({content}, chr({ord(separator)}))"
    return f"(SELECT *, CASE WHEN {content} = '' THEN [] ELSE {fields} END AS f FROM {table})"


def integer_sql(text: str) -> str:
    """The 32-bit integer that a text spells, or null."""
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), TRY_CAST({text} AS INTEGER), NULL)"


def decimal_sql(text: str) -> str:
    """The decimal number that a text spells, or null."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"if(regexp_full_match({text}, '{pattern}'), TRY_CAST(trim({text}) AS DOUBLE), NULL)"


USER_FIELDS = fields_sql("user_lines", "\t")
PURCHASE_FIELDS = fields_sql("purchase_lines", "\t")
WEIGHT_FIELDS = fields_sql("weight_lines", ",")
TALLY_FIELDS = fields_sql("tally_lines", ",")
READING_FIELDS = fields_sql("reading_lines", ",")

NEW_USERS = f"""(
    SELECT seq, f[1] AS user_id, f[2] AS user_location FROM {USER_FIELDS} WHERE len(f) >= 2
)"""

NEW_PURCHASE_PAIRS = f"""(
    SELECT f[2] AS product_id, f[3] AS user_id FROM {PURCHASE_FIELDS} WHERE len(f) >= 3
)"""

NEW_PURCHASES = f"""(
    SELECT file_name, f[1] AS transaction_id, f[2] AS product_id, f[3] AS user_id,
           {integer_sql("f[4]")} AS quantity, {decimal_sql("f[5]")} AS price
    FROM {PURCHASE_FIELDS} WHERE quantity IS NOT NULL AND price IS NOT NULL
)"""

NEW_WEIGHTS = f"""(
    SELECT seq, f, f[2] AS cat_name, {integer_sql("f[3]")} AS weight
    FROM {WEIGHT_FIELDS} WHERE weight IS NOT NULL
)"""

NEW_TALLIES = f"""(
    SELECT f[1] AS tally_key, {integer_sql("f[2]")} AS amount
    FROM {TALLY_FIELDS} WHERE amount IS NOT NULL
)"""

NEW_READINGS = f"""(
    SELECT seq, file_name, f[1] AS series_name,
           {integer_sql("f[2]")} AS tick, {integer_sql("f[3]")} AS reading
    FROM {READING_FIELDS} WHERE tick IS NOT NULL AND reading IS NOT NULL
)"""


def user_location_sql(users: str, direction: str = "DESC") -> str:
    """Each user's last (``DESC``) or first (``ASC``) location."""
    return f"""(
        SELECT user_id, user_location FROM {users} WHERE user_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq {direction}) = 1
    )"""


def totals_sql(tallies: str) -> str:
    """Each key's total amount."""
    return f"""(
        SELECT tally_key, sum(amount)::BIGINT AS total FROM {tallies}
        WHERE tally_key IS NOT NULL AND amount IS NOT NULL GROUP BY tally_key
    )"""


def points_sql(readings: str) -> str:
    """The last complete reading of each series and tick."""
    return f"""(
        SELECT series_name, tick, reading FROM {readings}
        WHERE series_name IS NOT NULL AND tick IS NOT NULL AND reading IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY series_name, tick ORDER BY seq DESC) = 1
    )"""


def as_of_location_join_sql(grace: int) -> str:
    """Each purchase with the last location known some batches after it."""
    return f"""
        SELECT p.*, coalesce((
            SELECT arg_max_null(user_location, seq) FROM user_locations u
            WHERE u.user_id = p.user_id AND u.batch_no <= p.batch_no::BIGINT + {grace}
        ), 'unknown') AS user_location
        FROM purchases p
    """


LAST_LOCATIONS = user_location_sql("user_locations")
FIRST_LOCATIONS = user_location_sql("user_locations", "ASC")
TOTALS = totals_sql("tallies")
POINTS = points_sql("readings")

PURCHASES_WITH_LOCATION = f"""(
    SELECT purchases.*, coalesce(user_location, 'unknown') AS user_location
    FROM purchases LEFT JOIN {LAST_LOCATIONS} USING (user_id)
)"""

BUYER_LINKS = """(
    SELECT DISTINCT user_id, product_id FROM purchases
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
)"""
