"""Small synthetic datasets for all ten tables, covering the edge cases their schemas allow."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from keyfold.sources.feeds import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": "string",
    "int": "int32",
    "bigint": "int64",
    "double": "float64",
}

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
BATCHES = [-4, 0, 1, 2, 3, 5, 6, 9, 14]

# The last two pairs sort in reverse order if the names are compared in their escaped form.
FILE_NAMES = ["_first", "a", "a b+c%20[1].txt", "a-1", "a.csv", "part-00001", "é.csv"]
FILE_NAMES += ["ü-1", "ü=2", "üf.csv", "üf[1].csv"]

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a,b",
    '"quoted"',
    "unknown",
    "UNKNOWN",
    "Unknown ",
    "un\N{KELVIN SIGN}nown",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{BYTE ORDER MARK}marked",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "\N{CAT FACE}",
    "next\N{LINE SEPARATOR}",
]
EDGE_CASE_NUMBERS = [
    *(
        "",
        "+5",
        "007",
        "-0",
        " 5",
        "5 ",
        "5.0",
        "5.",
        ".5",
        ".",
        "-",
        "1e2",
        "1249e-2",
        "1e999",
    ),
    *(
        "NaN",
        "Infinity",
        "1d",
        "0x1F",
        "n/a",
        "2147483647",
        "2147483648",
        "-2147483648",
    ),
    *("0" * 30 + "9", "\N{ARABIC-INDIC DIGIT FIVE}", "5\N{NEXT LINE}"),
]


def generate_edge_case_rows(seed=7):
    """Generate rows for every table, with nulls, duplicates, ties, extreme values and hot keys."""
    rng = random.Random(seed)

    def random_text(prefix, n):
        roll = rng.random()
        if roll < 0.15:
            return rng.choice(EDGE_CASE_TEXTS)
        return f"{prefix}hot" if roll < 0.5 else f"{prefix}{rng.randrange(n)}"

    def random_int(low, high):
        return (
            rng.choice([INT_MIN, INT_MAX])
            if rng.random() < 0.03
            else rng.randint(low, high)
        )

    def random_tick():
        return rng.choice([0, 3600, 65536, 86400, -65536, 10**9]) + rng.randint(-9, 9)

    def random_price():
        edge_cases = [0.0, -0.0, float("nan"), float("inf"), float("-inf")]
        return (
            rng.choice(edge_cases) if rng.random() < 0.1 else rng.randint(1, 4) * 1.25
        )

    def generate_records(n, make_row, *, with_seq=True, with_batch=True):
        rows = []
        for i in range(n):
            values = [None if rng.random() < 0.04 else value for value in make_row()]
            seq = [(i - 20) * 2**18 + rng.randrange(99)] if with_seq else []
            rows.append((*seq, *values, *([rng.choice(BATCHES)] if with_batch else [])))
        rng.shuffle(rows)
        return rows

    def generate_lines(n, separator, make_row):
        rows = []
        for i, file_name in enumerate(sorted(rng.choices(FILE_NAMES, k=n))):
            fields = [
                rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.1 else str(value)
                for value in make_row()
            ]
            variants = [
                [],
                fields[:-1],
                [*fields, "", ""],
                [*fields, "", "extra"],
                [""] * 6,
            ]
            line_fields = rng.choice(variants) if rng.random() < 0.2 else fields
            rows.append((i * 3, file_name, separator.join(line_fields)))
        rng.shuffle(rows)
        return rows

    def make_user():
        return random_text("u", 60), random_text("place", 5)

    def make_purchase():
        return (
            random_text("t", 3),
            random_text("p", 40),
            random_text("u", 90),
            random_int(-1, 3),
            random_price(),
        )

    def make_weight():
        return random_text("c", 80), random_text("name", 30), random_int(-2, 25)

    def make_tally():
        return random_text("/key", 40), random_int(-3, 4)

    def make_reading():
        return (
            random_text("gauge", 30),
            rng.choice([random_tick()] * 30 + [INT_MIN, INT_MAX]),
            random_int(0, 1),
        )

    return {
        "user_lines": generate_lines(120, "\t", make_user),
        "purchase_lines": generate_lines(900, "\t", make_purchase),
        "weight_lines": generate_lines(600, ",", make_weight),
        "tally_lines": generate_lines(400, ",", make_tally),
        "reading_lines": generate_lines(600, ",", make_reading),
        "user_locations": generate_records(150, make_user),
        "purchases": generate_records(900, make_purchase, with_seq=False)
        + [("t", "p1", "uhot", 1, 2.5, 3)] * 2100,
        "cat_weights": generate_records(500, make_weight),
        "tallies": generate_records(500, make_tally, with_seq=False)
        + [("two\nlines", 1, 1), ("cr\r", 2, 1)],
        "readings": generate_records(900, make_reading, with_batch=False),
    }


def to_arrow_table(table, rows):
    """Convert rows to an Arrow table using the named table's schema."""
    columns = [column.split() for column in TABLE_SCHEMAS[table].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(folder, rows_by_table):
    """Write all ten tables as Parquet files; those without rows are written empty."""
    for table in TABLE_SCHEMAS:
        arrow_table = to_arrow_table(table, rows_by_table.get(table, []))
        pq.write_table(arrow_table, folder / f"{table}.parquet", row_group_size=200)
    return str(folder)
