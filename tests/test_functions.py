import pytest

from keyfold.functions import arrays, text
from tests.helpers import settings


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame(list(enumerate(values)), f"id int, value {data_type}")
    return [row[1] for row in sorted(df.select("id", expression(df.value)).collect())]


def assert_evaluates_to(spark, expected, expression):
    assert evaluate(spark, "string", expected, expression) == list(expected.values())


def test_split_drops_only_trailing_empty_fields(spark):
    expected = {
        "a,b": ["a", "b"],
        ",a,,b,,": ["", "a", "", "b"],
        '"a,b", ': ['"a', 'b"', " "],
        "a,\N{LINE SEPARATOR}": ["a", "\N{LINE SEPARATOR}"],
        ",,": [],
        "": [],
        None: None,
    }
    assert_evaluates_to(spark, expected, lambda line: text.split_fields(line, ","))


@pytest.mark.parametrize("separator", ["\t", "|", ".", "\\", " "])
def test_split_treats_separator_as_literal(spark, separator):
    expected = {f"a{separator}bc{separator}": ["a", "bc"]}
    assert_evaluates_to(
        spark, expected, lambda line: text.split_fields(line, separator)
    )


def test_split_rejects_multi_character_separator():
    with pytest.raises(ValueError, match="one character"):
        text.split_fields("line", ", ")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_parsing_is_strict(spark, ansi):
    valid = {
        "5": 5,
        "+5": 5,
        "-007": -7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        "",
        " 5",
        "5 ",
        "5\n",
        "5.0",
        "1e2",
        "+",
        "--5",
        "2147483648",
        "\N{THAI DIGIT ONE}",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_evaluates_to(spark, valid | dict.fromkeys(invalid), text.parse_integer)


def test_decimal_parsing_is_strict(spark):
    valid = {
        "12": 12.0,
        "1249e-2": 12.49,
        " +1.5 ": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "-1E+2": -100.0,
    }
    invalid = [
        "",
        ".",
        "e5",
        "1e",
        "12,49",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "\t1",
        "1 2",
    ]
    assert_evaluates_to(spark, valid | dict.fromkeys(invalid), text.parse_decimal)


def test_format_line_interpolates_columns_and_propagates_nulls(spark):
    assert_evaluates_to(
        spark,
        {"a": "{0} \t a ", None: None},
        lambda _: text.format_line("{{{id}}} \t {value} "),
    )


def test_format_line_rejects_format_specifiers(spark):
    with pytest.raises(ValueError, match="plain column names"):
        text.format_line("{total:5d}")


def test_equals_label_optionally_ignores_case(spark):
    values = ["unknown", "UNKNOWN", "un\N{KELVIN SIGN}nown", "unknown ", None]
    case_sensitive = evaluate(
        spark, "string", values, lambda v: text.equals_label(v, "unknown")
    )
    case_insensitive = evaluate(
        spark,
        "string",
        values,
        lambda v: text.equals_label(v, "Unknown", ignore_case=True),
    )
    assert case_sensitive == [True, False, False, False, None]
    assert case_insensitive == [True, True, True, False, None]


def test_span_splits_at_first_non_matching_element(spark):
    values = [[1, 2, 9, 1], [9, 1], [1, 2], [], [1, None, 2]]
    splits = evaluate(
        spark, "array<int>", values, lambda v: arrays.span(v, lambda x: x < 5)
    )
    assert [tuple(split) for split in splits] == [
        ([1, 2], [9, 1]),
        ([], [9, 1]),
        ([1, 2], []),
        ([], []),
        ([1], [None, 2]),
    ]


def test_array_summaries(spark):
    values = [[3, 2**31 - 1, 3, 1], [], [-1]]

    def evaluate_on_arrays(expression):
        return evaluate(spark, "array<int>", values, expression)

    assert evaluate_on_arrays(lambda v: arrays.first_or_default(v, 0)) == [3, 0, -1]
    assert evaluate_on_arrays(lambda v: arrays.top_n_distinct(v, 2)) == [
        [2**31 - 1, 3],
        [],
        [-1],
    ]
    assert evaluate_on_arrays(arrays.sum_of) == [2**31 + 6, 0, -1]
