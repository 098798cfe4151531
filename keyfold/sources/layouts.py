"""Record layouts for parsing and serializing headerless, unquoted, delimited text."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    concat,
    concat_ws,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from keyfold.functions.nulls import all_not_null
from keyfold.functions.text import (
    has_line_break,
    format_line,
    parse_decimal,
    parse_integer,
    split_fields,
)
from keyfold.sources import files

logger = logging.getLogger(__name__)

_PARSERS = {
    "string": lambda col: col,
    "int": parse_integer,
    "bigint": lambda col: parse_integer(col, "bigint"),
    "double": parse_decimal,
}


@dataclass(frozen=True)
class Field:
    """A required field at a zero-based position in a delimited line."""

    name: str
    position: int
    data_type: str = "string"

    def __post_init__(self) -> None:
        if self.data_type not in _PARSERS:
            raise ValueError(
                f"field {self.name}: the type must be one of {', '.join(_PARSERS)}"
            )
        if self.position < 0:
            raise ValueError(f"field {self.name}: the position must not be negative")


@dataclass(frozen=True)
class Layout:
    """The fields that a job reads from a feed. Other fields are neither parsed nor validated."""

    feed: str
    separator: str
    fields: tuple[Field, ...]

    @classmethod
    def of(cls, feed: str, separator: str, schema: str) -> "Layout":
        """Build a layout from a schema string of the form ``"name type, ..."``.

        Each field follows the previous one unless given an explicit position: ``"user string at 2"``.
        """
        fields: list[Field] = []
        for declaration in schema.split(","):
            match = re.fullmatch(r"\s*(\w+)\s+(\w+)(?:\s+at\s+(\d+))?\s*", declaration)
            if not match:
                raise ValueError(
                    f"expected 'name type [at position]', got {declaration!r}"
                )
            name, data_type, position = match.groups()
            next_position = fields[-1].position + 1 if fields else 0
            fields.append(Field(name, int(position or next_position), data_type))
        return cls(feed, separator, tuple(fields))

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    def only(self, *names: str) -> "Layout":
        """Return a copy of this layout that parses and validates only the named fields."""
        fields_by_name = {field.name: field for field in self.fields}
        return replace(self, fields=tuple(fields_by_name[name] for name in names))

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse ``raw_line`` into typed columns and add a ``reason`` that is null for valid lines.

        The reason is ``missing_field`` if the line has too few fields, otherwise ``bad_number``.
        """
        conflicts = {*lines_df.columns, "reason"}.intersection(self.names)
        if conflicts:
            raise ValueError(
                f"these field names are in use: {', '.join(sorted(conflicts))}"
            )
        parsed_cols = [
            _PARSERS[field.data_type](get("_fields", field.position)).alias(field.name)
            for field in self.fields
        ]
        too_short = size("_fields") <= max(field.position for field in self.fields)
        reason = when(too_short, "missing_field").when(
            ~all_not_null(*self.names), "bad_number"
        )
        raw_fields = split_fields("raw_line", self.separator)
        # Generators block predicate pushdown, so each line is split and parsed only once.
        return (
            lines_df.withColumn("_fields", explode(array(raw_fields)))
            .select("*", inline(array(struct(*parsed_cols))))
            .select(*lines_df.columns, *self.names, reason.alias("reason"))
        )

    def checked(self, lines_df: DataFrame) -> DataFrame:
        """Add typed, non-nullable fields. A malformed line fails any query that reads it."""
        message = concat(
            lit(f"malformed {self.feed}"), format_line(" ({reason}): {raw_line}")
        )
        # Apply the assertion as a filter so it runs even if the query uses none of the fields.
        is_valid = assert_true(isnull("reason"), message).isNull()
        return self.non_null(self.parse(lines_df).filter(is_valid).drop("reason"))

    def accepted(
        self, lines_df: DataFrame, folder: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the valid rows from :meth:`sort_out`, logging the count and path of any rejects."""
        valid_df, rejected_df = self.sort_out(lines_df, folder, keep)
        if n_rejected := rejected_df.count():
            message = "%d malformed line(s) of %s are set aside in %s"
            logger.warning(message, n_rejected, self.feed, folder)
        return valid_df

    def sort_out(
        self, lines_df: DataFrame, folder: str, keep: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Parse lines once, write them to a new folder, and read back the valid and rejected rows.

        Valid rows contain the typed fields and the ``keep`` columns. Rejected rows contain all
        input columns plus ``feed`` and ``reason``.
        """
        is_rejected = isnotnull("reason")
        failure = when(is_rejected, struct(*lines_df.columns, "reason"))
        parsed_df = self.parse(lines_df).select(
            *keep,
            *self.names,
            failure.alias("_failure"),
            is_rejected.alias("_rejected"),
        )
        parsed_df.write.partitionBy("_rejected").parquet(folder)
        stored_df = lines_df.sparkSession.read.schema(parsed_df.schema).parquet(
            files.literal(folder)
        )
        rejected_df = stored_df.filter("_rejected").select(
            lit(self.feed).alias("feed"), "_failure.*"
        )
        return stored_df.filter("NOT _rejected").select(*keep, *self.names), rejected_df

    def non_null(self, valid_df: DataFrame) -> DataFrame:
        """Mark validated fields non-nullable, since Spark reads all file columns as nullable."""
        zeros = {field.name: lit(0).cast(field.data_type) for field in self.fields}
        return valid_df.withColumns(
            {name: coalesce(name, zero) for name, zero in zeros.items()}
        )

    def render(self, df: DataFrame) -> DataFrame:
        """Serialize each row to ``raw_line`` and set ``reason`` if it would not round-trip.

        The format does not support nulls (``null_value``), quoting (``reserved_character``), or
        infinity and NaN (``bad_number``), and it drops an empty trailing field (``missing_field``).
        """
        by_position = {
            field.position: F.col(field.name).cast("string") for field in self.fields
        }
        values = [
            by_position.get(position, lit(""))
            for position in range(max(by_position) + 1)
        ]
        reason = when(~all_not_null(*self.names), "null_value")
        for field in self.fields:
            value = by_position[field.position]
            has_reserved_char = value.contains(self.separator) | has_line_break(value)
            reason = reason.when(has_reserved_char, "reserved_character")
            if field.data_type == "double":
                reason = reason.when(F.abs(field.name) >= float("inf"), "bad_number")
        reason = reason.when(values[-1] == "", "missing_field")
        return df.withColumns(
            {"raw_line": concat_ws(self.separator, *values), "reason": reason}
        )
