"""Export tables as text. Rows that cannot round-trip are quarantined rather than modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from keyfold.functions.text import has_line_break, format_line
from keyfold.jobs.runner import publish_if_changed
from keyfold.sources import files
from keyfold.sources.layouts import Layout
from keyfold.sources.store import Draft, Store


def export_table(
    spark: SparkSession,
    table_path: str,
    output: str,
    layout: Layout,
    *partition_by: str,
) -> DataFrame:
    """Export a Parquet table losslessly as delimited text and return the lines.

    Lines are written to ``text``, partitioned by the ``partition_by`` columns. Rows that the
    format cannot represent are written to ``quarantine`` with a rejection reason.
    """
    rendered = layout.render(spark.read.parquet(table_path))

    def write(draft: Draft) -> None:
        _write_lines(draft, rendered, *partition_by)

    inputs = {layout: table_path}
    store = publish_if_changed(
        spark, "export_table", inputs, output, write, folder_by=list(partition_by)
    )
    return _read_published_lines(store, rendered.select(*partition_by, "raw_line"))


def publish_lines(df: DataFrame, template: str, output: str) -> DataFrame:
    """Write one formatted line per row to ``text`` in a new version and return the lines.

    Rows with a null template column, line break or byte order mark are written to ``quarantine``.
    """
    line = format_line(template)
    reason = when(line.isNull(), "null_value").when(
        has_line_break(line), "reserved_character"
    )
    rendered = df.withColumns({"raw_line": line, "reason": reason})
    store = Store(df.sparkSession, output)
    with store.commit({"job": "publish_lines"}, fresh=True) as draft:
        _write_lines(draft, rendered)
    return _read_published_lines(store, rendered.select("raw_line"))


def _write_lines(draft: Draft, rendered: DataFrame, *partition_by: str) -> None:
    is_valid = col("reason").isNull()
    rejected = rendered.filter(~is_valid).drop("raw_line")
    draft.meanwhile(rejected.write.parquet, draft.path("quarantine"))
    lines = rendered.filter(is_valid).select(*partition_by, "raw_line")
    lines.write.partitionBy(*partition_by).text(draft.path("text"))


def _read_published_lines(store: Store, schema_df: DataFrame) -> DataFrame:
    text_dir = files.literal(store.path("text"))
    # Spark needs at least one partition directory to discover the partition columns.
    if not files.glob_paths(store.spark, f"{text_dir}/[!_]*"):
        return schema_df.limit(0)
    return (
        store.spark.read.schema(schema_df.schema)
        .text(text_dir)
        .select(*schema_df.columns)
    )
