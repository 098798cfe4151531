from keyfold.llm.__main__ import main
from tests.helpers import collect_rows
from tests.llm.corpus import write_tables


def test_cli_writes_query_result_to_printed_path(spark, tmp_path, output, capsys):
    data_dir = write_tables(spark, tmp_path, pages=[(1, None, "<p>A made-up page.")])
    main(["page-main-text", data_dir, output])
    result_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_rows(result_df) == [(1, None, "A made-up page.", 15)]
