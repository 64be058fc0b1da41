"""Tests for warehouse tables, input readers and edge-list files."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotemill.sources import edge_lists, files
from quotemill.sources.inputs import Inputs
from quotemill.sources.schemas import SchemaMismatchError
from quotemill.sources.tables import Batch, TableSpec, Warehouse
from quotemill.sources.views import schema_prefix_for
from tests.support import (
    assert_rows_equal,
    at,
    create_dataframe,
    rows_shuffled,
    written_frames,
)

SCHEMA = "time timestamp_ntz, value int"
JANUARY = at("2025-01-31 23:59")
FEBRUARY = at("2025-02-01")
NEXT_DAY = at("2025-02-02 10:00")


@pytest.fixture(params=["time", None], ids=["dated", "flat"])
def table(warehouse, request):
    return warehouse.table(TableSpec("values", SCHEMA, dated_by=request.param))


@pytest.fixture
def dated(warehouse):
    return warehouse.table(TableSpec("values", SCHEMA, dated_by="time"))


@pytest.fixture
def rows(spark):
    return lambda *records: create_dataframe(spark, SCHEMA, records)


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("time", "timestamp_ntz"), ("value", "int")]
    assert table.read().isEmpty() and table.version_file() is None


def test_append_preserves_rows_and_overwrite_replaces_them(table, rows):
    for value in range(5):
        assert_rows_equal(table.load(rows((JANUARY, value))), [(JANUARY, value)])
        assert table.read().count() == value + 1
    snapshot_df = table.read()
    table.load(rows((FEBRUARY, 9)), "overwrite")
    assert_rows_equal(table.read(), [(FEBRUARY, 9)])
    assert snapshot_df.count() == 5
    table.load(rows(), "overwrite")
    assert table.read().isEmpty()


def test_small_batches_are_compacted_and_committed_exactly_once(spark, table, rows):
    for batch_id in range(26):
        table.load(rows((JANUARY, batch_id)), batch=Batch("a", batch_id))
        assert len(table.folders()) <= 11
    table.load(rows((JANUARY, 26)), batch=Batch("b", 0))
    assert table.load(rows((JANUARY, 1)), batch=Batch("a", 0)).isEmpty()
    assert_rows_equal(table.read(), [(JANUARY, value) for value in range(27)])
    all_files_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{table.path}/load=*"
    )
    assert all_files_df.count() <= 2 * 27


def test_append_updates_merge_on_read_table(warehouse, rows):
    def sum_by_time(df):
        return df.groupBy("time").agg(F.sum("value").cast("int").alias("value"))

    table = warehouse.table(TableSpec("totals", SCHEMA, "time", sum_by_time))
    table.load(rows((JANUARY, 1), (JANUARY, 2), (FEBRUARY, 4)))
    assert_rows_equal(table.load(rows((JANUARY, 8))), [(JANUARY, 8)])
    assert_rows_equal(table.read(), [(JANUARY, 11), (FEBRUARY, 4)])


def test_merge_on_read_applies_only_to_days_with_multiple_loads(warehouse, rows):
    def max_by_time(df):
        return df.groupBy("time").agg(F.max("value").alias("value"))

    table = warehouse.table(TableSpec("highs", SCHEMA, "time", max_by_time))
    table.load(rows((JANUARY, 1), (JANUARY, 2), (FEBRUARY, 3)))
    table.load(rows((NEXT_DAY, 4)))
    assert rows_shuffled(table.read()) == 0
    table.load(rows((FEBRUARY, 5)))
    assert rows_shuffled(table.read()) <= 2
    assert_rows_equal(table.read(), [(JANUARY, 2), (FEBRUARY, 5), (NEXT_DAY, 4)])
    assert_rows_equal(table.read([FEBRUARY.date()]), [(FEBRUARY, 5)])


def test_history_import_does_not_shuffle(spark, dated, rows, tmp_path):
    history = [(NEXT_DAY, 1), (JANUARY, 2), (FEBRUARY, 3)]
    source_path = str(tmp_path / "history")
    rows(*history).write.parquet(source_path)
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with written_frames() as written_dfs:
        dated.adopt(source_path)
    assert list(map(rows_shuffled, written_dfs)) == [0]
    assert_rows_equal(dated.read(), history)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes


def test_registered_view_reflects_every_write_mode(spark, dated, rows):
    view = f"{schema_prefix_for(spark, dated.path)}.numbers"
    for operation in (
        lambda: dated.expose(view),
        lambda: dated.load(rows((JANUARY, 1), (FEBRUARY, 2))),
        lambda: dated.replace_days(rows((FEBRUARY, 3)), [FEBRUARY.date()]),
        lambda: dated.load(rows((NEXT_DAY, 4)), "overwrite"),
    ):
        operation()
        assert_rows_equal(
            spark.newSession().table(view).select("time", "value"), dated.read()
        )


def test_failed_overwrite_preserves_existing_rows(table, rows):
    table.load(rows((JANUARY, 1)))
    failing_df = table.read().filter("assert_true(value > 1) IS NULL")
    with pytest.raises(PySparkException):
        table.load(failing_df, "overwrite")
    assert_rows_equal(table.read(), [(JANUARY, 1)])


def test_invalid_loads_are_rejected_before_writing(warehouse, table, rows):
    with pytest.raises(ValueError, match="load mode"):
        table.load(rows(), "merge")
    with pytest.raises(TypeError, match="DataFrame"):
        table.load([(JANUARY, 1)])
    with pytest.raises(SchemaMismatchError, match="value: expected int, found string"):
        table.load(rows().selectExpr("time", "string(value) AS value"))
    assert not Path(warehouse.root).exists()


def test_replace_days_overwrites_only_specified_days(dated, rows):
    dated.load(rows((JANUARY, 1), (FEBRUARY, 2), (NEXT_DAY, 3)))
    dated.replace_days(rows((FEBRUARY, 4)), [JANUARY.date(), FEBRUARY.date()])
    dated.load(rows((FEBRUARY, 5)))
    assert_rows_equal(dated.read(), [(FEBRUARY, 4), (FEBRUARY, 5), (NEXT_DAY, 3)])
    assert dated.days() == [FEBRUARY.date(), NEXT_DAY.date()]
    with pytest.raises(ValueError, match="outside"):
        dated.replace_days(rows((NEXT_DAY, 6)), [FEBRUARY.date()])


def test_date_partitioned_table_rejects_null_timestamps(dated, rows):
    with pytest.raises(ValueError, match="time must not be null"):
        dated.load(rows((JANUARY, 1), (None, 2)))
    assert dated.read().isEmpty()


def test_read_by_date_prunes_unrelated_loads(dated, rows):
    dated.load(rows((JANUARY, 1)))
    dated.load(rows((FEBRUARY, 2), (NEXT_DAY, 3)))
    assert_rows_equal(dated.read([FEBRUARY.date()]), [(FEBRUARY, 2)])
    assert_rows_equal(dated.read_since(NEXT_DAY.date()), [(NEXT_DAY, 3)])
    assert all("2025-02" in path for path in dated.read([FEBRUARY.date()]).inputFiles())
    assert dated.read([]).isEmpty() and dated.read([date(1999, 1, 1)]).isEmpty()


def test_history_import_is_idempotent_and_preserves_source_files(
    spark, dated, rows, tmp_path
):
    source_path = str(tmp_path / "history")
    rows((JANUARY, 1), (FEBRUARY, 2)).write.parquet(source_path)
    dated.adopt(source_path)
    dated.load(rows((NEXT_DAY, 3)))
    dated.adopt(source_path)
    assert_rows_equal(dated.read_since(FEBRUARY.date()), [(FEBRUARY, 2), (NEXT_DAY, 3)])
    assert_rows_equal(dated.read([JANUARY.date()]), [(JANUARY, 1)])
    dated.load(rows(), "overwrite")
    assert dated.read().isEmpty() and spark.read.parquet(source_path).count() == 2


def test_table_location_can_be_overridden(spark):
    warehouse = Warehouse(spark, "/main", {"moved": "/elsewhere"})
    assert warehouse.table(TableSpec("moved", SCHEMA)).path.endswith("/elsewhere")
    assert warehouse.table(TableSpec("other", SCHEMA)).path.endswith("/main/other")


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note")
    files.publish_text(spark, path, "fïrst")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, path, "second")
    assert files.read_text(spark, path) == "fïrst"


def test_inputs_support_json_lines(spark, tmp_path):
    line = '{"ticker_symbol": "A", "market_cap": 5, "call_at": "2025-02-01T00:00:00", "extra": 1}'
    (tmp_path / "market_caps.json").write_text(line)
    assert_rows_equal(
        Inputs(spark, str(tmp_path), "json").read("market_caps"), [("A", 5.0, FEBRUARY)]
    )


def test_read_checked_reports_missing_column(spark, tmp_path):
    caps_df = create_dataframe(spark, "market_caps", [("A", 1.0, JANUARY)])
    caps_df.drop("call_at").write.parquet(str(tmp_path / "market_caps.parquet"))
    with pytest.raises(SchemaMismatchError, match="call_at"):
        Inputs(spark, str(tmp_path)).read_checked("market_caps")


def test_parses_valid_edge_lines_and_counts_skipped_lines(spark):
    valid_lines = ["b a", "a:b", " a\tb  c\r", "A::a#note", "x x"]
    skipped_lines = [None, "", "# a b", "lone", "a#b c", "a #b", " : "]
    lines_df = create_dataframe(
        spark, "text string", [(line,) for line in valid_lines + skipped_lines]
    )
    assert_rows_equal(
        edge_lists.parse_edge_lines(lines_df, "text"),
        [("a", "b"), ("A", "a"), ("x", "x")],
    )
    assert edge_lists.count_skipped_lines(lines_df, "text") == len(skipped_lines)


@pytest.mark.parametrize("delimiter", edge_lists.DELIMITERS)
def test_edge_list_round_trip_preserves_special_characters(spark, tmp_path, delimiter):
    edges = [("﻿a", "﻿b"), ('"q"', "a,b"), ("\\", "é "), ("\x00", "\xa0")]
    path = str(tmp_path / "edges")
    edge_lists.write_edge_list(
        create_dataframe(spark, "node_a string, node_b string", edges), path, delimiter
    )
    assert_rows_equal(edge_lists.read_edge_list(spark, path), edges)
