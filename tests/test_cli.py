"""End-to-end tests that run the CLI commands in their typical operational order."""

import pytest

from quotemill import cli
from quotemill.ingest.quotes import RAW_QUOTES
from quotemill.marts.history import RANK_HISTORY
from quotemill.plans.catalog import QUERIES
from quotemill.streaming.activity import POLL_ACTIVITY
from quotemill.streaming.bars import HALF_HOUR_BARS
from tests.support import assert_matches_sql


def run(spark, *argv):
    args = cli.build_parser().parse_args(list(map(str, argv)))
    args.run(spark, args)


def test_builds_published_views_from_historical_and_landing_data(
    spark, data_root, warehouse, capsys
):
    data_dir = data_root / "sf0.001"
    warehouse_args = ("--warehouse", warehouse.root)
    for table in ("raw_quotes", "market_caps"):
        run(spark, "adopt", table, data_dir / f"{table}.parquet", *warehouse_args)
    run(spark, "stage", *warehouse_args)
    run(spark, "poll", "--landing", data_dir, *warehouse_args)
    run(
        spark,
        "transform",
        "--as-of",
        "2026-01-07",
        "--schema-prefix",
        "desk",
        *warehouse_args,
    )
    assert_matches_sql(
        spark.table("desk_by_value.val_this_year"), data_dir, "poll_to_leaderboard"
    )

    run(spark, "backfill", "2025-12-18", *warehouse_args)
    assert list(map(str, warehouse.table(RANK_HISTORY).days())) == ["2025-12-18"]
    capsys.readouterr()
    run(spark, "freshness", "--max-age", "1h", *warehouse_args)
    assert capsys.readouterr().out.count("true") == 3


def test_stream_resumes_after_restart(spark, data_root, warehouse):
    data_dir = data_root / "sf0.001"
    for _ in range(2):
        run(
            spark,
            "stream",
            "bars",
            "--landing",
            data_dir,
            "--warehouse",
            warehouse.root,
        )
    bars_df = warehouse.table(HALF_HOUR_BARS).read().drop("opened_at", "closed_at")
    assert_matches_sql(bars_df, data_dir, "stream_half_hour_bars")


def test_streams_can_be_chained_through_the_raw_table(spark, data_root, warehouse):
    warehouse_args = "--warehouse", warehouse.root
    run(spark, "stream", "activity", *warehouse_args)
    run(spark, "stream", "replies", "--landing", data_root / "sf0.001", *warehouse_args)
    run(spark, "stream", "activity", *warehouse_args)
    quote_count = (
        warehouse.table(POLL_ACTIVITY).read().selectExpr("sum(quote_count)").first()[0]
    )
    assert quote_count == warehouse.table(RAW_QUOTES).read().count() > 0


def test_query_writes_result_to_output_path(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    output_dir = tmp_path / "scores"
    run(spark, "query", "tender_scores", "--data", data_dir, "--output", output_dir)
    assert_matches_sql(spark.read.parquet(str(output_dir)), data_dir, "tender_scores")


def test_every_query_is_listed(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "--data", "anywhere"])
