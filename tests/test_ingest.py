"""Test page parsing, quote and market cap ingestion, freshness and polling on synthetic data."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from quotemill.ingest import caps, constituents, freshness, poller, quotes
from quotemill.plans import loading
from quotemill.sources.inputs import Inputs
from tests.builders import cap, list_page, member_row
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    create_dataframe,
    append_input_file,
    run_with_crashes,
)

MORNING_TIMESTAMP = at("2026-01-05 09:30")
HEADER_HTML = "<tr><th>Code</th></tr>"
ROW_HTML = member_row("A", "n", "s", "i", "l")
DECOY = HEADER_HTML + member_row("DECOY", "n", "s", "i", "l") + "</table>"
TABLE_HTML = f'<table class="wikitable sortable">{HEADER_HTML}{ROW_HTML}</table>'


def create_pages_df(spark, pages):
    return create_dataframe(
        spark,
        "list_pages",
        [(n, MORNING_TIMESTAMP, "list", page) for n, page in enumerate(pages)],
    )


def test_parses_only_first_table_with_exact_class_match(spark):
    pages = [
        TABLE_HTML + f'<table class="wikitable sortable">{DECOY}',
        f"<TABLE id=x title='a>b'\nCLASS = 'wikitable sortable'>{HEADER_HTML}{ROW_HTML}</TABLE >",
        f'<table class="wikitable sortable wide">{DECOY}{TABLE_HTML}',
        f'<table class="Wikitable Sortable">{DECOY}{TABLE_HTML}',
        f'<table data-class="wikitable sortable">{DECOY}{TABLE_HTML}',
        f"""<table title=' class="wikitable sortable"'>{DECOY}{TABLE_HTML}""",
        f'<tablet class="wikitable sortable">{DECOY}{TABLE_HTML}',
        f'<!-- <table class="wikitable sortable">{DECOY} -->{TABLE_HTML}',
        f"""<script>write('<table class="wikitable sortable">{DECOY}')</SCRIPT>{TABLE_HTML}""",
        f'<p title="<!--">it\'s 1 < 2</p>{TABLE_HTML}<!-- end -->',
        f'<table class="wikitable sortable"><thead>{ROW_HTML}</thead><tbody>{ROW_HTML}</tbody></table>',
        f'<table class="wikitable sortable">{HEADER_HTML}<!-- {ROW_HTML}</table> -->{ROW_HTML}</table>',
        "<p>filler</p>" * 50_000 + TABLE_HTML,
    ]
    parsed_df = constituents.parse_list_rows(create_pages_df(spark, pages))
    assert_rows_equal(
        parsed_df, [(n, 1, "A", "n", "s", "i", "l", None) for n in range(len(pages))]
    )


def test_extracts_cell_text(spark):
    expected_by_html = {
        '<a href="x" title="</td><td>">A</a>\n\n': "A",
        " padded \n": " padded ",
        "two<br/>\nlines\n": "two\nlines\n",
        "\n": "\n",
        "return\r\n": "return\r",
        "": "",
        "a<!-- <td>b</td> -->c": "ac",
        "&lt;b&gt; &amp;amp; &#233;&eacute;&#x1F600;&apos;&nbsp;": "<b> &amp; éé\U0001f600'\xa0",
        "R&D &unknown; 1 < 2 > 0 $1": "R&D &unknown; 1 < 2 > 0 $1",
        "A &amp;lt; B & C\n": "A &lt; B & C",
        "encoded&#10;": "encoded",
    }
    rows_html = "".join(
        f"<TR class=odd><th>x</th><TD style='a'>{cell}</TD>{'<td></td>' * 5}</TR>"
        for cell in expected_by_html
    )
    page = f'<table class="wikitable sortable">{HEADER_HTML}{rows_html}</table>'
    parsed_df = constituents.parse_list_rows(create_pages_df(spark, [page])).orderBy(
        "row_no"
    )
    assert [row.ticker_symbol for row in parsed_df.collect()] == list(
        expected_by_html.values()
    )


def test_parses_large_list_without_truncation(spark):
    page = list_page(*map(str, range(30_000)))
    assert (
        constituents.filter_valid_members(
            constituents.parse_list_rows(create_pages_df(spark, [page]))
        ).count()
        == 30_000
    )


def test_invalid_pages_and_short_rows_are_rejected(spark, warehouse):
    short_row_page = TABLE_HTML.replace(ROW_HTML, member_row("short", "row") + ROW_HTML)
    pages_df = create_pages_df(
        spark, [None, "<h1>Busy</h1>", list_page(), short_row_page]
    )
    assert_rows_equal(
        constituents.extract_members(pages_df, warehouse).select("run_id", "row_no"),
        [(3, 2)],
    )
    assert_rows_equal(
        warehouse.table(constituents.REJECTED_LIST_ROWS).read(),
        [
            (0, None, [], "no_page"),
            (1, None, [], "no_member_table"),
            (2, None, [], "empty_member_table"),
            (3, 1, ["short", "row"], "too_few_cells"),
        ],
    )


def test_ingestion_loads_valid_responses_and_rejects_invalid_ones(spark, warehouse):
    page = list_page("A", "A")
    called_at = at("2026-01-05 09:30:05.9")
    runs = [
        (1, MORNING_TIMESTAMP, "list", page),
        (2, at("2026-01-05 16:30"), "list", page),
    ]
    responses = [
        (1, "A", '{"price": 2}'),
        (1, "A", "{"),
        (1, "A", None),
        (1, "a", "{}"),
        (2, "A", "{}"),
        (3, "A", "{}"),
    ]
    pages_df = create_dataframe(spark, "list_pages", runs)
    responses_df = create_dataframe(
        spark,
        "quote_replies",
        [(run_id, ticker, called_at, body) for run_id, ticker, body in responses],
    )

    appended_df = quotes.ingest_quotes(pages_df, responses_df, warehouse)
    assert_rows_equal(
        appended_df.select("call_at", "price"), [(at("2026-01-05 09:30:05"), 2.0)] * 2
    )
    assert_rows_equal(
        warehouse.table(quotes.REJECTED_QUOTE_RESPONSES)
        .read()
        .select("run_id", "body", "reason"),
        [
            (1, "{", "not_a_json_object"),
            (1, None, "empty_body"),
            (1, "{}", "not_a_member"),
            (2, "{}", "closed_run"),
            (3, "{}", "unknown_run"),
        ],
    )
    raw_table = warehouse.table(quotes.RAW_QUOTES)
    assert (
        quotes.ingest_quotes(pages_df, responses_df, warehouse).count() == 2
        and raw_table.read().count() == 4
    )
    quotes.ingest_quotes(pages_df, responses_df, warehouse, "overwrite")
    assert raw_table.read().count() == 2


def test_ingestion_validates_arguments_before_writing(spark, warehouse):
    pages_df = create_pages_df(spark, [None])
    responses_df = create_dataframe(spark, "quote_replies", [])
    with pytest.raises(ValueError):
        quotes.ingest_quotes(pages_df, responses_df, warehouse, "upsert")
    with pytest.raises(TypeError):
        quotes.ingest_quotes(pages_df, [], warehouse)
    assert not Path(warehouse.root).exists()


def test_market_cap_refresh_requires_stale_table_and_valid_responses(spark, warehouse):
    table = warehouse.table(caps.MARKET_CAPS)
    initial_caps = [cap("OLD", 1.0)]
    table.load(create_dataframe(spark, "market_caps", initial_caps))
    called_at = at("2026-01-07 09:00:00.25")
    responses_df = create_dataframe(
        spark,
        "cap_replies",
        [
            ("EARLY", at("2026-01-02 11:00"), '{"marketCap": 2}'),
            ("TEXT", at("2026-01-06 09:00"), '{"marketCap": "3"}'),
            ("A-B", called_at, '{"marketCap": 4}'),
            ("NESTED", called_at, '{"parent": {"marketCap": 5}}'),
        ],
    )
    assert_rows_equal(
        caps.refresh_market_caps(responses_df, warehouse, [date(2026, 1, 2)]),
        initial_caps,
    )
    assert_rows_equal(
        caps.refresh_market_caps(responses_df, warehouse, [date(2026, 1, 6)]),
        initial_caps,
    )
    assert_rows_equal(
        caps.refresh_market_caps(responses_df, warehouse, [called_at.date()]),
        [("A.B", 4.0, called_at)],
    )

    version = table.version_file()
    caps.refresh_market_caps(responses_df, warehouse, [called_at.date()])
    assert table.version_file() == version
    rejected_df = (
        warehouse.table(caps.REJECTED_CAP_RESPONSES).read().select("symbol", "reason")
    )
    assert_rows_equal(
        rejected_df, [("TEXT", "no_market_cap"), ("NESTED", "no_market_cap")]
    )


@pytest.mark.parametrize(
    ("updated", "max_age", "fresh"),
    [
        ("2026-01-31 23:59:59", "1d", False),
        ("2026-02-01 00:00:00", "1D", True),
        ("2026-01-30 00:00:00", "3d", True),
        ("2026-02-01 08:00:00", "1H", False),
        ("2026-02-01 08:00:00.000001", "60m", True),
        ("2026-02-01 08:59:15", "45s", False),
        ("2026-02-01 09:00:01", "0d", True),
        (None, "9d", False),
        (None, "2w", None),
        ("2026-02-01 09:00:00", "d", None),
    ],
)
def test_freshness(spark, updated, max_age, fresh):
    timestamps = [(updated and at(updated), at("2026-02-01 09:00"))]
    is_fresh_col = freshness.is_fresh(col("updated"), col("now"), max_age)
    df = create_dataframe(spark, "updated timestamp_ntz, now timestamp_ntz", timestamps)
    assert df.select(is_fresh_col).first()[0] is fresh


def test_table_freshness_uses_modification_time(spark, warehouse, caplog):
    table = warehouse.table(caps.MARKET_CAPS)
    modified_times = {"before": freshness.get_table_modified_time(table)}
    table.load(create_dataframe(spark, "market_caps", [cap("A", 1.0, "1999-01-01")]))
    modified_times["after"] = freshness.get_table_modified_time(table)
    now = spark.sql("SELECT localtimestamp()").first()[0]
    report_df = freshness.build_freshness_report(
        modified_times, [now, now + timedelta(hours=2)], ["1h", "2w"]
    )
    assert_rows_equal(
        report_df.filter("is_fresh").select("table_name", "checked_at"),
        [("after", now)],
    )
    assert "'2w'" in caplog.text


def write_page_runs(input_dir, runs):
    append_input_file(
        input_dir,
        "quote_replies",
        [(run_id, "A", at(time), '{"price": 1}') for run_id, time, _ in runs],
    )
    append_input_file(
        input_dir,
        "list_pages",
        [(run_id, at(time), "list", page) for run_id, time, page in runs],
    )


def test_poller_loads_each_run_exactly_once_across_crashes_and_batches(
    spark, warehouse, tmp_path
):
    landing = Inputs(spark, str(tmp_path))
    page = list_page("A", "B")
    append_input_file(tmp_path, "market_caps", [cap("A", 1.0)])
    cap_responses = [
        ("A", MORNING_TIMESTAMP, '{"marketCap": 2}'),
        ("A", at("2026-01-06 09:00"), "{}"),
    ]
    append_input_file(tmp_path, "cap_replies", cap_responses)
    append_input_file(tmp_path, "quote_replies", [(99, "A", MORNING_TIMESTAMP, "{}")])
    warehouse.table(caps.MARKET_CAPS).adopt(landing.path("market_caps"))

    first_day_runs = [(1, "2026-01-05 09:30", None), (2, "2026-01-05 10:00", page)]
    write_page_runs(tmp_path, [*first_day_runs, (3, "2026-01-06 09:30", page)])
    assert run_with_crashes(lambda: poller.poll(landing, warehouse)) >= 4
    write_page_runs(
        tmp_path, [(4, "2026-01-06 10:00", page), (5, "2026-01-06 16:30", page)]
    )
    assert run_with_crashes(lambda: poller.poll(landing, warehouse)) >= 3

    run_log_df = poller.poll(landing, warehouse)
    assert_matches_sql(run_log_df, tmp_path, "poll_run")
    assert_rows_equal(run_log_df.filter("caps_due").select("run_id"), [(2,), (3,)])
    loaded_df = (
        warehouse.table(quotes.RAW_QUOTES).read().filter("loaded_at IS NOT NULL")
    )
    assert_matches_sql(loaded_df.drop("loaded_at"), tmp_path, "ingest_quotes")
    assert_rows_equal(
        warehouse.table(caps.MARKET_CAPS).read(), [("A", 2.0, MORNING_TIMESTAMP)]
    )
    assert_rows_equal(
        warehouse.table(quotes.REJECTED_QUOTE_RESPONSES)
        .read()
        .select("run_id", "reason"),
        [(1, "not_a_member"), (5, "closed_run"), (99, "unknown_run")],
    )


def test_poller_loads_out_of_order_responses_once_without_rereading_files(
    spark, warehouse, tmp_path
):
    landing = Inputs(spark, str(tmp_path))

    def ingest_batch(page_run_ids, responses):
        append_input_file(
            tmp_path,
            "list_pages",
            [
                (run_id, MORNING_TIMESTAMP, "list", list_page("A"))
                for run_id in page_run_ids
            ],
        )
        append_input_file(
            tmp_path,
            "quote_replies",
            [(*response, MORNING_TIMESTAMP, "{}") for response in responses],
        )
        run_with_crashes(lambda: poller.poll(landing, warehouse))
        # Corrupt the processed files so that any attempt to reread them fails.
        for file in tmp_path.glob("*.parquet/*.parquet"):
            file.write_bytes(b"handled")
        rejected_df = warehouse.table(quotes.REJECTED_QUOTE_RESPONSES).read()
        return sorted(rejected_df.select("run_id", "ticker_symbol", "reason").collect())

    unknown_run_rejects = [
        (2, "A", "unknown_run"),
        (2, "B", "unknown_run"),
        (3, "A", "unknown_run"),
    ]
    assert (
        ingest_batch([1], [(1, "A"), (2, "A"), (2, "B"), (3, "A")])
        == unknown_run_rejects
    )
    assert ingest_batch([2], [(1, "A")]) == [
        (2, "B", "not_a_member"),
        unknown_run_rejects[2],
    ]
    assert_rows_equal(
        poller.poll(landing, warehouse).select("run_id", "quotes_loaded"),
        [(1, 2), (2, 1)],
    )
    assert warehouse.table(quotes.RAW_QUOTES).read().count() == 3


def test_freshness_query_supports_modification_times(spark, tmp_path):
    for table_name in loading.UPDATE_TIME_COLUMNS:
        append_input_file(tmp_path, table_name, [])
    now = spark.sql("SELECT localtimestamp()").first()[0]
    for use_modified_time in (False, True):
        report_df = loading.table_freshness(
            spark, str(tmp_path), [now], ["1h"], use_modified_time
        )
        assert [row.is_fresh for row in report_df.collect()] == [use_modified_time] * 4
