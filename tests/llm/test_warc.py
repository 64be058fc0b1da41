import gzip
import io
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from quotemill.llm import queries
from quotemill.llm.page_archives import archive_pages, read_archived_pages
from quotemill.llm.warc import read_warc, write_warc
from quotemill.llm.warc_format import WarcError, encode_record, read_range, read_records
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.llm.oracle import assert_matches_sql
from tests.support import assert_rows_equal, create_dataframe

BLOCKS = [
    b"",
    b"WARC/1.1\r\n\r\n\x1f\x8b",
    random.Random(1).randbytes(100_000),
    b"z" * 100_000,
]


def make_record(
    record_type: str, uri: str | None, block: bytes, compress: bool = False
) -> bytes:
    headers = {"WARC-Type": record_type} | ({"WARC-Target-URI": uri} if uri else {})
    return encode_record(headers, block, compress)


def layouts() -> dict[str, bytes]:
    uncompressed = [
        make_record("resource", str(i), block) for i, block in enumerate(BLOCKS)
    ]
    return {
        "plain": b"".join(uncompressed),
        "skippable": b"".join(
            make_record("resource", str(i), block, True)
            for i, block in enumerate(BLOCKS)
        ),
        "members": b"".join(map(gzip.compress, uncompressed)),
        "whole": gzip.compress(b"".join(uncompressed)),
    }


def read_blocks(content: bytes, target_uris: str = "0123") -> list[bytes]:
    records = read_records(io.BufferedReader(io.BytesIO(content)))
    return [
        record.read_block()
        for record in records
        if record.headers["warc-target-uri"] in target_uris
    ]


@pytest.mark.parametrize("layout", layouts())
def test_reads_selected_blocks_and_detects_truncation(layout):
    content = layouts()[layout]
    for target_uris in ("0123", "13", "02", ""):
        assert read_blocks(content, target_uris) == [
            BLOCKS[int(uri)] for uri in target_uris
        ]
        with pytest.raises((WarcError, EOFError)):
            read_blocks(content[:-20], target_uris)


def test_compressed_records_are_standard_gzip():
    assert gzip.decompress(layouts()["skippable"]) == layouts()["plain"]


def test_parses_folded_and_mixed_case_headers():
    content = (
        b"WARC/1.0\r\nwarc-TYPE:a\r\n\tb\r\ncontent-length: 1\r\n\r\nx\r\n\r\n\r\n"
    )
    (record,) = read_records(io.BufferedReader(io.BytesIO(content)))
    assert record.headers == {"warc-type": "a b", "content-length": "1"}


def test_filtered_out_payloads_are_not_decoded(spark, tmp_path):
    # Deliberately corrupted, so that reading this record's block fails.
    corrupt_record = bytearray(make_record("request", "b", BLOCKS[2], True))
    corrupt_record[-5000] ^= 1
    valid_records = [make_record("response", uri, uri.encode(), True) for uri in "ac"]
    (tmp_path / "x.warc.gz").write_bytes(corrupt_record.join(valid_records))
    archive_dir = str(tmp_path)
    for condition in (
        "record_type = 'response'",
        "target_uri <> 'b'",
        "content_length < 9",
    ):
        assert_rows_equal(
            read_warc(spark, archive_dir, condition).select("payload"),
            [(b"a",), (b"c",)],
        )
    assert read_warc(spark, archive_dir, blocks=False).count() == 3
    assert read_warc(spark, archive_dir, skip_damaged=True).count() == 1
    with pytest.raises(Exception, match="x.warc.gz"):
        read_warc(spark, archive_dir).collect()


def test_predicate_pushdown_matches_sql_semantics(spark, tmp_path):
    rows = [
        ("response", "http://a/x"),
        ("request", "https://b/x.html"),
        ("warcinfo", None),
    ]
    (tmp_path / "x.warc").write_bytes(b"".join(make_record(*row, b"") for row in rows))
    reference_df = create_dataframe(
        spark, "record_type string, target_uri string", rows
    )
    for condition in (
        "target_uri IS NULL",
        "NOT target_uri LIKE 'https%'",
        "target_uri LIKE '%.html' AND target_uri LIKE '%b/%'",
        "record_type NOT IN ('request', 'other') AND record_type >= 'r'",
        "record_type = 'warcinfo' OR length(target_uri) < 12",
    ):
        records_df = read_warc(spark, str(tmp_path), condition).select(
            reference_df.columns
        )
        assert_rows_equal(records_df, reference_df.filter(condition))


def test_dataframe_is_reusable_with_different_filters(spark, tmp_path):
    (tmp_path / "x.warc").write_bytes(
        make_record("request", "a", b"") + make_record("response", "b", b"")
    )
    records_df = read_warc(spark, str(tmp_path)).select("record_type")
    requests_df, responses_df = (
        records_df.filter(records_df.record_type == x) for x in ("request", "response")
    )
    assert_rows_equal(requests_df, [("request",)])
    assert records_df.count() == 2
    assert_rows_equal(requests_df.union(responses_df), [("request",), ("response",)])


def test_files_roll_over_and_are_packed_into_partitions(spark, tmp_path):
    pages_df = create_dataframe(
        spark,
        queries.PAGES_SCHEMA,
        [(i, f"http://a/{i}", "x" * 500) for i in range(40)],
    )
    archive_pages(pages_df.coalesce(1), str(tmp_path), compress=False, file_bytes=3000)
    (tmp_path / "lost.warc.open").write_bytes(
        make_record("response", "left by a lost task", b"")
    )
    assert len(list(tmp_path.glob("*.warc"))) == 10
    records_df = read_warc(spark, str(tmp_path), partition_bytes=8000, min_partitions=1)
    partition_counts_df = records_df.groupBy(spark_partition_id()).count()
    assert [count for _, count in partition_counts_df.collect()] == [8] * 5


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, as_if_large
):
    large, small = "é" * 500, "é" * 499 + "x"
    html_bodies = [
        large,
        large,
        large,
        small,
        small,
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n",
        "😀" * 900_000,
    ]
    rows = [
        (i, f"http://example.org/ü/{i}", html) for i, html in enumerate(html_bodies)
    ]
    rows += [
        rows[0],
        rows[2],
        (None, None, large),
        (None, "http://a/\r\nWARC-Type: x", "y" * 1000),
    ]
    pages_df = create_dataframe(spark, queries.PAGES_SCHEMA, rows)
    wide_df = pages_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "payload", "record_type"], lit(1))
    )
    archive_pages(wide_df, f"file:{tmp_path}")
    result_df = read_archived_pages(spark, str(tmp_path))
    assert_matches_sql(result_df, "archived_pages", pages=pages_df)
    for row in result_df.filter(
        "record_type = 'response' AND page_id IS NOT NULL"
    ).collect():
        assert (row.url, row.payload.decode()) == (
            rows[row.page_id][1],
            html_bodies[row.page_id] or "",
        )
    records = read_warc(spark, str(tmp_path)).collect()
    original_ids = {row.record_id for row in records if row.target_uri == rows[2][1]}
    assert {
        row.refers_to for row in records if row.record_type == "revisit"
    } == original_ids


def test_empty_input_produces_no_records(spark, tmp_path):
    archive_pages(
        create_dataframe(spark, queries.PAGES_SCHEMA, []), str(tmp_path / "100% new")
    )
    assert read_archived_pages(spark, str(tmp_path / "100% new")).collect() == []


def test_archives_can_be_written_from_another_thread(spark, tmp_path):
    pages_df = create_dataframe(spark, queries.PAGES_SCHEMA, [(1, "http://a/", "x")])
    with ThreadPoolExecutor(1) as pool:
        pool.submit(archive_pages, pages_df, str(tmp_path)).result()
    assert read_archived_pages(spark, str(tmp_path)).count() == 1


def test_failed_write_leaves_no_archive(spark, tmp_path):
    rows = [("resource", "<urn:x:1>", "2026-01-01T00:00:00Z"), ("resource", None, None)]
    records_df = create_dataframe(
        spark, "record_type string, record_id string, date string", rows
    )
    with pytest.raises(Exception, match="needs record_id, date"):
        write_warc(records_df, str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_archived_pages_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    assert_matches_sql(
        queries.archived_pages(spark, str(data_dir)), "archived_pages", pages=pages_df
    )


def read_blocks_by_range(content: bytes, split_bytes: int) -> list[list[bytes]]:
    stream = io.BufferedReader(io.BytesIO(content))
    offsets = range(0, len(content), split_bytes)
    return [
        [
            record.read_block()
            for record in read_range(stream, offset, offset + split_bytes)
        ]
        for offset in offsets
    ]


@pytest.mark.parametrize("layout", layouts())
def test_byte_range_splits_read_each_record_exactly_once(layout):
    for split_bytes in (3, 101, 40_000, 1 << 20):
        assert sum(read_blocks_by_range(layouts()[layout], split_bytes), []) == BLOCKS


def test_split_inside_nested_archive_raises_instead_of_adding_records():
    nested_archive = b"".join(
        make_record("resource", str(i), b"inner") for i in range(9)
    )
    content = make_record("resource", "outer", nested_archive) + make_record(
        "resource", "last", b"last"
    )
    with pytest.raises(WarcError):
        read_blocks_by_range(content, len(nested_archive) // 2)


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    blocks = [random.Random(seed).randbytes(3000) for seed in range(200)]
    members = (
        gzip.compress(make_record("resource", str(i), block))
        for i, block in enumerate(blocks)
    )
    (tmp_path / "large.warc.gz").write_bytes(b"".join(members))
    records_df = read_warc(spark, str(tmp_path), split_bytes=100_000, min_partitions=5)
    rows = records_df.select(
        "target_uri", "payload", spark_partition_id().alias("task")
    ).collect()
    assert sorted((int(row.target_uri), row.payload) for row in rows) == list(
        enumerate(blocks)
    )
    assert len({row.task for row in rows}) == 5


def test_parses_http_headers_with_bare_line_feeds(spark, tmp_path):
    headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    block = b"HTTP/1.0 200 OK\nServer: old\n\nfirst\r\n\r\nsecond"
    (tmp_path / "old.warc").write_bytes(encode_record(headers, block, False))
    row = read_warc(spark, str(tmp_path)).first()
    assert (row.http_headers, row.payload) == (
        "HTTP/1.0 200 OK\nServer: old",
        block[29:],
    )
