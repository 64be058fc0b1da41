"""Read and write web pages (``page_id``, ``url``, ``html``) as deduplicated WARC archives."""

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    struct,
    substr,
    to_json,
    when,
    xxhash64,
)

from quotemill.llm.columns import null_to_empty
from quotemill.llm.warc import read_warc, write_warc
from quotemill.operators.joins import lookup_join
from quotemill.operators.scratch import materialize, scratch_scope

RESPONSE, REVISIT = "response", "revisit"

_PAGE_HEADERS = "Page-ID, Refers-To-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_PLACEHOLDER_URL = "about:invalid"
_DIGEST_PREFIX = "sha1:"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
    **options: Any,
) -> None:
    """Write one WARC record per row, with the UTF-8 ``html`` as its payload (empty if null).

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id is written as a response and the others as revisits that refer to it. Rows tied for the
    largest id are all responses, and null ids sort lowest. ``fetched_at`` defaults to now. Other
    columns are ignored, empty input produces an empty directory, and ``options`` are passed to the
    ``warc`` data source.

    Only digests are shuffled to find duplicates. Pages are shuffled only if the duplicate digests
    are too large to broadcast.
    """
    fetched_at_utc = (fetched_at or datetime.now(UTC)).astimezone(UTC)
    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        struct("page_id", coalesce("url", lit(_PLACEHOLDER_URL)).alias("url")).alias(
            "page"
        ),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
        # SHA-1 is the WARC convention but has known collisions, so add a second hash.
        xxhash64(payload).alias("checksum"),
    )
    page, original = col("page"), col("original")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(page["page_id"])
    columns = {
        "record_type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "record_id": _record_id(page, fetched_at_utc),
        "date": lit(f"{fetched_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
        "target_uri": page["url"],
        "content_type": lit("application/http; msgtype=response"),
        "payload_digest": concat(lit(_DIGEST_PREFIX), "digest"),
        "profile": when(is_revisit, _REVISIT_PROFILE),
        "refers_to": when(is_revisit, _record_id(original, fetched_at_utc)),
        "refers_to_target_uri": when(is_revisit, original["url"]),
        "page_id": page["page_id"],
        "refers_to_page_id": when(is_revisit, original["page_id"]),
        "http_headers": concat(lit(_HTTP_HEAD), octet_length("payload").cast("string")),
        "payload": when(~is_revisit, col("payload")),
    }
    with scratch_scope():
        originals = materialize(
            captures.filter(octet_length("payload") >= min_revisit_bytes)
            .groupBy("digest", "checksum")
            .agg(F.max("page").alias("original"), count("*").alias("pages"))
            .filter("pages > 1")
        )
        records = lookup_join(
            captures, originals, ["digest", "checksum"], spread="page", how="left"
        )
        records = records.select(
            *(value.alias(name) for name, value in columns.items())
        )
        write_warc(records, path, extra_headers=_PAGE_HEADERS, **options)


def read_archived_pages(spark: SparkSession, path: str, **options: Any) -> DataFrame:
    """Read the response and revisit records written by ``archive_pages``, one row per record.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page id a revisit refers to),
    ``payload`` (null for revisits), and the full payload's ``payload_bytes`` and hex SHA-1
    ``payload_digest``. For responses, the last two are computed from the bytes actually read.
    """
    is_page = col("record_type").isin(RESPONSE, REVISIT)
    records = read_warc(spark, path, is_page, extra_headers=_PAGE_HEADERS, **options)
    payload = when(col("record_type") == RESPONSE, col("payload"))
    content_length = regexp_extract(
        "http_headers", r"Content-Length: (\d+)", 1
    ).try_cast("bigint")
    header_digest = substr("payload_digest", lit(len(_DIGEST_PREFIX) + 1))
    return records.select(
        col("page_id").cast("bigint"),
        nullif("target_uri", lit(_PLACEHOLDER_URL)).alias("url"),
        "record_type",
        col("refers_to_page_id").cast("bigint").alias("refers_to"),
        payload.alias("payload"),
        coalesce(octet_length(payload), content_length).alias("payload_bytes"),
        coalesce(sha1(payload), header_digest).alias("payload_digest"),
    )


def _record_id(page: Column, fetched_at_utc: datetime) -> Column:
    """Build a deterministic, name-based UUID that task retries and revisits can recompute."""
    name_hash = md5(concat(to_json(page), "digest", lit(fetched_at_utc.isoformat())))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
