"""The ``warc`` data source, which reads and writes web archives.

Each row is one record: the header fields in ``HEADER_COLUMNS``, ``content_length``, ``file``, and
the content block split into ``http_headers`` and ``payload``. Non-HTTP blocks go entirely into
``payload``. Payloads are the raw stored bytes; transfer and content encodings are not decoded.

Options, in addition to ``path`` (on any file system that Arrow supports):

- ``extra_headers``: comma-separated names of additional header fields to expose as columns.
  For example, ``WARC-IP-Address`` becomes ``ip_address``.
- ``partition_bytes`` and ``min_partitions`` (read): control how files are packed into partitions.
- ``split_bytes`` (read): larger files are split into byte ranges across tasks. The default, 2 GiB,
  leaves typical archives unsplit. The read fails if a split boundary lands on an archive nested
  inside a payload; increase this option in that case.
- ``push_filters`` (read): enable filter pushdown on headers. Spark 4.1 reuses the last pushed
  filters for all other uses of a loaded DataFrame, so use ``read_warc``, which guards against that.
- ``skip_damaged`` (read): skip the rest of a file at its first corrupt record instead of failing.
  This disables file splitting.
- ``compress`` and ``file_bytes`` (write): whether to gzip each record, and the file rollover size.
"""

import io
import logging
import operator
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.udfs import slice_batches
from quotemill.llm.warc_format import (
    CORRUPTION_ERRORS,
    Record,
    WarcError,
    encode_record,
    read_range,
)
from quotemill.sources.files import qualify_path

log = logging.getLogger(__name__)

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "refers_to_target_uri": "WARC-Refers-To-Target-URI",
    "profile": "WARC-Profile",
}

_REQUIRED_COLUMNS = ("record_type", "record_id", "date")
_BLOCK_COLUMNS = {"http_headers": "string", "payload": "binary"}
_SUFFIXES = tuple(
    f".{kind}{gzip_suffix}"
    for kind in ("warc", "wet", "wat")
    for gzip_suffix in ("", ".gz")
)
_UNCOMMITTED_SUFFIX = ".open"
_DEFAULT_BYTES = 128 << 20
_DEFAULT_SPLIT_BYTES = 2 << 30
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 4096
_BUFFER_BYTES = 1 << 18
# Some web servers end their header lines with a bare line feed.
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")

# Each function takes a non-null header value and the filter's literal value.
_COMPARISONS: dict[type, Callable[[Any, Any], bool | None]] = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, literals: value in literals
    or (None if None in literals else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    blocks: bool = True,
    **options: Any,
) -> DataFrame:
    """Read the records matching ``where`` from an archive, or recursively from a directory.

    Predicates on header columns are pushed down to the reader, which skips the content blocks of
    non-matching records; ``blocks=False`` skips all blocks. Missing headers are null, and a
    directory without archives returns no rows.
    """
    register(spark)
    options = {"min_partitions": spark.sparkContext.defaultParallelism, **options}
    reader = spark.read.format("warc").schema(
        _schema(options.get("extra_headers", ""), blocks)
    )
    records = reader.load(
        qualify_path(spark, path), push_filters=True, **options
    ).where(where)
    # Block pushdown of later filters so that every use of the DataFrame pushes the same ones.
    return records.select(inline(array(struct("*"))))


def write_warc(records: DataFrame, path: str, **options: Any) -> None:
    """Append the records to the directory ``path`` as new files, committed once all tasks finish.

    ``record_type``, ``record_id`` and ``date`` must not be null. Other null headers are omitted,
    a null payload is written as empty, and unknown columns are ignored.
    """
    register(records.sparkSession)
    records.write.format("warc").mode("append").save(
        qualify_path(records.sparkSession, path), **options
    )


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session for use from the calling thread."""
    # Spark resolves Python data sources via the thread's active session, and a new thread has none.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(api.DataSource):
    """Spark data source that provides the WARC reader and writer."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _schema(self.options.get("extra_headers", ""), blocks=True)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever appended to")
        return WarcWriter(self.options)


class _FileSplit(NamedTuple):
    path: str
    start: int
    size: int


class WarcReader(api.DataSourceReader):
    """Parses headers first, and reads a block only if the filters match and the schema needs it."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema = to_arrow_schema(schema)
        self._options = options
        columns = _header_columns(options.get("extra_headers", ""))
        self._fields = {column: field.lower() for column, field in columns.items()}
        self._reads_blocks = not _BLOCK_COLUMNS.keys().isdisjoint(schema.names)
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        if not _get_bool_option(self._options, "push_filters", False):
            return filters
        self._filters = list(filter(self._can_push, filters))
        return [condition for condition in filters if not self._can_push(condition)]

    def partitions(self) -> Sequence[api.InputPartition]:
        """Bin-pack whole files and splits of very large files into partitions, largest first."""
        files = _list_archives(self._options["path"])
        avg_bytes = sum(file.size for file in files) // int(
            self._options.get("min_partitions", 1)
        )
        target_bytes = max(
            1, min(int(self._options.get("partition_bytes", _DEFAULT_BYTES)), avg_bytes)
        )
        splits = [split for file in files for split in self._pieces(file, target_bytes)]
        bins, bin_bytes = [[]], 0
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if bins[-1] and bin_bytes + split.size > target_bytes:
                bins.append([])
                bin_bytes = 0
            bins[-1].append(split)
            bin_bytes += split.size
        return [api.InputPartition(bin_splits) for bin_splits in bins]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve_path(self._options["path"])
        batch_rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(filesystem, *split) for split in partition.value
        ):
            batch_rows.append(row)
            batch_bytes += row["content_length"] if self._reads_blocks else 0
            if batch_bytes >= _BATCH_BYTES or len(batch_rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(batch_rows, self._schema)
                batch_rows, batch_bytes = [], 0
        if batch_rows:
            yield pa.RecordBatch.from_pylist(batch_rows, self._schema)

    def _pieces(self, file: fs.FileInfo, target_bytes: int) -> list[_FileSplit]:
        is_large = file.size > int(
            self._options.get("split_bytes", _DEFAULT_SPLIT_BYTES)
        )
        if not is_large or _get_bool_option(self._options, "skip_damaged", False):
            return [_FileSplit(file.path, 0, file.size)]
        offsets = range(0, file.size, target_bytes)
        return [
            _FileSplit(file.path, start, min(target_bytes, file.size - start))
            for start in offsets
        ]

    def _rows(
        self, filesystem: fs.FileSystem, path: str, start: int, size: int
    ) -> Iterator[dict]:
        try:
            with io.BufferedReader(
                filesystem.open_input_file(path), _BUFFER_BYTES
            ) as file:
                for record in read_range(file, start, start + size):
                    row = {
                        name: record.headers.get(field)
                        for name, field in self._fields.items()
                    }
                    row |= {
                        "content_length": int(record.headers["content-length"]),
                        "file": path,
                    }
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        yield (
                            row | _block_columns(record) if self._reads_blocks else row
                        )
        except CORRUPTION_ERRORS as error:
            if not _get_bool_option(self._options, "skip_damaged", False):
                raise WarcError(f"{path}: {error}") from error
            log.warning("skipping the rest of %s: %s", path, error)

    def _can_push(self, condition: api.Filter) -> bool:
        if isinstance(condition, api.Not):
            return self._can_push(condition.child)
        is_supported = isinstance(condition, (api.IsNull, api.IsNotNull, *_COMPARISONS))
        return is_supported and condition.attribute[0] in (
            *self._fields,
            "content_length",
            "file",
        )


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes temporary files per task attempt; commit renames only those of successful attempts."""

    def __init__(self, options: dict[str, str]):
        self._system, self._folder = _resolve_path(options["path"])
        self._fields = _header_columns(options.get("extra_headers", ""))
        self._compress = _get_bool_option(options, "compress", True)
        self._file_bytes = int(options.get("file_bytes", _DEFAULT_BYTES))
        self._system.create_dir(self._folder)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        records = (
            self._encode(row)
            for batch in slice_batches(iterator)
            for row in batch.to_pylist()
        )
        paths = []
        for first_record in records:
            paths.append(
                f"{self._folder}/{uuid.uuid4().hex}.warc{'.gz' * self._compress}"
            )
            temp_path = paths[-1] + _UNCOMMITTED_SUFFIX
            with self._system.open_output_stream(
                temp_path, None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        for path in _written_paths(messages):
            self._system.move(path + _UNCOMMITTED_SUFFIX, path)

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        for path in _written_paths(messages):
            self._system.delete_file(path + _UNCOMMITTED_SUFFIX)

    def _encode(self, row: dict[str, Any]) -> bytes:
        if missing := [name for name in _REQUIRED_COLUMNS if row.get(name) is None]:
            raise ValueError(f"a record needs {', '.join(missing)}")
        values = {field: row.get(name) for name, field in self._fields.items()}
        headers = {
            field: str(value) for field, value in values.items() if value is not None
        }
        block = row.get("payload") or b""
        if row.get("http_headers") is not None:
            block = row["http_headers"].encode() + b"\r\n\r\n" + block
        return encode_record(headers, block, self._compress)


def _evaluate_filter(condition: api.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a filter with SQL null semantics: a null comparison is None, even when negated."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _block_columns(record: Record) -> dict[str, Any]:
    block = record.read_block()
    if (
        not record.headers.get("content-type", "")
        .lower()
        .startswith("application/http")
    ):
        return {"payload": block}
    http_headers, *body = _HTTP_HEAD_END.split(block, maxsplit=1)
    return {
        "http_headers": http_headers.decode(errors="replace"),
        "payload": b"".join(body),
    }


def _header_columns(extra_headers: str) -> dict[str, str]:
    fields = filter(None, map(str.strip, extra_headers.split(",")))
    extra_columns = {
        field.lower().removeprefix("warc-").replace("-", "_"): field for field in fields
    }
    return HEADER_COLUMNS | extra_columns


def _schema(extra_headers: str, blocks: bool) -> str:
    column_types = dict.fromkeys(_header_columns(extra_headers), "string")
    column_types |= {"content_length": "bigint", "file": "string"} | (
        _BLOCK_COLUMNS if blocks else {}
    )
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, location = _resolve_path(path)
    if (file_info := filesystem.get_file_info(location)).is_file:
        return [file_info]
    entries = filesystem.get_file_info(fs.FileSelector(location, recursive=True))
    return [file for file in entries if file.is_file and file.path.endswith(_SUFFIXES)]


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (unescaped, ``s3a`` for S3) to an Arrow file system and path."""
    scheme, _, location = path.partition(":") if ":/" in path else ("file", "", path)
    if scheme == "file":
        return fs.LocalFileSystem(), os.path.abspath(location)
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(location, safe='/:@')}"
    )


def _get_bool_option(options: dict[str, str], name: str, default: bool) -> bool:
    return str(options.get(name, default)).lower() == "true"


def _written_paths(messages: list[_WarcCommitMessage | None]) -> list[str]:
    return [path for message in messages if message for path in message.paths]
