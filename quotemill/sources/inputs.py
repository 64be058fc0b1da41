"""Batch and streaming readers for a directory of input tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.files import NO_FILE_AGE_LIMIT, qualify_path
from quotemill.sources.schemas import INPUT_SCHEMAS, enforce_schema, empty_relation_sql

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables in ``folder``, each a file or directory named ``NAME.FORMAT``."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.{self.file_format}"

    def read(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        return (
            self.spark.read.schema(INPUT_SCHEMAS[name])
            .format(self.file_format)
            .load(self.path(name))
        )

    def read_checked(self, name: str) -> DataFrame:
        """Like ``read``, but fail if a declared column is missing or has a different type."""
        return enforce_schema(
            self.spark.read.format(self.file_format).load(self.path(name)),
            INPUT_SCHEMAS[name],
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the named table as a file stream, oldest files first."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).format(
            self.file_format
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source only accepts a single file if its path is a glob pattern.
        return reader.load(
            f"{self.folder}/{{{name}.{self.file_format}}}", **NO_FILE_AGE_LIMIT
        )

    def stream_files(self, names: Sequence[str]) -> DataFrame:
        """Stream the ``path`` of each file that lands in the named tables, without opening it."""
        reader = self.spark.readStream.schema(_BINARY_FILE_SCHEMA).format("binaryFile")
        return reader.load(
            self.path("{" + ",".join(names) + "}"), **NO_FILE_AGE_LIMIT
        ).select("path")

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read the ``paths`` from ``stream_files`` that belong to the named table."""
        table_path = qualify_path(self.spark, self.path(name))
        if matching_paths := [
            path for path in paths if f"{path}/".startswith(f"{table_path}/")
        ]:
            return (
                self.spark.read.schema(INPUT_SCHEMAS[name])
                .format(self.file_format)
                .load(matching_paths)
            )
        return self.spark.sql(empty_relation_sql(INPUT_SCHEMAS[name]))
