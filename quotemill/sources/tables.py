"""Versioned Parquet tables with atomic loads.

Each load is written to a new directory and then committed in a small version file. Readers use the
latest version, so a job that fails midway leaves the table unchanged. Loads never delete files::

    TABLE/versions/3.json
    TABLE/load=ID/part_month=2025-12-01/*.parquet

A table supports only one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, isnull, trunc

from quotemill.operators.sizing import sortable_splits
from quotemill.sources import files
from quotemill.sources.schemas import enforce_schema, empty_relation_sql
from quotemill.sources.views import replace_view

LOAD_MODES = ("append", "overwrite")

_LAYOUT_SCHEMA = "part_day date, load string, part_month date"
_LAYOUT_COLUMNS = ("part_day", "load", "part_month")
# Size-tiered compaction merges eight small loads, so a row is rewritten once per eightfold growth.
_LOADS_PER_MERGE = 8
_SMALL_LOAD_ROWS = 1 << 26


class TableSpec(NamedTuple):
    """A table's name and schema. ``dated_by`` optionally names the date-partitioning column.

    ``merge`` is an optional associative function that combines rows with the same key. It enables
    merge-on-read: updates are appended, and readers see the merged rows of all loads. In a
    date-partitioned table, a key must not span multiple days.
    """

    name: str
    schema: str
    dated_by: str | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None


class Batch(NamedTuple):
    """Idempotency key for a load. Batch numbers must increase for each writer."""

    writer: str
    number: int


@dataclass
class _Load:
    id: str
    rows: int = 0
    days: list[str] = field(default_factory=list)
    replaced_days: list[str] = field(default_factory=list)


@dataclass
class _Version:
    number: int = 0
    loads: list[_Load] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    views: list[str] = field(default_factory=list)
    added: str | None = None


class Table:
    """A versioned Parquet table. Reads return no rows until the first load."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.spec = spec

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current rows. Filtering by ``days`` prunes loads, partitions and row groups."""
        loads = self._current().loads
        if days is None:
            return self._scan(loads)
        requested_days = set(map(str, days))
        return self._scan(
            [load for load in loads if requested_days.intersection(load.days)],
            day_pruning_predicate(days),
        )

    def read_since(self, start_date: date | None) -> DataFrame:
        """Read the current rows on or after ``start_date``, or all rows if it is None."""
        return self.read(
            start_date and [day for day in self.days() if day >= start_date]
        )

    def stream_loads(self) -> DataFrame:
        """Stream one row per table version. Pass each micro-batch to ``read_loads``."""
        reader = self.spark.readStream.schema("added string").options(
            **files.NO_FILE_AGE_LIMIT
        )
        return reader.json(self._version_path("*"))

    def read_loads(self, versions: DataFrame) -> DataFrame:
        """Read the rows added by ``versions``. Compaction does not re-emit rows."""
        return self._scan(
            [_Load(load_id) for (load_id,) in versions.collect() if load_id]
        )

    def days(self) -> list[date]:
        """Return the dates present in a date-partitioned table, in ascending order."""
        stored_days = {day for load in self._current().loads for day in load.days}
        return [date.fromisoformat(day) for day in sorted(stored_days)]

    def last_day(self) -> date | None:
        """Return the latest date in ``days``, or None if there are none."""
        return max(self.days(), default=None)

    def has(self, batch: Batch | None) -> bool:
        """Return True if the batch has already been committed."""
        return (
            batch is not None
            and self._current().batches.get(batch.writer, -1) >= batch.number
        )

    def folders(self) -> list[str]:
        """List active load directories. Others may be expired once all streams have read them."""
        return [self._folder(load.id) for load in self._current().loads]

    def version_file(self) -> str | None:
        """Return the path of the latest version file, or None before the first commit."""
        number = self._current().number
        return self._version_path(number) if number else None

    def adopt(self, path: str) -> None:
        """Initialize the table by copying existing Parquet files, unless it already has commits."""
        if not self._current().number:
            self.load(
                self.spark.read.schema(self.spec.schema).parquet(path), gather=False
            )

    def load(
        self,
        rows: DataFrame,
        mode: str = "append",
        batch: Batch | None = None,
        validator: Callable[..., None] | None = None,
        gather: bool = True,
        **metrics: Column,
    ) -> DataFrame:
        """Write ``rows`` to the table in ``append`` or ``overwrite`` mode.

        ``validator`` receives the row count (as ``rows``) and the aggregates in ``metrics``, all
        observed during the write, and can reject the load by raising. Returns the rows written by
        this call, or an empty DataFrame if ``batch`` was already committed.

        With ``gather``, a date-partitioned table rebalances rows by day to minimize the file count.
        Without it, each task writes one file per month in its partition, which suits bulk loads.
        """
        validate_load_args(rows, mode)
        if self.has(batch):
            return self._scan([])
        merged = self.spec.merge(rows) if self.spec.merge else rows
        load = self._write(merged, validator, gather, **metrics)
        version = self._current()
        if mode == "overwrite":
            version.loads = []
        self._commit(version, load, batch)
        return self._scan([load])

    def replace_days(
        self, rows: DataFrame, days: Collection[date], batch: Batch | None = None
    ) -> None:
        """Overwrite the given ``days`` with ``rows``, leaving all other days unchanged."""
        if not self.spec.dated_by:
            raise ValueError(f"{self.spec.name} is not laid out by day")
        if self.has(batch):
            return
        target_days = set(map(str, days))
        load = self._write(rows)
        if unexpected_days := set(load.days) - target_days:
            raise ValueError(
                f"rows lie outside the days to replace: {sorted(unexpected_days)}"
            )
        version = self._current()
        for existing_load in version.loads:
            existing_load.replaced_days += sorted(
                target_days.intersection(existing_load.days)
            )
            existing_load.days = sorted(set(existing_load.days) - target_days)
        version.loads = [
            existing_load for existing_load in version.loads if existing_load.days
        ]
        self._commit(version, load, batch)

    def expose(self, view: str) -> None:
        """Register the stored rows as catalog view ``view``, refreshed on every later load."""
        version = self._current()
        version.views = sorted({*version.views, view})
        self._commit(version)

    def _write(
        self,
        rows: DataFrame,
        validator: Callable | None = None,
        gather: bool = True,
        **metrics: Column,
    ) -> _Load:
        columns = enforce_schema(rows, self.spec.schema).columns
        load = _Load(uuid.uuid4().hex)
        observation = Observation()
        metrics["rows"], layout_cols = F.count("*"), []
        if self.spec.dated_by:
            day = col(self.spec.dated_by).cast("date")
            layout_cols = ["part_month", "part_day"]
            metrics["days"] = collect_set("part_day").cast("array<string>")
            metrics["undated"] = count_if(isnull("part_day"))
            rows = rows.withColumns(
                {"part_day": day, "part_month": trunc(day, "month")}
            )
            rows = rows.hint("rebalance", "part_day") if gather else rows
            rows = rows.sortWithinPartitions(layout_cols)
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
        writer = rows.select(columns + layout_cols).write.partitionBy(layout_cols[:1])
        with sortable_splits(rows):
            writer.parquet(self._folder(load.id), compression="zstd")
        observed_metrics = dict(observation.get)
        load.rows, load.days = observed_metrics["rows"], sorted(
            observed_metrics.pop("days", [])
        )
        if observed_metrics.pop("undated", 0):
            raise ValueError(
                f"nothing was loaded: {self.spec.dated_by} must not be null"
            )
        if validator:
            validator(**observed_metrics)
        return load

    def _scan(self, loads: list[_Load], predicate: str = "true") -> DataFrame:
        schema = f"{self.spec.schema}, {_LAYOUT_SCHEMA}"
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        load_paths = [self._folder(load.id) for load in loads]
        rows = (
            reader.parquet(*load_paths)
            if loads
            else self.spark.sql(empty_relation_sql(schema))
        )
        rows = rows.filter(_not_replaced_predicate(loads)).filter(predicate)
        if self.spec.merge and len(loads) > 1:
            return self._merged(rows, loads)
        return rows.drop(*_LAYOUT_COLUMNS)

    def _merged(self, rows: DataFrame, loads: list[_Load]) -> DataFrame:
        """Merge rows across loads. Each was merged on write, so only overlapping days need it."""
        if not all(load.days for load in loads):
            return self.spec.merge(rows.drop(*_LAYOUT_COLUMNS))
        loads_per_day = Counter(day for load in loads for day in load.days)
        overlapping_days = [
            date.fromisoformat(day) for day, count in loads_per_day.items() if count > 1
        ]
        if not overlapping_days:
            return rows.drop(*_LAYOUT_COLUMNS)
        merged = self.spec.merge(
            rows.filter(day_pruning_predicate(overlapping_days)).drop(*_LAYOUT_COLUMNS)
        )
        return (
            rows.filter(f"NOT ({day_pruning_predicate(overlapping_days)})")
            .drop(*_LAYOUT_COLUMNS)
            .unionByName(merged)
        )

    def _scan_sql(self, loads: list[_Load]) -> str:
        if not loads:
            return empty_relation_sql(f"{self.spec.schema}, {_LAYOUT_SCHEMA}")
        load_glob = self._folder("{" + ",".join(load.id for load in loads) + "}")
        source = f"parquet.`{load_glob}` WITH ('basePath' = {self.path!r})"
        return f"SELECT * FROM {source} WHERE {_not_replaced_predicate(loads)}"

    def _current(self) -> _Version:
        if not (number := files.find_last_file_number(self.spark, self._version_path)):
            return _Version()
        metadata = json.loads(files.read_text(self.spark, self._version_path(number)))
        return _Version(
            **metadata | {"loads": [_Load(**load) for load in metadata["loads"]]}
        )

    def _commit(
        self, version: _Version, load: _Load | None = None, batch: Batch | None = None
    ) -> None:
        version.number, version.added = version.number + 1, None
        if load and load.rows:
            version.loads, version.added = [
                *self._with_small_merged(version.loads),
                load,
            ], load.id
        if batch:
            version.batches[batch.writer] = batch.number
        path = self._version_path(version.number)
        files.publish_text(self.spark, path, json.dumps(asdict(version)))
        for view in version.views:
            replace_view(
                self.spark, view, self._scan_sql(version.loads), f"{self.path}/catalog"
            )

    def _with_small_merged(self, loads: list[_Load]) -> list[_Load]:
        active_loads = []
        sorted_loads = sorted(loads, key=lambda load: load.rows)
        for _, (*tier,) in groupby(
            sorted_loads, key=lambda load: load.rows.bit_length() // 3
        ):
            should_compact = (
                len(tier) >= _LOADS_PER_MERGE and tier[0].rows < _SMALL_LOAD_ROWS
            )
            active_loads += [self._write(self._scan(tier))] if should_compact else tier
        return active_loads

    def _folder(self, load_id: str) -> str:
        return f"{self.path}/load={load_id}"

    def _version_path(self, number: int | str) -> str:
        return f"{self.path}/versions/{number}.json"


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored by name under ``root``, unless overridden in ``locations``.

    ``schema_prefix`` prefixes its views' catalog schemas and is derived from ``root`` by default.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)
    schema_prefix: str | None = None

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``."""
        return Table(
            self.spark, self.locations.get(spec.name, f"{self.root}/{spec.name}"), spec
        )


def validate_load_args(rows: DataFrame, mode: str) -> None:
    """Validate that ``rows`` is a DataFrame and ``mode`` is ``append`` or ``overwrite``."""
    if not isinstance(rows, DataFrame):
        raise TypeError(f"only a DataFrame can be loaded, not {type(rows).__name__}")
    if mode not in LOAD_MODES:
        raise ValueError(f"load mode must be one of {LOAD_MODES}, not {mode!r}")


def collect_distinct_days(rows: DataFrame, time_col: str) -> list[date]:
    """Collect the sorted distinct dates. Result size is bounded by date range, not row count."""
    return sorted(
        day for (day,) in rows.select(col(time_col).cast("date")).distinct().collect()
    )


def day_pruning_predicate(days: Collection[date]) -> str:
    """Build a SQL predicate for ``days`` that prunes month partitions and row groups."""
    day_literals, month_literals = (
        ", ".join(f"DATE'{day}'" for day in sorted(dates)) or "NULL"
        for dates in (days, {day.replace(day=1) for day in days})
    )
    return f"part_month IN ({month_literals}) AND part_day IN ({day_literals})"


def _not_replaced_predicate(loads: list[_Load]) -> str:
    replaced_keys = ", ".join(
        f"'{load.id}{day}'" for load in loads for day in load.replaced_days
    )
    return (
        f"concat(load, part_day) NOT IN ({replaced_keys})" if replaced_keys else "true"
    )
