"""Join operators with size-checked broadcasts and salting for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from quotemill.operators.scratch import materialize, snapshot
from quotemill.operators.sizing import can_broadcast, get_shuffle_partitions

TILE_SIDE = 256

_TILE_KEYS = ("_tile_left", "_tile_right")
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
_REPEAT_CHUNK = 1 << 16
_KEYS_PER_FILTER_WORD = 2
_MAX_FILTER_WORDS = 1 << 20


def salt_buckets_per_key(
    df: DataFrame, keys: Sequence[str], count_col: str | None = None
) -> Column:
    """Return an expression for the number of salt buckets per key, which is 1 unless it is hot.

    A key is hot if it alone would fill half a shuffle partition, so there are at most twice as many
    hot keys as partitions. Hot keys are detected by sampling, unless ``count_col`` holds
    pre-aggregated row counts. Detection only affects data distribution, never query results.
    """
    num_partitions = get_shuffle_partitions(df)
    key_hash = xxhash64(*keys)
    sample = df.select(key_hash.alias("key"), expr(f"{count_col or 1} AS copies"))
    if not count_col:
        sample = sample.sample(_SAMPLE_FRACTION, seed=0)
    counts = sample.rollup("key").agg(F.sum("copies").alias("copies"))
    top_counts = dict(
        counts.orderBy(desc("copies"), "key").take(2 * num_partitions + 1)
    )
    total_count = top_counts.pop(None, 0)
    skew_threshold = max(_MIN_SAMPLED_ROWS, total_count / num_partitions / 2)
    hot_keys = [key for key, count in top_counts.items() if count >= skew_threshold]
    return (
        when(key_hash.isin(hot_keys), 4 * num_partitions).otherwise(1)
        if hot_keys
        else lit(1)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread: str,
    how: str = "inner",
    hot_in: DataFrame | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """Join a large ``df`` to a lookup table with few rows per key (inner, left, semi or anti).

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled: hot keys
    are salted by a hash of the ``spread`` column, and their lookup rows are replicated to every
    salt bucket. The salt is deterministic, so task retries send each row to the same partition.
    Skew among rows that also share a ``spread`` value is left to adaptive query execution (AQE),
    which splits them by input position.

    Hot key detection evaluates ``df`` an extra time. If that is expensive, pass a materialized
    DataFrame with the same keys as ``hot_in``. See ``salt_buckets_per_key`` for ``count_col``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    if df.select(keys).dtypes != lookup_df.select(keys).dtypes:
        raise TypeError(f"both sides must hold {keys} with the same types")
    salt_buckets = salt_buckets_per_key(
        df if hot_in is None else hot_in, keys, count_col
    )
    salt_col = "_shard"
    while salt_col in map(str.lower, df.columns):
        salt_col += "_"
    salted = df.withColumn(salt_col, pmod(F.hash(spread), salt_buckets))
    replicated = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), salt_buckets - 1))
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def flag_bloom_matches(
    df: DataFrame, keys: DataFrame, flag_col: str, max_words: int = _MAX_FILTER_WORDS
) -> DataFrame:
    """Add ``flag_col``, true for all rows whose key is in ``keys`` and for some false positives.

    ``df`` is not shuffled. It is joined to a broadcast Bloom filter of at most ``max_words`` longs,
    where each key sets four bits in one word. More keys only increase the false positive rate.
    """
    key_hash = xxhash64(*keys.columns)
    hashed = snapshot(keys.select(key_hash.alias("_hash")), count=F.count("*"))
    num_words = min(hashed.measures["count"] // _KEYS_PER_FILTER_WORD + 1, max_words)
    word_index = expr(f"pmod(shiftright(_hash, 24), {num_words})")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {x}) & 63))" for x in range(0, 24, 6)
    )
    bloom = hashed.rows.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    return (
        df.withColumn("_hash", key_hash)
        .join(broadcast(bloom), word_index == col("_word"), "left")
        .select(*df.columns, expr(f"(({mask}) & ~_bits) <=> 0").alias(flag_col))
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], side: int = TILE_SIDE
) -> DataFrame:
    """Perform a many-to-many inner join, splitting hot keys into tiles."""
    left, right, keys = assign_tiles(left, right, on, side)
    if len(keys) > len(on):
        # Size estimates ignore tile replication, so force a sort-merge join to prevent a broadcast.
        right = right.hint("merge")
    return left.join(right, keys).drop(*_TILE_KEYS)


def tiled_pairs(
    df: DataFrame, on: Sequence[str], member_col: str, side: int = TILE_SIDE
) -> DataFrame:
    """Return each unordered pair of distinct members per key once, as ``low`` and ``high``.

    A member hashes to the same bucket on both sides of the self-join, so tiles below the diagonal
    are skipped.
    """
    left, right = (
        df.select(*on, col(member_col).alias(name)) for name in ("_one", "_other")
    )
    left, right, keys = assign_tiles(left, right, on, side)
    pair_filter = expr("_one < _other")
    if len(keys) > len(on):
        left, right = (
            tiled.filter("_tile_left <= _tile_right") for tiled in (left, right)
        )
        right, pair_filter = right.hint("merge"), pair_filter | expr(
            "_tile_left < _tile_right"
        )
    pair_cols = least("_one", "_other").alias("low"), greatest("_one", "_other").alias(
        "high"
    )
    return left.join(right, keys).filter(pair_filter).select(*on, *pair_cols)


def assign_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], side: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Split the join inputs into tiles of at most roughly ``side`` by ``side`` rows.

    Returns both inputs and the join keys. A hot key's rows are hashed into buckets on each side and
    replicated to every bucket of the other side, so each pair of rows is joined exactly once.
    """
    all_keys = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    hot_keys = (
        all_keys.groupBy(*on)
        .agg(
            ceil(count_if("_is_left") / side).alias("_left_parts"),
            ceil(count_if(~col("_is_left")) / side).alias("_right_parts"),
        )
        .filter(
            "least(_left_parts, _right_parts) > 0 AND greatest(_left_parts, _right_parts) > 1"
        )
    )
    if hot_keys.isEmpty():
        return left, right, list(on)
    hot_keys, join_keys = materialize(hot_keys), [*on, *_TILE_KEYS]

    def add_tile_keys(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        buckets, other_buckets = (
            coalesce(f"_{s}_parts", lit(1)) for s in (this_side, other_side)
        )
        return (
            lookup_join(
                df.withColumn("_row", xxhash64(*df.columns)),
                hot_keys,
                on,
                "_row",
                "left",
            )
            .withColumn(f"_tile_{this_side}", pmod("_row", buckets))
            .withColumn(
                f"_tile_{other_side}", explode(sequence(lit(0), other_buckets - 1))
            )
            .select(*df.columns, *_TILE_KEYS)
            # Set the partition count, or AQE would coalesce small inputs regardless of output size.
            .repartition(get_shuffle_partitions(df), *join_keys)
        )

    return (
        add_tile_keys(left, "left", "right"),
        add_tile_keys(right, "right", "left"),
        join_keys,
    )


def repeat_in_order_sql(relation: str, count_col: str, order_by: Sequence[str]) -> str:
    """Build SQL that repeats each row ``count_col`` times, sorted by ``order_by``.

    Counts must be positive. Rows are split into chunks and sorted before being fully exploded, so
    the copies of a high-count row are neither shuffled individually nor generated by a single task.
    """
    return f"""
        SELECT * EXCEPT ({count_col}, _start, _copy)
        FROM (
            SELECT *, explode(sequence(0, {count_col} - 1, {_REPEAT_CHUNK})) AS _start
            FROM {relation} ORDER BY {", ".join(order_by)}, _start
        ) LATERAL VIEW explode(sequence(1, least({count_col} - _start, {_REPEAT_CHUNK}))) AS _copy
    """
