"""Mix sources according to target weights, with a cap on the number of epochs per source."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from quotemill.llm.columns import unique_column_name, split_words
from quotemill.operators.joins import lookup_join
from quotemill.operators.ordering import add_row_number
from quotemill.operators.scratch import materialize, snapshot
from quotemill.operators.sizing import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 4


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign the ``cycle`` weights to sources round-robin, in code point order with nulls last."""
    ranked_sources = add_row_number(
        docs.select("source").distinct(), "place", [asc_nulls_last("source")]
    )
    weights = lit([float(weight) for weight in cycle])
    weight_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked_sources.select("source", weights[weight_index].alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, growth: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    A budget of ``growth`` times the corpus word count is allocated to sources in proportion to
    ``weights`` (``source``, ``weight``). Each target is capped at ``max_epochs`` times the source's
    word count. The excess is redistributed to other sources, and is left unallocated only if all
    are capped. Adds ``size`` (word count), ``source_size``, ``target`` and ``copies``.

    Each document gets one copy per full epoch of its source. The remaining partial epoch is filled
    with whole documents in a seeded random order, and misses the target by at most half a document.
    Duplicate rows of a document are sampled together.

    A null source is treated as a regular source, and a null text has zero words. Sources with no
    words or no positive weight get no allocation. Multiple weights for one source are summed.
    """
    if growth < 0 or max_epochs <= 0:
        raise ValueError("growth must not be negative, and max_epochs must be positive")
    word_count = size(split_words("text")).cast("bigint")
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    doc_stats = snapshot(
        docs.select(
            _source_join_key().alias("key"),
            word_count.alias("size"),
            sample_hash.alias("lot"),
        ),
        words=F.sum("size"),
    )
    targets = _allocate_source_targets(
        doc_stats.rows, weights, growth * (doc_stats.measures["words"] or 0), max_epochs
    )
    key_col, hash_col, plan_col = (
        unique_column_name(docs, base_name) for base_name in ("source", "lot", "plan")
    )
    source_plans = materialize(
        targets.join(
            _compute_sampling_cutoffs(doc_stats.rows, targets), "key", "left"
        ).select(
            col("key").alias(key_col),
            struct("source_size", "target", "epochs", "last").alias(plan_col),
        )
    )
    doc_stats.discard()
    is_sampled = when(col(hash_col) <= col(plan_col)["last"], 1).otherwise(0)
    new_columns = {
        "size": word_count,
        "source_size": col(plan_col)["source_size"],
        "target": col(plan_col)["target"],
        "copies": col(plan_col)["epochs"] + is_sampled,
    }
    planned_docs = lookup_join(
        docs.withColumns({key_col: _source_join_key(), hash_col: sample_hash}),
        source_plans,
        key_col,
        hash_col,
    )
    return planned_docs.withColumns(new_columns).drop(key_col, hash_col, plan_col)


def apply_mix_plan(planned_docs: DataFrame) -> DataFrame:
    """Repeat each ``plan_mix`` row ``copies`` times, adding a 1-based ``epoch`` column."""
    epochs = sequence(lit(1), "copies")
    return planned_docs.filter("copies > 0").withColumn("epoch", explode(epochs))


def _source_join_key() -> Column:
    """Build a null-safe join key by wrapping ``source`` in a struct."""
    return struct(col("source").cast("string").alias("source"))


def _allocate_source_targets(
    doc_stats: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and leftover words (``rest``)."""
    weight = greatest(F.sum(col("weight").cast("double")), lit(0.0))
    source_weights = weights.groupBy(_source_join_key().alias("key")).agg(
        weight.alias("weight")
    )
    sources = materialize(
        doc_stats.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .fillna(0.0, "weight")
        .withColumn("cap", col("source_size") * float(max_epochs))
    )
    words_per_weight = _compute_words_per_weight(sources.filter("weight > 0"), budget)
    return (
        sources.withColumn("target", least("cap", col("weight") * words_per_weight))
        .withColumn("epochs", expr("floor(target / greatest(source_size, 1))"))
        .withColumn("rest", expr("target - epochs * source_size"))
    )


def _compute_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the words allocated per unit of weight to sources below their cap.

    Each iteration clamps the sources that have reached their cap and redistributes the remaining
    budget among the others. Only aggregates are collected, so this scales to any number of sources.
    """
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("cap") <= col("weight") * words_per_weight
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("cap")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _compute_sampling_cutoffs(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's inclusive sampling hash cutoff (``last``) for its partial epoch.

    Running totals over buckets of the hash (``lot``) locate the bucket containing the cutoff. Only
    that bucket, a fraction of one shuffle partition even for the largest source, then needs a
    per-document running total.
    """
    low_bits = (
        64 - (_BUCKETS_PER_PARTITION * get_shuffle_partitions(doc_stats)).bit_length()
    )
    bucketed = doc_stats.withColumn("bucket", shiftright("lot", low_bits))

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("words").over(Window.partitionBy("key").orderBy(order_col)) - col(
            "words"
        )

    cutoff_buckets = materialize(
        bucketed.groupBy("key", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", sum_preceding_words("bucket"))
        .join(targets, "key")
        .filter("before < rest AND rest <= before + words")
        .selectExpr("key", "bucket", "rest - before AS room")
    )
    max_sampled_hash = F.max(when(expr("before + words / 2 < room"), col("lot")))
    prev_bucket_end = try_subtract(shiftleft("bucket", low_bits), lit(1))
    return (
        bucketed.join(cutoff_buckets, ["key", "bucket"])
        .groupBy("key", "bucket", "room", "lot")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", sum_preceding_words("lot"))
        .groupBy("key", "bucket")
        .agg(coalesce(max_sampled_hash, prev_bucket_end).alias("last"))
        .drop("bucket")
    )
