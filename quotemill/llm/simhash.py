"""Near-duplicate detection with SimHash (Charikar 2002), using Golay-code blocking keys."""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, row_number, struct, to_json

from quotemill.graph.components import label_components
from quotemill.graph.kernels import collapse
from quotemill.llm.columns import document_key, quoted, unique_column_name
from quotemill.llm.golay import MAX_DISTANCE, GolayKeys
from quotemill.llm.shingles import shingle_hashes
from quotemill.llm.udfs import apply_text_udf
from quotemill.operators.joins import lookup_join
from quotemill.operators.scratch import materialize, snapshot

_SEED = 42
# At most 16^3 distinct fingerprints can match once three hex digits are masked.
_MAX_BUCKET_SIZE = 4096


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of each text as a bigint.

    A bit is set if it is set in more than half of the text's shingle hashes. Null, empty and blank
    texts have a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_text_udf(partial(_compute_simhash, shingle_words), pa.int64(), text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, the bigint ``fingerprint`` and ``component_id`` for each input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    each connected component is identified by its smallest ``doc_id``. Texts with no words form a
    regular group. Rows with a null id are included; a component of only such rows has a null id.
    """
    doc_fingerprints = _fingerprint_documents(docs, shingle_words)
    members = _fingerprint_components(doc_fingerprints, max_distance)
    component_ids = materialize(
        members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    component_lookup = lookup_join(
        members, component_ids, "component", spread="fingerprint"
    )
    component_lookup = materialize(
        component_lookup.select("fingerprint", "component_id")
    )
    return lookup_join(
        doc_fingerprints, component_lookup, "fingerprint", spread="document"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row, the first document, from each of the ``near_duplicate_groups``.

    If that document has multiple rows, its other columns are used to break the tie.
    """
    key_col = unique_column_name(docs, "document")
    row_num_col = unique_column_name(docs, "place")
    members = _fingerprint_components(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    first_doc_keys = materialize(
        members.groupBy("component")
        .agg(F.min("document").alias(key_col))
        .select(key_col)
    )
    tiebreaker = to_json(struct(*map(quoted, docs.drop("text").columns)))
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(
            row_num_col,
            row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .where(col(row_num_col) == 1)
        .join(first_doc_keys, key_col, "semi")
        .drop(key_col, row_num_col)
    )


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = _MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``src``, ``dst``) connecting all distinct fingerprints within ``max_distance``.

    The edges give the same connected components as all matching pairs, without listing every pair.
    Fingerprints are bucketed by Golay key. Buckets larger than ``max_bucket_size`` are rebucketed
    with finer keys, so no match is missed and the work per fingerprint stays bounded.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    keyed = fingerprints.select("fingerprint").mapInPandas(
        partial(_with_golay_keys, GolayKeys()), "key bigint, fingerprint bigint"
    )
    bucket_sizes = keyed.groupBy("key").count()
    hot_keys = snapshot(
        bucket_sizes.where(col("count") > max_bucket_size).select("key"),
        keys=count("*"),
    )
    if hot_keys.measures["keys"]:
        hot_key_rows = lookup_join(
            keyed, hot_keys.rows, "key", spread="fingerprint", how="semi"
        )
        keyed = lookup_join(
            keyed, hot_keys.rows, "key", spread="fingerprint", how="anti"
        ).unionByName(_with_masked_keys(hot_key_rows.select("fingerprint").distinct()))
    return (
        keyed.repartition("key")
        .sortWithinPartitions("key", "fingerprint")
        .mapInPandas(
            lambda batches: collapse(_find_close_pairs(batches, max_distance)),
            "src bigint, dst bigint",
        )
    )


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in shingle_hashes(text, shingle_words, _SEED):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return materialize(
        docs.select("doc_id", document_key().alias("document"), fingerprint)
    )


def _fingerprint_components(
    doc_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint's ``component`` and minimum ``doc_id`` and ``document``."""
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.min("document").alias("document")
        )
    )
    labels = label_components(fingerprint_links(unique_fingerprints, max_distance))
    labelled = unique_fingerprints.join(
        labels.withColumnRenamed("id", "fingerprint"), "fingerprint", "left"
    )
    return materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )


def _with_golay_keys(
    golay: GolayKeys, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys, fingerprints = golay.keys(batch["fingerprint"].to_numpy())
        yield pd.DataFrame({"key": keys, "fingerprint": fingerprints})


def _with_masked_keys(fingerprints: DataFrame) -> DataFrame:
    """Generate a blocking key for every combination of three masked hex digits.

    Fingerprints that differ in at most three bits share at least one key.
    """
    masks = [
        f"{sum(0xF << 4 * digit for digit in masked_digits) - (1 << 64 if 15 in masked_digits else 0)}L"
        for masked_digits in combinations(range(16), MAX_DISTANCE)
    ]
    masked = fingerprints.selectExpr(
        "fingerprint", f"explode(array({', '.join(masks)})) AS hidden"
    )
    return masked.selectExpr(
        "xxhash64(hidden, fingerprint | hidden) AS key", "fingerprint"
    )


def _find_close_pairs(
    batches: Iterator[pd.DataFrame], max_distance: int
) -> Iterator[pd.DataFrame]:
    """Yield pairs within ``max_distance`` by comparing each row with earlier rows in its bucket.

    The input must be sorted by key.
    """
    keys = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        in_last_bucket = keys == keys[-1:]
        keys = np.concatenate([keys[in_last_bucket], batch["key"]])
        fingerprints = np.concatenate(
            [fingerprints[in_last_bucket], batch["fingerprint"]]
        )
        indices = np.arange(len(keys) - len(batch), len(keys))
        lag = 1
        while (indices := indices[indices >= lag]).size:
            indices = indices[keys[indices] == keys[indices - lag]]
            distances = np.bitwise_count(
                (fingerprints[indices] ^ fingerprints[indices - lag]).view(np.uint64)
            )
            if (matches := indices[distances <= max_distance]).size:
                yield pd.DataFrame(
                    {"src": fingerprints[matches], "dst": fingerprints[matches - lag]}
                )
            lag += 1
