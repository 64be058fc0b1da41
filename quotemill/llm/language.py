"""Nearest-centroid language identification with several TF-IDF centroids per language."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from quotemill.llm.columns import with_struct_fields
from quotemill.llm.udfs import broadcast, apply_text_udf

UNDETERMINED = "und"
# Limits the size of the broadcast model to 256 MiB.
MAX_CENTROIDS = 1024

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_BLOCK_CHARS = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 10
# The IDF of an n-gram that occurs in every document.
_MIN_IDF = 0.3
# Split evenly across a language's documents. Integer weights make the sums order-independent.
_WEIGHT_PER_LANGUAGE = 1 << 52
_OTHER, _MARK, _LETTER = range(3)

_VECTOR_TYPE = pa.struct(
    {"features": pa.list_(pa.int32()), "weights": pa.list_(pa.float32())}
)
_PREDICTION_TYPE = pa.struct(
    {"nearest_lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class Vector(NamedTuple):
    """An L2-normalized sparse vector; empty for a text without letters."""

    features: np.ndarray
    weights: np.ndarray


def _build_character_classes() -> np.ndarray:
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.array(
        [class_by_category.get(category[0], _OTHER) for category in categories],
        np.uint8,
    )


@dataclass(frozen=True)
class Vectorizer:
    """A hashing vectorizer for character 1- to 4-grams of lowercased, single-space-padded words."""

    idf: np.ndarray = field(default_factory=lambda: np.ones(_NUM_FEATURES, np.float32))
    kinds: np.ndarray = field(default_factory=_build_character_classes)

    def counts(self, text: bytes) -> np.ndarray:
        """Count each feature's occurrences in the full text; all zeros if it has no letters."""
        padded = f" {text.decode(errors='replace').lower()} "
        counts = np.zeros(_NUM_FEATURES, np.int32)
        overlap = np.empty(0, np.uint32)
        has_letter = False
        for start in range(0, len(padded), _BLOCK_CHARS):
            block = padded[start : start + _BLOCK_CHARS].encode("utf-32-le")
            code_points = np.concatenate([overlap, np.frombuffer(block, "<u4")])
            char_classes = self.kinds[code_points]
            has_letter |= char_classes.max() == _LETTER
            in_word = char_classes != _OTHER
            code_points = np.where(in_word, code_points, ord(" "))[
                in_word | np.append(True, in_word[:-1])
            ]
            hashes = np.zeros(len(code_points) + 1, np.uint32)
            for offset in range(_MAX_NGRAM_LENGTH):
                hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
                new_hashes = hashes[max(0, len(overlap) - offset) :]
                np.add.at(
                    counts,
                    (new_hashes >> 32 - _FEATURE_BITS).astype(np.intp),
                    np.int32(1),
                )
            overlap = code_points[1 - _MAX_NGRAM_LENGTH :]
        return counts if has_letter else np.zeros_like(counts)

    def vector(self, text: bytes) -> Vector:
        """Return the text's L2-normalized TF-IDF vector.

        There is no sublinear TF scaling, so each language in a mixed text is weighted proportionally.
        """
        counts = self.counts(text)
        features = np.flatnonzero(counts > 0)
        weights = counts[features].astype(np.float32) * self.idf[features]
        return Vector(features, weights / np.linalg.norm(weights))


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length centroids stored as columns, each with a language and a similarity threshold."""

    vectorizer: Vectorizer
    centroids: np.ndarray
    languages: list[str]
    floors: list[float]

    def classify(self, text: bytes) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, the cosine similarity and a rejection flag."""
        features, weights = self.vectorizer.vector(text)
        if not (features.size and self.languages):
            return UNDETERMINED, 0.0, True
        similarities = weights @ self.centroids.take(features, axis=0)
        nearest = similarities.argmax()
        score = min(float(similarities[nearest]), 1.0)
        return self.languages[nearest], score, score <= self.floors[nearest]


def fit_language_model(
    labelled_docs: DataFrame,
    sample_per_language: int = 1000,
    centroids_per_language: int = 4,
    outlier_fraction: float = 0.005,
) -> LanguageModel:
    """Fit a model on the rows that have a ``lang`` label and at least one letter in ``text``.

    Document frequencies are computed over all those rows, with languages weighted equally so that
    IDF does not penalize a common one. Each language's centroids come from spherical k-means on at
    most ``sample_per_language`` of its distinct texts, sampled by hash. A language's similarity
    threshold rejects the most distant ``outlier_fraction`` of that sample.

    Without such rows the model has no languages. Raises ``ValueError`` if the languages would need
    more than ``MAX_CENTROIDS`` centroids.
    """
    training_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    training_docs = training_docs.select(
        col("lang").cast("string"), col("text").cast("binary")
    )
    language_stats = _collect_language_stats(
        training_docs, MAX_CENTROIDS // centroids_per_language
    )
    sample = _sample_by_language(training_docs, language_stats, sample_per_language)
    vectorizer = _fit_vectorizer(training_docs, language_stats)

    def fit_language(vectors: pa.Table) -> pa.Table:
        return _fit_centroids(
            vectors.sort_by("lot"), centroids_per_language, outlier_fraction
        )

    fitted = (
        sample.select(
            "lang",
            "lot",
            apply_text_udf(vectorizer.vector, _VECTOR_TYPE, "text").alias("vector"),
        )
        .groupBy("lang")
        .applyInArrow(
            fit_language,
            "lang string, number bigint, floor double, centroid array<float>",
        )
        .toArrow()
        .sort_by([("lang", "ascending"), ("number", "ascending")])
    )
    centroids = (
        fitted["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    return LanguageModel(
        vectorizer,
        centroids.T.copy(),
        fitted["lang"].to_pylist(),
        fitted["floor"].to_pylist(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``nearest_lang``, its cosine ``score``, ``rejected`` and ``lang_pred``, from text alone.

    ``lang_pred`` is the nearest language, or ``und`` if the text is rejected because its score does
    not exceed that language's threshold. A null text or one without letters is rejected with nearest
    language ``und`` and score 0. Ties are broken by language label in code point order.
    """
    get_model = broadcast(docs.sparkSession, model)
    prediction = apply_text_udf(
        lambda text: get_model().classify(text), _PREDICTION_TYPE, "text"
    )
    predicted_lang = when(col("rejected"), UNDETERMINED).otherwise(col("nearest_lang"))
    return with_struct_fields(docs, prediction).withColumn("lang_pred", predicted_lang)


def _collect_language_stats(training_docs: DataFrame, max_languages: int) -> list[Row]:
    """Collect each language's count of ``documents`` and approximate count of distinct ``texts``."""
    distinct_texts = approx_count_distinct(xxhash64("text")).alias("texts")
    counts = training_docs.groupBy("lang").agg(
        count("*").alias("documents"), distinct_texts
    )
    if len(language_stats := counts.take(max_languages + 1)) > max_languages:
        raise ValueError(
            f"over {max_languages} languages; use fewer centroids for each"
        )
    return language_stats


def _lookup_by_language(value_by_language: dict[str, float]) -> Column:
    keys = lit(list(value_by_language))
    values = lit(list(value_by_language.values()))
    lookup = map_from_arrays(keys.cast("array<string>"), values.cast("array<double>"))
    return lookup[col("lang")]


def _sample_by_language(
    training_docs: DataFrame, language_stats: list[Row], size: int
) -> DataFrame:
    """Sample the ``size`` distinct texts with the lowest hashes from each language.

    Each language is prefiltered to about twice the sample size, so no task sorts all of its texts.
    """
    fraction = _lookup_by_language(
        {row.lang: (2 * size + 32) / row.texts for row in language_stats}
    )
    return (
        training_docs.withColumn(
            "lot", shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
        )
        .filter(col("lot") <= fraction)
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .filter(col("place") <= size)
    )


def _fit_vectorizer(training_docs: DataFrame, language_stats: list[Row]) -> Vectorizer:
    base_vectorizer = Vectorizer()
    weight = _lookup_by_language(
        {row.lang: _WEIGHT_PER_LANGUAGE / row.documents for row in language_stats}
    )
    totals = (
        training_docs.select("text", weight.cast("bigint").alias("votes"))
        .mapInArrow(
            partial(_count_document_frequencies, base_vectorizer),
            "feature bigint, votes bigint",
        )
        .groupBy("feature")
        .agg((F.sum("votes") / _WEIGHT_PER_LANGUAGE).alias("languages"))
        .toArrow()
    )
    doc_frequencies = np.full(
        _NUM_FEATURES, 1 / (1 + sum(row.documents for row in language_stats))
    )
    doc_frequencies[totals["feature"].to_numpy()] += totals[
        "languages"
    ].to_numpy() / len(language_stats)
    idf = _MIN_IDF - np.log(np.minimum(doc_frequencies, 1))
    return Vectorizer(idf.astype(np.float32), base_vectorizer.kinds)


def _count_document_frequencies(
    vectorizer: Vectorizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each feature's weighted document frequency within one partition."""
    totals = np.zeros(_NUM_FEATURES, np.int64)
    for batch in batches:
        for text, weight in zip(batch["text"], batch["votes"].to_pylist()):
            totals[np.flatnonzero(vectorizer.counts(text.as_py()) > 0)] += weight
    features = np.flatnonzero(totals)
    yield pa.record_batch({"feature": features, "votes": totals[features]})


def _fit_centroids(
    sample: pa.Table, num_clusters: int, outlier_fraction: float
) -> pa.Table:
    """Run spherical k-means on one language's bounded sample, with round-robin initialization."""
    vectors = [
        Vector(row["features"].values.to_numpy(), row["weights"].values.to_numpy())
        for row in sample["vector"]
    ]
    nearest = np.arange(len(vectors)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        _, assignments = np.unique(nearest, return_inverse=True)
        sums = np.zeros((_NUM_FEATURES, assignments.max() + 1))
        for (features, weights), cluster in zip(vectors, assignments):
            sums[features, cluster] += weights
        norms = np.linalg.norm(sums, axis=0)
        similarities = (
            np.array([weights @ sums[features] for features, weights in vectors])
            / norms
        )
        nearest = similarities.argmax(axis=1)
    # Unseen texts do not contribute to a centroid, so score the sample with leave-one-out similarity.
    assigned_indices = np.arange(len(vectors)), assignments
    dot_products = similarities[assigned_indices] * norms[assignments]
    leave_one_out_norms = np.sqrt(
        np.maximum(norms[assignments] ** 2 - 2 * dot_products + 1, 1)
    )
    similarities[assigned_indices] = (dot_products - 1) / leave_one_out_norms
    threshold = max(0.0, float(np.quantile(similarities.max(axis=1), outlier_fraction)))
    return pa.table(
        {
            "lang": [sample["lang"][0].as_py()] * len(norms),
            "number": np.arange(len(norms)),
            "floor": [threshold] * len(norms),
            "centroid": list((sums / norms).T.astype(np.float32, order="C")),
        }
    )
