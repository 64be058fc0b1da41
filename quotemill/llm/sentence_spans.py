"""Deduplicate passages by hashing sliding windows of sentences and words."""

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    inline_outer,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)

from quotemill.llm.columns import document_key, unique_column_name, with_struct_fields
from quotemill.llm.udfs import apply_text_udf
from quotemill.operators.joins import lookup_join
from quotemill.operators.scratch import materialize, snapshot

Range = tuple[int, int]

# A sentence ends at a newline, a CJK terminator, or terminal punctuation followed by optional
# closing quotes or brackets and then whitespace. Trailing whitespace belongs to the sentence.
_SENTENCE_END = re.compile(r"""[.!?…\n。！？](?:(?<=[\n。！？])|["'”’»)\]]*+\s)\s*""")
_WORD = re.compile(r"\S+")
_ANCHOR_WORDS = 8

_ANCHORS_TYPE = pa.list_(
    pa.struct({"anchor": pa.int64(), "first": pa.int32(), "stop": pa.int32()})
)
_DIGESTS_TYPE = pa.list_(pa.binary())
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_sentences": pa.int64(),
        "removed_sentences": pa.int64(),
        "removed_chars": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class SpanRule:
    """Defines which spans of a text are considered for deduplication.

    - The shortest span starting at each sentence that meets ``min_sentences`` and ``min_chars``.
    - Each single sentence of at least ``min_chars`` characters.
    - Each window of ``min_words`` words, regardless of sentence boundaries.
    - The whole text, regardless of length.

    The minimum lengths prevent common phrases within a text from counting as duplicates. Whitespace
    is normalised to single spaces before spans are measured and compared.
    """

    min_sentences: int = 2
    min_chars: int = 120
    min_words: int = 50

    def __post_init__(self) -> None:
        if min(self.min_sentences, self.min_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")

    def anchors(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return each anchor with the half-open range of start indices of its word spans.

        A span's anchor is its minimum word n-gram hash (winnowing), so equal spans have equal
        anchors. Adjacent spans usually share an anchor, so there are far fewer anchors than spans.
        """
        words = text.decode(errors="replace").split()
        if len(words) < self.min_words:
            return []
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64
        )
        weights = np.arange(1, 2 * min(_ANCHOR_WORDS, self.min_words), 2, np.uint64)
        ngram_hashes = np.convolve(word_hashes, weights, "valid").view(np.int64)
        min_indices = _sliding_argmin(ngram_hashes, self.min_words - len(weights) + 1)
        starts = np.flatnonzero(np.diff(min_indices, prepend=-1)).tolist()
        return list(
            zip(
                ngram_hashes[min_indices[starts]].tolist(),
                starts,
                [*starts[1:], len(min_indices)],
            )
        )

    def digests(self, text: bytes) -> list[bytes]:
        """Return the 128-bit hash of each sentence span, in order."""
        _, sentences = _split_sentences(text.decode(errors="replace"))
        return _hash_spans(sentences, self._sentence_runs(sentences))

    def word_digests(
        self, text: bytes, candidates: list[list[int]] | None
    ) -> list[bytes]:
        """Return the 128-bit hash of each word span starting in a candidate range, in order."""
        words = text.decode(errors="replace").split() if candidates else []
        return _hash_spans(words, self._word_runs(candidates or []))

    def remove(
        self,
        encoded: bytes,
        first_spans: list[int] | None,
        candidates: list[list[int]] | None,
        first_word_spans: list[int] | None,
    ) -> tuple:
        """Remove every span whose index is not listed as a first occurrence."""
        text = encoded.decode(errors="replace")
        offsets, sentences = _split_sentences(text)
        duplicate_ranges = _get_duplicate_ranges(
            offsets, self._sentence_runs(sentences), first_spans
        )
        if candidates:
            word_offsets = [*map(re.Match.start, _WORD.finditer(text)), len(text)]
            duplicate_ranges += _get_duplicate_ranges(
                word_offsets, self._word_runs(candidates), first_word_spans
            )
        merged_ranges: list[Range] = []
        for start, end in sorted(duplicate_ranges):
            if merged_ranges and start <= merged_ranges[-1][1]:
                merged_ranges[-1] = merged_ranges[-1][0], max(end, merged_ranges[-1][1])
            else:
                merged_ranges.append((start, end))
        bounds = [0, *(bound for span in merged_ranges for bound in span), len(text)]
        deduped_text = "".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        num_removed_sentences = sum(
            max(0, bisect_right(offsets, end) - bisect_left(offsets, start) - 1)
            for start, end in merged_ranges
        )
        return (
            deduped_text,
            len(sentences),
            num_removed_sentences,
            len(text) - len(deduped_text),
            merged_ranges,
        )

    def _sentence_runs(self, sentences: list[str]) -> list[Range]:
        spans = set(enumerate(self._stops(sentences)))
        spans |= {
            (i, i + 1)
            for i, sentence in enumerate(sentences)
            if len(sentence) >= self.min_chars
        }
        return sorted(spans | {(0, len(sentences))}) if sentences else []

    def _word_runs(self, candidates: list[list[int]]) -> list[Range]:
        return [
            (i, i + self.min_words)
            for candidate in sorted(candidates)
            for i in range(*candidate)
        ]

    def _stops(self, sentences: list[str]) -> list[int]:
        """Return the exclusive end index of each sentence span, ordered by its start."""
        prefix_lengths = [0, *accumulate(map(len, sentences))]
        stops = (
            max(
                start + self.min_sentences,
                bisect_left(prefix_lengths, prefix_lengths[start] + self.min_chars),
            )
            for start in range(len(sentences))
        )
        return [stop for stop in stops if stop <= len(sentences)]


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Deduplicate spans of ``text`` across the corpus, keeping the first occurrence.

    Duplicates are removed both within and across documents. Adds ``n_sentences``,
    ``removed_sentences`` (fully removed only), ``removed_chars`` and ``removed_spans``, the
    half-open code point ranges removed from the original. No rows are dropped, even if their text
    becomes empty. Null and blank texts are unchanged.

    First occurrences are found with map-side partial aggregation, so a passage shared by millions
    of documents does not create a hot key. Texts are shuffled once, by document.
    """
    key_col = unique_column_name(docs, "document")
    inputs_col = unique_column_name(docs, "found")
    texts = docs.select(document_key().alias("document"), "text")
    # Materialize first so Spark can free this shuffle before the word spans need the space.
    first_occurrences = materialize(
        _find_first_occurrences(
            texts, apply_text_udf(rule.digests, _DIGESTS_TYPE, "text"), "firsts"
        )
    )
    # Both uses below read the same shuffle, so each text crosses the network once.
    texts_with_candidates = texts.dropDuplicates(["document"]).join(
        _find_duplicate_candidates(texts, rule), "document", "left"
    )
    word_digests = apply_text_udf(rule.word_digests, _DIGESTS_TYPE, "text", "suspects")
    input_fields = ("text", "firsts", "suspects", "word_firsts")
    dedup_inputs = (
        texts_with_candidates.join(first_occurrences, "document", "left")
        .join(
            _find_first_occurrences(texts_with_candidates, word_digests, "word_firsts"),
            "document",
            "left",
        )
        .select(col("document").alias(key_col), struct(*input_fields).alias(inputs_col))
    )
    joined = docs.withColumn(key_col, document_key()).join(
        dedup_inputs, key_col, "left"
    )
    text, *spans = (col(inputs_col)[name] for name in input_fields)
    return (
        with_struct_fields(
            joined, apply_text_udf(rule.remove, _RESULT_TYPE, text, *spans)
        )
        .withColumn("text", when(text.isNotNull(), col("text")))
        .drop(key_col, inputs_col)
    )


def _find_first_occurrences(
    texts: DataFrame, digests: Column, output_col: str
) -> DataFrame:
    """Return, per document, the indices of the ``digests`` that are first occurrences."""
    return (
        texts.select("document", digests.alias("digests"))
        .select("document", posexplode_outer("digests").alias("span", "digest"))
        .groupBy("digest")
        .agg(F.min(struct("document", "span")).alias("first"))
        .groupBy("first.document")
        .agg(collect_list("first.span").alias(output_col))
    )


def _find_duplicate_candidates(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return, per document, the start index ranges of word spans whose anchor occurs elsewhere.

    Matches at the same position in an exact duplicate are ignored, as it is removed in full anyway.
    """
    anchors = texts.select(
        "document", apply_text_udf(rule.anchors, _ANCHORS_TYPE, "text").alias("anchors")
    )
    anchor_snapshot = snapshot(anchors.select("document", inline_outer("anchors")))
    occurrences = anchor_snapshot.rows.dropna()
    position_hash = xxhash64("document.variant", "first")
    flagged_anchors = occurrences.groupBy("anchor").agg(
        (F.min(position_hash) < F.max(position_hash)).alias("is_repeated")
    )
    repeated_anchors = materialize(
        flagged_anchors.filter("is_repeated").select("anchor")
    )
    candidates = materialize(
        lookup_join(
            occurrences, repeated_anchors, "anchor", spread="document", how="semi"
        )
    )
    anchor_snapshot.discard()
    ranges = collect_set(array("first", "stop"))
    return candidates.groupBy("document").agg(ranges.alias("suspects"))


def _hash_spans(segments: list[str], spans: list[Range]) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(" ".join(segments[start:stop]).encode())
        for start, stop in spans
    ]


def _get_duplicate_ranges(
    offsets: list[int], spans: list[Range], first_spans: list[int] | None
) -> list[Range]:
    """Return the character ranges of the spans whose indices are not in ``first_spans``."""
    first_indices = set(first_spans or ())
    return [
        (offsets[span[0]], offsets[span[1]])
        for i, span in enumerate(spans)
        if i not in first_indices
    ]


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index into ``values`` of the leftmost minimum of each sliding window."""
    indices, current_size = np.arange(len(values)), 1
    while step := min(current_size, window_size - current_size):
        left, right = indices[:-step], indices[step:]
        indices = np.where(values[right] < values[left], right, left)
        current_size = current_size + step
    return indices


def _split_sentences(text: str) -> tuple[list[int], list[str]]:
    """Return sentence offsets (each start, then the final end) and the normalised sentences."""
    start = len(text) - len(text.lstrip())
    offsets = [start, *(end.end() for end in _SENTENCE_END.finditer(text, start))]
    if offsets[-1] < len(text):
        offsets.append(len(text))
    return offsets, [
        " ".join(text[begin:end].split()) for begin, end in zip(offsets, offsets[1:])
    ]
