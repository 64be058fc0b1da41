"""Deduplicate blocks of lines using overlapping chunks. Runs entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quotemill.llm.columns import (
    document_key,
    has_word,
    let,
    unique_column_name,
    with_struct_fields,
)
from quotemill.operators.joins import lookup_join
from quotemill.operators.scratch import materialize

_BOUNDARIES = ("start", "end")


def line_chunks(lines: Column) -> Column:
    """Build a chunk for each pair of consecutive non-blank lines, at indices ``first`` and ``last``.

    Adjacent chunks overlap by one line, so any block of two or more lines is covered by chunks that
    lie entirely within it, regardless of context. Blank lines attach to the previous line, or to the
    next one at the start of a text: the half-open range from ``start`` to ``end`` includes them.
    """

    def build_chunks(non_blank_indices: Column) -> Column:
        def build_chunk(first: Column, position: Column) -> Column:
            return struct(
                when(position > 0, first).otherwise(0).alias("start"),
                coalesce(get(non_blank_indices, position + 2), size(lines)).alias(
                    "end"
                ),
                first.alias("first"),
                get(non_blank_indices, position + 1).alias("last"),
            )

        return F.filter(
            transform(non_blank_indices, build_chunk),
            lambda chunk: chunk["last"].isNotNull(),
        )

    indices = transform(lines, lambda line, index: when(has_word(line), index))
    return let(array_compact(indices), build_chunks)


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Remove from ``text`` every block of lines that occurred, byte for byte, earlier in the corpus.

    Earlier means in an earlier document or earlier in the same one. Only blocks with at least two
    non-blank lines qualify, so a common single line is never removed by itself, and the first run
    of four or more identical lines keeps two of them. Adds ``n_lines``, ``removed_lines`` and
    ``removed_chunks``, the half-open line ranges removed from the original. Every row is kept, even
    if its text becomes empty. A null text stays null and has zero lines.

    Hashes only identify duplicate candidates. Their bytes are then compared with a group-by, whose
    map-side aggregation keeps a block shared by millions of documents from becoming a hot key.
    """
    key_name = unique_column_name(docs, "document")
    result_name = unique_column_name(docs, "outcome")
    texts = docs.select(document_key().alias("document"), "text")
    candidates = _find_duplicate_candidates(texts)
    # Both consumers below reuse the same exchange, so each text is shuffled only once.
    with_candidates = texts.dropDuplicates(["document"]).join(
        candidates, "document", "left"
    )
    first_occurrences = (
        with_candidates.select("document", inline(let(_lines(), _candidate_contents)))
        .groupBy("body")
        .agg(F.min(struct("document", "chunks")).alias("first"))
        .groupBy("first.document")
        .agg(flatten(collect_list("first.chunks")).alias("originals"))
    )
    duplicate_ranges = let(_duplicate_chunks(), _merged)
    cleaned = let(
        duplicate_ranges,
        lambda chunks: let(_lines(), lambda lines: _remove_chunks(lines, chunks)),
    )
    results = with_candidates.join(first_occurrences, "document", "left").select(
        col("document").alias(key_name), cleaned.alias(result_name)
    )
    joined = docs.withColumn(key_name, document_key()).join(results, key_name, "left")
    return with_struct_fields(joined, col(result_name)).drop(key_name, result_name)


def _find_duplicate_candidates(texts: DataFrame) -> DataFrame:
    """Return each document's chunks whose hash occurs more than once in the corpus."""

    def hash_chunks(lines: Column) -> Column:
        return transform(
            line_chunks(lines),
            lambda chunk: struct(
                chunk.alias("chunk"),
                xxhash64(_chunk_content(chunk, lines)).alias("hash"),
            ),
        )

    chunk_hashes = materialize(
        texts.select("document", inline(let(_lines(), hash_chunks)))
    )
    repeated = materialize(
        chunk_hashes.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = materialize(
        lookup_join(chunk_hashes, repeated, "hash", spread="document", how="semi")
    )
    return candidates.groupBy("document").agg(
        sort_array(collect_set("chunk")).alias("suspects")
    )


def _candidate_contents(lines: Column) -> Column:
    """Return each candidate's bytes and the chunks to keep if it is their first occurrence."""

    def with_body(chunk: Column, index: Column) -> Column:
        body = _chunk_content(chunk, lines)
        next_chunk = get("suspects", index + 1)
        # In a run of identical lines, removing the second chunk would also remove a line of the first.
        is_run = (next_chunk["first"] == chunk["last"]) & (
            _chunk_content(next_chunk, lines) == body
        )
        chunks = when(is_run, array(chunk, next_chunk)).otherwise(array(chunk))
        return struct(chunks.alias("chunks"), body.alias("body"))

    return transform("suspects", with_body)


def _duplicate_chunks() -> Column:
    """Return the candidates that are not first occurrences.

    Boundaries are compared separately because ``array_except`` is linear for numbers but not structs.
    """
    candidates, originals = (
        coalesce(name, array()) for name in ("suspects", "originals")
    )
    boundaries = (
        array_except(candidates[field], originals[field]).alias(field)
        for field in _BOUNDARIES
    )
    return arrays_zip(*boundaries)


def _merged(chunks: Column) -> Column:
    """Merge overlapping or adjacent ranges in ``chunks``, which must be sorted."""

    def has_gap_before(index: Column) -> Column:
        has_gap = get(chunks, index - 1)["end"] < get(chunks, index)["start"]
        return coalesce(has_gap, lit(True))

    starts = F.filter(chunks, lambda _, index: has_gap_before(index))
    ends = F.filter(chunks, lambda _, index: has_gap_before(index + 1))
    return arrays_zip(starts["start"].alias("start"), ends["end"].alias("end"))


def _remove_chunks(lines: Column, chunks: Column) -> Column:
    """Remove the sorted ``chunks`` from ``lines`` and return the remaining text with removal stats."""

    def get_gap_before(index: Column) -> Column:
        start = coalesce(get(chunks, index - 1)["end"], lit(0))
        end = coalesce(get(chunks, index)["start"], size(lines))
        return struct(start.alias("start"), end.alias("end"))

    gaps = transform(sequence(lit(0), size(chunks)), get_gap_before)
    remaining_lines = flatten(transform(gaps, lambda gap: _get_chunk_lines(gap, lines)))
    removed_count = aggregate(
        chunks, lit(0), lambda acc, x: acc + x["end"] - x["start"]
    )
    return struct(
        when(lines.isNotNull(), array_join(remaining_lines, "\n")).alias("text"),
        coalesce(array_size(lines), lit(0)).cast("bigint").alias("n_lines"),
        removed_count.cast("bigint").alias("removed_lines"),
        chunks.alias("removed_chunks"),
    )


def _lines() -> Column:
    return split("text", "\n")


def _get_chunk_lines(chunk: Column, lines: Column) -> Column:
    # Unlike a slice, this does not copy the whole array for every chunk of a long text.
    start, end = (chunk[field] for field in _BOUNDARIES)
    indices = when(start < end, sequence(start, end - 1)).otherwise(array())
    return transform(indices, lambda index: lines[index])


def _chunk_content(chunk: Column, lines: Column) -> Column:
    """Return a chunk's bytes without leading or trailing blank lines, which depend on its context."""
    trimmed_range = struct(
        chunk["first"].alias("start"), (chunk["last"] + 1).alias("end")
    )
    return array_join(_get_chunk_lines(trimmed_range, lines), "\n").cast("binary")
