import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, split

from quotemill.llm import line_chunks as module
from quotemill.llm import queries
from quotemill.llm.line_chunks import line_chunks, remove_repeated_chunks
from tests.llm.corpus import collect_by_id, documents, make_prose


def collect_chunks(docs_df) -> dict[int, list[tuple[str, ...]]]:
    lines_col = split("text", "\n")
    rows = (
        docs_df.select("doc_id", lines_col, line_chunks(lines_col))
        .sort("doc_id")
        .collect()
    )
    return {
        doc_id: [tuple(lines[x.start : x.end]) for x in chunks]
        for doc_id, lines, chunks in rows
    }


def brute_force_dedup(docs_df) -> dict[int, str]:
    """Remove each block of two or more non-blank lines with an earlier, non-overlapping copy."""
    earliest_ends, deduplicated = {}, {}
    for doc_id, text in sorted(docs_df.select("doc_id", "text").collect()):
        lines, duplicate_indices = text.split("\n"), set()
        nonblank_indices = [n for n, line in enumerate(lines) if line.strip()]
        boundaries = [0, *nonblank_indices[1:], len(lines)]
        for first, last in combinations(range(len(nonblank_indices)), 2):
            block = tuple(lines[nonblank_indices[first] : nonblank_indices[last] + 1])
            if earliest_ends.setdefault(block, (doc_id, last)) < (doc_id, first):
                duplicate_indices.update(range(boundaries[first], boundaries[last + 1]))
        deduplicated[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in duplicate_indices
        )
    return deduplicated


def shuffled_lines(spark):
    rng = random.Random(1)
    line_pool = ["", " ", "a", "a ", "A", "b"]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 30))) for _ in range(495)
    ]
    return documents(spark, texts)


def test_chunks_cover_text_and_are_shift_invariant(spark):
    body = make_prose(1, 300, per_line=1)
    chunks = collect_chunks(documents(spark, [body, f"{make_prose(2, 5)}\n{body}"]))
    assert chunks[0] == list(pairwise(body.split("\n")))
    assert set(chunks[0]) <= set(chunks[1])


def test_removes_short_duplicate_blocks_regardless_of_context(spark):
    blocks = [make_prose(f"block{n}", lines=2 + n % 5) for n in range(100)]
    contexts = [
        (make_prose(f"above{n}", 1 + n % 7), make_prose(f"below{n}", 1 + n % 3))
        for n in range(200)
    ]
    texts = [
        f"{prefix}\n{block}\n{suffix}"
        for block, (prefix, suffix) in zip(blocks * 2, contexts)
    ]
    result = collect_by_id(remove_repeated_chunks(documents(spark, texts)))
    assert [result[n].text for n in range(200)] == texts[:100] + list(
        map("\n".join, contexts[100:])
    )
    assert (result[104].removed_lines, result[104].removed_chunks) == (6, [(7, 13)])


def test_collapses_run_of_identical_lines_to_first_chunk(spark):
    runs = [
        ["a"] * 200,
        ["top", *["b"] * 11, "end"],
        ["a"] * 3,
        ["c"] * 3,
        ["d", "e"] * 100,
    ]
    result = collect_by_id(
        remove_repeated_chunks(documents(spark, list(map("\n".join, runs))))
    )
    assert [result[n].text for n in range(5)] == [
        "a\na",
        "top\nb\nb\nend",
        "",
        "c\nc\nc",
        "d\ne",
    ]
    assert (result[0].removed_lines, result[0].removed_chunks) == (198, [(2, 200)])


def test_dedup_matches_brute_force(spark, as_if_large):
    docs_df = shuffled_lines(spark)
    result = collect_by_id(remove_repeated_chunks(docs_df))
    assert {doc_id: row.text for doc_id, row in result.items()} == brute_force_dedup(
        docs_df
    )
    assert sum(row.removed_lines for row in result.values()) > 500


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    original_materialize = module.materialize

    def materialize_with_collisions(df):
        return original_materialize(df.withColumn("hash", col("hash") % 2))

    monkeypatch.setattr(module, "materialize", materialize_with_collisions)
    docs_df = shuffled_lines(spark)
    result_df = remove_repeated_chunks(docs_df).select("doc_id", "text")
    assert dict(result_df.collect()) == brute_force_dedup(docs_df)


def test_dedup_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result_df = queries.texts_without_repeated_chunks(spark, data_dir).select(
        "doc_id", "text"
    )
    assert dict(result_df.collect()) == brute_force_dedup(
        queries.read_documents(spark, data_dir)
    )


def test_empties_duplicates_but_preserves_single_lines_and_nulls(spark):
    texts = [
        make_prose(1),
        make_prose(1),
        "Welcome.",
        "Welcome.",
        f"Welcome.\n{make_prose(2)}",
        None,
        "",
        "",
    ]
    result = collect_by_id(remove_repeated_chunks(documents(spark, texts)))
    assert [result[n].text for n in range(8)] == [texts[0], "", *texts[2:]]
    assert [(result[n].n_lines, result[n].removed_lines) for n in (1, 5)] == [
        (8, 8),
        (0, 0),
    ]


@pytest.mark.parametrize("separator", ["\n", "\n\n", "\r\n \r\n"])
def test_empties_duplicates_regardless_of_length_and_separator(spark, separator):
    texts = [make_prose(n, lines=2 + n % 9).replace("\n", separator) for n in range(60)]
    result = collect_by_id(remove_repeated_chunks(documents(spark, texts * 2)))
    assert [result[n].text for n in range(120)] == texts + [""] * 60


def test_empties_duplicate_with_large_chunk_count(spark):
    text = "\n".join(map(str, range(300_000)))
    result = collect_by_id(remove_repeated_chunks(documents(spark, [text, text])))
    assert (result[0].text, result[1].text) == (text, "")
    assert (
        result[1].removed_chunks[0].start == 0
        and result[1].removed_chunks[-1].end == 300_000
    )


def test_texts_are_shuffled_once(spark, as_if_large, capsys):
    result_df = remove_repeated_chunks(shuffled_lines(spark))
    result_df.collect()
    result_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    # Expect two shuffles by document: one for the texts, one for the duplicate candidate lists.
    assert plan.count("- Exchange hashpartitioning(document#") == 2
    assert "hashpartitioning(cast(" not in plan
