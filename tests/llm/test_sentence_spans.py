import random

import pytest

from quotemill.llm import queries
from quotemill.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.llm.corpus import collect_by_id, documents, make_prose, make_sentence


def brute_force_dedup(corpus: list[list[str]], rule: SpanRule) -> list[list[str]]:
    seen, deduplicated = set(), []
    for sentences in corpus:
        duplicate_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + rule.min_sentences, len(sentences) + 1):
                if len("".join(span := tuple(sentences[start:stop]))) >= rule.min_chars:
                    duplicate_indices |= (
                        set(range(start, stop)) if span in seen else set()
                    )
                    seen.add(span)
                    break
        deduplicated.append(
            [text for i, text in enumerate(sentences) if i not in duplicate_indices]
        )
    return deduplicated


def test_sentence_dedup_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)
    rule = SpanRule(min_sentences=3, min_chars=70)
    pool = [make_sentence(rng, rng.randint(1, 6)) for _ in range(9)]
    corpus = [rng.choices(pool, k=rng.randint(0, 25)) for _ in range(80)]
    texts = [
        "".join(text + rng.choice([" ", "\n", " \n\n"]) for text in doc)
        for doc in corpus
    ]
    result = collect_by_id(remove_repeated_spans(documents(spark, texts), rule))
    for doc_id, expected in enumerate(brute_force_dedup(corpus, rule)):
        assert result[doc_id].text.split() == " ".join(expected).split()
        assert result[doc_id].n_sentences - result[doc_id].removed_sentences == len(
            expected
        )
    assert (
        100
        < sum(row.removed_sentences for row in result.values())
        < sum(map(len, corpus))
    )


def test_preserves_first_occurrence_and_short_common_phrases(spark):
    passage = make_prose("passage", 3) + "\n"
    common_phrases = "Yes. Thank you. Good night.\n"
    prefixes = [make_prose(seed) + "\n" for seed in range(3)]
    texts = [
        prefixes[0] + passage,
        prefixes[1] + passage + make_prose(3),
        prefixes[2] + common_phrases,
    ]
    texts += [common_phrases, None, ""]
    result = collect_by_id(remove_repeated_spans(documents(spark, texts)))
    assert [result[doc_id].text for doc_id in range(6)] == [
        texts[0],
        prefixes[1] + make_prose(3),
        *texts[2:],
    ]
    assert result[1].removed_spans == [(len(prefixes[1]), len(prefixes[1] + passage))]
    assert (result[1].removed_sentences, result[1].removed_chars) == (6, len(passage))


def test_single_long_sentence_counts_as_span(spark):
    long_sentence = make_sentence(random.Random(1), 30)
    texts = [
        f"{make_prose(1)} {long_sentence} {make_prose(2)}",
        f"{make_prose(3)} {long_sentence} {make_prose(4)}",
        long_sentence,
    ]
    result = collect_by_id(remove_repeated_spans(documents(spark, texts)))
    assert [result[doc_id].text for doc_id in range(3)] == [
        texts[0],
        f"{make_prose(3)} {make_prose(4)}",
        "",
    ]


def test_empties_exact_duplicates_regardless_of_document_or_sentence_length(spark):
    rng = random.Random(1)
    texts = [
        "Yes. No. Maybe.",
        make_sentence(rng, 300)[:-1],
        f"{make_sentence(rng, 30)} So. It. Ends.",
    ]
    result = collect_by_id(
        remove_repeated_spans(documents(spark, [*texts, *texts, " ", " "]))
    )
    assert [result[doc_id].text for doc_id in range(8)] == [
        *texts,
        "",
        "",
        "",
        " ",
        " ",
    ]


def test_removes_mid_sentence_duplicates_of_at_least_fifty_words(spark):
    passages = [
        make_sentence(random.Random(n_words), n_words)[:-1]
        for n_words in (49, 50, 51, 400)
    ]
    texts = [
        f"{marker} {passage} {marker}."
        for marker in ("one", "two")
        for passage in passages
    ]
    result = collect_by_id(remove_repeated_spans(documents(spark, texts)))
    assert [result[doc_id].text for doc_id in range(8)] == texts[:5] + ["two two."] * 3
    assert not any(row.removed_sentences for row in result.values())


@pytest.mark.parametrize("size", [5, 12, 50])
def test_word_ngram_dedup_matches_brute_force(spark, as_if_large, size):
    rng = random.Random(size)
    pool = [make_sentence(rng, 120)[:-1].split() for _ in range(20)] + [
        ["a"] * 120,
        ["a", "b"] * 60,
    ]
    fragments = (
        rng.choice(pool)[rng.randint(0, 50) : rng.randint(51, 120)] for _ in range(180)
    )
    corpus = [next(fragments) + next(fragments) + next(fragments) for _ in range(60)]
    corpus += corpus[:5]
    docs = documents(spark, [" ".join(words) for words in corpus])
    result = collect_by_id(remove_repeated_spans(docs, SpanRule(min_words=size)))
    seen = set()
    for doc_id, words in enumerate(corpus):
        duplicate_indices = set()
        for start in range(len(words) - size + 1):
            if (ngram := tuple(words[start : start + size])) in seen:
                duplicate_indices |= set(range(start, start + size))
            seen.add(ngram)
        assert result[doc_id].text.split() == [
            word for i, word in enumerate(words) if i not in duplicate_indices
        ]


def test_splits_sentences_at_quotes_and_ideographic_stops_but_not_decimal_points(spark):
    texts = ['  He said "Go." It cost 3.50 (net!) then\n雨が降る。風が吹く。']
    assert remove_repeated_spans(documents(spark, texts)).first().n_sentences == 5


def test_empties_duplicates_and_orders_null_ids_last(spark):
    rows = [(doc_id, make_prose(1), "aa", "web") for doc_id in (None, 7, 7, 8)]
    result = remove_repeated_spans(documents(spark, rows)).collect()
    assert [row.doc_id for row in result if row.text] == [7, 7]


def test_span_dedup_query_reports_exact_removed_spans(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    originals = collect_by_id(queries.read_documents(spark, data_dir))
    result = collect_by_id(queries.texts_without_repeated_spans(spark, data_dir))
    for doc_id, original in originals.items():
        text = original.text
        for start, end in reversed(result[doc_id].removed_spans):
            text = text[:start] + text[end:]
        assert result[doc_id].text == text
    assert (
        0 < sum(row.removed_chars > 0 for row in result.values()) < len(originals) / 4
    )
