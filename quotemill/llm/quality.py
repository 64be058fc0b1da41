"""JVM-only quality filtering: drop low-quality lines, then flag documents that lose too much."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from quotemill.llm.columns import (
    has_word,
    let,
    null_to_empty,
    with_struct_fields,
    split_words,
)

NAVIGATION, BOILERPLATE, PUNCTUATION = LINE_RULES = (
    "navigation",
    "boilerplate",
    "punctuation",
)

# Site navigation text, matched against the whole line.
NAVIGATION_LINES = (
    "back to top",
    "click here",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
# Phrases that mark a short line as a legal footer, a consent banner or filler.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE_SYMBOL = r"[#*$%&|<>!?{}=~^]"
_MENU_SEPARATOR = r" [|>›•·](?= |$)"
_SENTENCE_END = r"""[.!?…:؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
_SYMBOL_COUNT_THRESHOLD = 3
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for lines and documents. A line is attributed to the first rule it fails.

    - *navigation*: the line matches one of ``navigation_lines``, or has at least one menu separator
      per ``menu_item_chars`` characters.
    - *boilerplate*: the line has at most ``boilerplate_chars`` characters and contains one of
      ``boilerplate_phrases``.
    - *punctuation*: the line has no sentence terminator in its second half, or its symbols,
      exclamation marks and question marks exceed both a small fixed count and ``max_mark_share``
      of its length.
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_lost_share: float = 0.3
    max_mark_share: float = 0.1
    menu_item_chars: int = 30
    boilerplate_chars: int = 200
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def broken_rule(self, line: Column) -> Column:
        """Return the name of the first rule the line fails, or null if it passes or is blank."""
        length = F.length(line)
        num_separators, num_symbols = (
            regexp_count(line, lit(x)) for x in (_MENU_SEPARATOR, _NOISE_SYMBOL)
        )
        is_nav_link = line.rlike(
            rf"(?iU)^\W*+(?:{_build_alternation_pattern(self.navigation_lines)})\W*+$"
        )
        has_boilerplate = line.rlike(
            f"(?iu){_build_alternation_pattern(self.boilerplate_phrases)}"
        )
        second_half = substring(line, (F.length(rtrim(line)) / 2).cast("int"), length)
        return (
            when(~has_word(line), None)
            .when(
                is_nav_link | (num_separators * self.menu_item_chars >= length),
                NAVIGATION,
            )
            .when((length <= self.boilerplate_chars) & has_boilerplate, BOILERPLATE)
            .when(
                num_symbols
                > greatest(length * self.max_mark_share, lit(_SYMBOL_COUNT_THRESHOLD)),
                PUNCTUATION,
            )
            .when(~second_half.rlike(_SENTENCE_END), PUNCTUATION)
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove lines that fail a rule from ``text`` and flag each document, without a shuffle.

    Adds the following columns, computed from the original text:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
      earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once);
    - ``navigation_lines``, ``boilerplate_lines`` and ``punctuation_lines`` (lines removed by each
      rule), and ``lost_share`` (the fraction of characters removed, excluding newlines);
    - ``base_failed`` (the text is too short or too repetitive, regardless of the line rules) and
      ``kept`` (not ``base_failed``, and ``lost_share`` is at most ``rules.max_lost_share``).

    No rows are dropped. Null and empty texts are unchanged, have zero for all metrics and fail as
    too short.
    """
    docs_with_metrics = with_struct_fields(
        docs, let(split_words("text"), _compute_quality_metrics)
    )
    classified_lines = transform(
        split(null_to_empty("text"), "\n"),
        lambda line: struct(line.alias("line"), rules.broken_rule(line).alias("rule")),
    )
    is_short = col("n_words") < rules.min_words
    is_repetitive = col("n_repeat_words") > col("n_words") * rules.max_repeat_share
    return (
        with_struct_fields(
            docs_with_metrics, let(classified_lines, _build_cleaning_result)
        )
        .withColumn("base_failed", is_short | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
        )
    )


def _compute_quality_metrics(text_words: Column) -> Column:
    text = null_to_empty("text")
    non_blank_lines = F.filter(split(text, "\n"), has_word)
    metrics = {
        "n_words": size(text_words),
        "word_chars": _count_chars(text_words),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": let(
            non_blank_lines, lambda x: size(x) - size(array_distinct(x))
        ),
        "n_repeat_words": _count_repeated_words(text_words),
    }
    return struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting makes duplicates adjacent, which avoids quadratic time on long texts.
    """

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(
            " ", *(text_words[start + offset] for offset in range(_REPEAT_WINDOW))
        )
        return struct(ngram.alias("window"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_ngrams, index - 1)
            next_entry = get(sorted_ngrams, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        positions = transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda entry: array(
                *(entry["start"] + offset for offset in range(_REPEAT_WINDOW))
            ),
        )
        return size(array_distinct(flatten(positions)))

    last_start = size(text_words) - _REPEAT_WINDOW
    ngrams = transform(sequence(lit(0), last_start), build_ngram)
    return when(last_start > 0, let(sort_array(ngrams), count_covered_words)).otherwise(
        0
    )


def _build_cleaning_result(judged: Column) -> Column:
    def filter_lines(rule: str | None) -> Column:
        return F.filter(judged, lambda entry: entry["rule"].eqNullSafe(rule))["line"]

    total_chars = _count_chars(judged["line"])
    return struct(
        when(col("text").isNotNull(), array_join(filter_lines(None), "\n")).alias(
            "text"
        ),
        *(
            size(filter_lines(rule)).cast("bigint").alias(f"{rule}_lines")
            for rule in LINE_RULES
        ),
        (
            (total_chars - _count_chars(filter_lines(None)))
            / greatest(total_chars, lit(1))
        ).alias("lost_share"),
    )


def _count_chars(strings: Column) -> Column:
    return F.length(concat_ws("", strings))


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"
