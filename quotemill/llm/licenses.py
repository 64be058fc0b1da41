"""Detect licences by hashing normalized text, based on the SPDX matching guidelines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_min,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from quotemill.llm.columns import document_key, let, null_to_empty
from quotemill.llm.license_catalog import load_builtin_licenses
from quotemill.operators.joins import lookup_join
from quotemill.operators.scratch import materialize

# Spelling variants that are equivalent in a licence, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
}

# After any comment markers, match a copyright sign, or "copyright" with a sign, year or placeholder.
# At the start of a text the word alone is enough. The match ends at the end of the line or where a
# grant begins. It includes an address before the GNU grant or a trailing "All rights reserved".
_COPYRIGHT = r"copyright\b(?! (?:holder|law|licen|notice|owner|treaty))"
_COPYRIGHT_LINE = (
    rf"(?m)^(?:\A[^\p{{L}}\p{{N}}]*+{_COPYRIGHT}|[^\p{{L}}\p{{N}}\n©(]*+"
    rf"(?:©|\(c\) *\d{{4}}|{_COPYRIGHT}.*?(?:©|\(c\)|\d{{4}}|[<\[{{]y)))"
    r"(?:(?s:.{0,160}?)(?=everyone\W+is\W+permitted)"
    r"|.*?(?=$|permission\s+(?:is|to)\s|redistribution\s+and\s|(?:licen[cs]ed|released) under ))"
    r"(?:\R[^\p{L}\p{N}]*+all rights reserved[^\p{L}\p{N}\n]*$)?"
)
# Match a clause number or letter regardless of line wrapping, but not a version number.
_LIST_MARKER = (
    r"(\s)\(?(?:\d|[a-h]|i{1,3})[.)](?=\s)(?<!\bv(?:ersion|\.)?[\s#*/]{1,12}\d[.)])"
)
# Strip the article "a" along with whitespace, or "a GPL" would match "AGPL".
_IGNORED_TEXT = r"[^\p{L}\p{N}\n]+|a(?<![\p{L}\p{N}]a)(?![\p{L}\p{N}])"
# Replacements for clauses that name the copyright holder and for the optional appendix, applied after
# whitespace is stripped. Licences that contain these clauses also contain "in no event".
_LIABILITY_DISCLAIMER = "innoevent"
_CLAUSE_REPLACEMENTS = {
    "(?:neitherthename.{1,150}?may|thenames?of.{1,150}?maynot)beusedtoendorse": "nameendorse",
    "softwareisprovidedby.{1,100}?asis": "softwareisprovidedasis",
    "innoeventshall.{1,100}?beliable": "innoeventshallbeliable",
    "endoftermsandconditions(?:(?:appendix)?howtoapply.{1,2500})?$": "",
}


def canonical_digest(text: Column | str) -> Column:
    """Return the hex SHA-256 digest of the normalized text.

    Normalization ignores case, punctuation, whitespace, comment markers, copyright lines, clause
    numbering, the word "a", variants in ``EQUIVALENT_SPELLINGS``, names in the endorsement and
    liability clauses, and an appendix on how to apply the terms. Null is treated as empty text.
    """
    return _digest(_canonical_lines(text))


def get_license_digests(known: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``license_id`` and hex ``digest`` in a catalog.

    Each row provides a ``text`` or its precomputed ``canonical_digest`` in an optional ``digest``
    column. Rows with a null id or an empty normalized text are dropped.
    """
    precomputed_digest = lower("digest") if "digest" in known.columns else lit(None)
    return (
        known.filter("license_id IS NOT NULL")
        .select(
            "license_id",
            coalesce(precomputed_digest, canonical_digest("text")).alias("digest"),
        )
        .filter(col("digest") != canonical_digest(lit("")))
        .distinct()
    )


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Detect licences, returning one row per input row with only ``doc_id`` and these columns.

    - ``digest``: the ``canonical_digest`` of the full text.
    - ``text_license``: the licence matching the full text, or null. If several match, the lowest id.
    - ``licenses``: all licences matching the full text or a whole paragraph or line, sorted.
    - ``has_license``: whether any licence matched.

    ``known`` is a catalog as accepted by ``get_license_digests`` and defaults to the built-in one.
    Matching is exact: a text with a changed word, or a licence named mid-sentence, does not match.
    Texts that are null or empty after normalization match nothing.
    """
    known = load_builtin_licenses(docs.sparkSession) if known is None else known
    known_digests = materialize(
        get_license_digests(known).withColumn("digest", unhex("digest"))
    )
    passage_digests = inline(let(_canonical_lines("text"), _passage_digests))
    passages = docs.select("doc_id", document_key().alias("document"), passage_digests)
    is_full_text = col("is_entire")
    matches = (
        lookup_join(passages, known_digests, "digest", spread="document", how="left")
        .filter(is_full_text | col("license_id").isNotNull())
        .groupBy("document", "doc_id")
        .agg(
            lower(F.hex(F.max(when(is_full_text, col("digest"))))).alias("digest"),
            count_if(is_full_text).alias("entire_matches"),
            collect_set(when(is_full_text, col("license_id"))).alias("text_licenses"),
            sort_array(collect_set("license_id")).alias("licenses"),
        )
    )
    input_row_count = expr("int(entire_matches div greatest(size(text_licenses), 1))")
    return matches.select(
        explode(array_repeat("doc_id", input_row_count)).alias("doc_id"),
        "digest",
        array_min("text_licenses").alias("text_license"),
        "licenses",
        (size("licenses") > 0).alias("has_license"),
    )


def _canonical_lines(text: Column | str) -> Column:
    """Normalize text to the letters and digits used for matching, preserving newlines."""
    text = regexp_replace(lower(null_to_empty(text)), _COPYRIGHT_LINE, "")
    text = regexp_replace(concat(lit("\n"), text), _LIST_MARKER, "$1")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, _IGNORED_TEXT, "")


def _digest(lines: Column) -> Column:
    def normalize_clauses(text: Column) -> Column:
        normalized = text
        for pattern, replacement in _CLAUSE_REPLACEMENTS.items():
            normalized = regexp_replace(normalized, pattern, replacement)
        return when(text.contains(_LIABILITY_DISCLAIMER), normalized).otherwise(text)

    return sha2(let(replace(lines, lit("\n")), normalize_clauses), 256)


def _passage_digests(lines: Column) -> Column:
    """Return the digests of the full text and of its distinct paragraphs and lines."""

    def hash_passage(text: Column, is_full_text: bool) -> Column:
        digest = unhex(_digest(text))
        return struct(lit(is_full_text).alias("is_entire"), digest.alias("digest"))

    passages = array_union(split(lines, "\n\n+"), split(lines, "\n"))
    passages = array_except(passages, array(lit(""), lines))
    return array_append(
        transform(passages, lambda x: hash_passage(x, False)), hash_passage(lines, True)
    )
