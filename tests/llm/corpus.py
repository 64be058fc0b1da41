"""Small synthetic corpora for the tests."""

import random

from quotemill.llm.queries import DOCUMENTS_SCHEMA
from tests.support import create_dataframe

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mu sa ne lo pi ta ku ro mi".split(),
    "bb": "sch ei ung ver lich über keit ach ter gen".split(),
    "cc": "да ни ко ру сте во ли мир то жа".split(),
}
# Names that collide with operators' output and temporary columns, plus some that need escaping.
CONFLICTING_COLUMNS = [
    *"key lot size copies target kept score fingerprint document chunk hash body first".split(),
    *"others weight token_ids decoded digest place epoch removed_lines N_WORDS".split(),
    *("_result0", "_document0", "_place0", "a.b", "c`d"),
]


def make_sentence(rng: random.Random, num_words: int = 12, lang: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def make_prose(
    seed: object, lines: int = 8, lang: str = "aa", per_line: int = 2
) -> str:
    rng = random.Random(f"{lang}{seed}")
    return "\n".join(
        " ".join(make_sentence(rng, lang=lang) for _ in range(per_line))
        for _ in range(lines)
    )


def documents(spark, texts):
    """Build a multi-partition documents DataFrame from texts or (id, text, lang, source) tuples."""
    rows = [
        x if isinstance(x, tuple) else (n, x, "aa", "web") for n, x in enumerate(texts)
    ]
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return create_dataframe(spark, DOCUMENTS_SCHEMA, rows_with_length).repartition(
        3, "doc_id"
    )


def collect_by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, and duplicate rows/IDs."""
    return [
        (1, None, "aa", "web"),
        (2, "", "aa", "web"),
        (3, " \n\t\r\n", None, None),
        (4, "one", "aa", ""),
        (5, make_prose(5), "aa", None),
        (5, make_prose(5), "aa", None),
        (6, make_prose(6, lang="bb"), "bb", "web"),
        (6, make_prose(7), None, "books"),
        (None, make_prose(8, lang="cc"), "cc", "web"),
        (None, None, None, None),
        (-(2**63), "😀 \x00 İ x y <|endoftext|> 12 &&", "aa", "web"),
        (2**63 - 1, make_prose(9, lines=4000), "aa", "books"),
        (10, "x" * 20_000, "aa", "web"),
    ]
