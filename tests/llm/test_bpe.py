import json
import os
import random
from array import array
from hashlib import sha256
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from quotemill.llm import queries, transducer
from quotemill.llm.bpe import DEFAULT_TOKENIZER, decode_tokens, encode_texts
from quotemill.llm.transducer import (
    Decoder,
    Encoder,
    Vocabulary,
    compute_lookahead_bytes,
)
from tests.llm.corpus import collect_by_id, documents, edge_case_rows
from tests.support import create_dataframe

FRAGMENTS = [
    *"ab'srelv1 \n\t.=é語😀 \x1c\x85",
    "  ",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
    "'ll",
]


def read_tokenizer_file(filename: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_file())


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(read_tokenizer_file())


def encode_in_chunks(
    encoder: Encoder, text: str, chunk_size: int
) -> tuple[list[int], int]:
    """Encode ``text`` in chunks and return the token IDs and the encoder's peak buffer size."""
    tokens, max_buffered = array("i"), 0
    for start in range(0, len(text), chunk_size):
        tokens.frombytes(encoder.feed(text[start : start + chunk_size]))
        max_buffered = max(max_buffered, encoder.held)
    tokens.frombytes(encoder.feed("", final=True))
    return tokens.tolist(), max_buffered


def test_encoding_matches_reference_for_any_chunk_size(library, vocabulary):
    rng = random.Random(1)
    encoder = Encoder(vocabulary)
    for _ in range(1500):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40)))
        expected = library.encode(text, add_special_tokens=False).ids
        assert (
            encode_in_chunks(encoder, text, rng.choice([1, 2, 3, 7, 1000]))[0]
            == expected
        )


@pytest.mark.parametrize(
    "alphabet", ["a", "thein", "0123456789", " ", " \n", "=-'", "語日é"]
)
def test_long_pretokens_use_bounded_memory(library, vocabulary, alphabet):
    text = "x " + "".join(random.Random(1).choices(alphabet, k=12_000)) + "s end"
    for chunk_size in (13, 700, len(text)):
        tokens, max_buffered = encode_in_chunks(Encoder(vocabulary), text, chunk_size)
        assert tokens == library.encode(text, add_special_tokens=False).ids
        assert max_buffered < 2 * vocabulary.window + 20


def test_lookahead_covers_cascading_merge_changes():
    # Appending "e" to "abcd" turns (ab)(cd) into a(bc)(de).
    assert (
        compute_lookahead_bytes([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]) == 4
    )
    assert (
        compute_lookahead_bytes([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")]) == 1
    )
    with pytest.raises(ValueError, match="before its parts"):
        compute_lookahead_bytes([("ab", "c"), ("a", "b")])


def test_lookahead_is_sufficient_for_random_merge_lists():
    rng = random.Random(1)
    config = json.loads(read_tokenizer_file()) | {"added_tokens": []}
    base_tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    for _ in range(150):
        merges = {}
        while len(merges) < 9:
            pair = rng.choices([*"aabbcc", *merges], k=2)
            merges.setdefault("".join(pair), pair)
        token_to_id = {
            token: token_id for token_id, token in enumerate([*base_tokens, *merges])
        }
        config["model"] |= {"vocab": token_to_id, "merges": list(merges.values())}
        config_json = json.dumps(config)
        text = "".join(rng.choices("abc", k=800))
        encoder = Encoder(Vocabulary(config_json))
        expected = Tokenizer.from_str(config_json).encode(text)
        for chunk_size in (5, len(text)):
            assert encode_in_chunks(encoder, text, chunk_size)[0] == expected.ids


def test_pretokenizer_character_classes_match_reference(library):
    for start in [*range(0, 0xD800, 256), *range(0xE000, 0x34000, 256)]:
        text = "".join(
            f"a{char}1{char}!{char}" for char in map(chr, range(start, start + 256))
        )
        expected = [
            end - begin
            for _, (begin, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert (
            list(map(len, transducer._PRETOKEN_PATTERN.findall(text))) == expected
        ), hex(start)


def test_decoding_matches_reference_for_arbitrary_ids(library, vocabulary):
    rng = random.Random(1)
    decoder = Decoder(vocabulary)
    for _ in range(1000):
        ids = rng.choices(
            [*range(94, 256), 50256, 60000, 447, 47249], k=rng.randint(0, 12)
        )
        text = "".join(decoder.feed([token_id]) for token_id in ids) + decoder.feed(
            [], final=True
        )
        assert text == library.decode(ids, skip_special_tokens=False)


def test_edge_case_texts_round_trip(spark, library, vocabulary):
    encoded_df = encode_texts(documents(spark, edge_case_rows()), vocabulary)
    for row in decode_tokens(encoded_df, vocabulary).collect():
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_null_arrays_and_invalid_ids_decode_to_empty_strings(spark, vocabulary):
    df = create_dataframe(
        spark, "token_ids array<int>", [(None,), ([],), ([64, None, -1, 65],)]
    )
    assert [row.decoded for row in decode_tokens(df, vocabulary).collect()] == [
        "",
        "",
        "ab",
    ]


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(read_tokenizer_file("word_bpe_49k.json"))


def test_round_trip_query_matches_reference(spark, data_root, library):
    data_dir = str(data_root / "sf0.001")
    result = collect_by_id(queries.token_round_trips(spark, data_dir))
    for doc_id, row in collect_by_id(queries.read_documents(spark, data_dir)).items():
        ids = library.encode(row.text, add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        assert result[doc_id] == (
            doc_id,
            len(ids),
            *(sha256(x.encode()).hexdigest() for x in texts),
        )
