import random

import numpy as np
import pytest
import xxhash

from quotemill.llm.minhash import MinHash, add_fingerprints
from quotemill.llm.shingles import shingle_hashes
from tests.llm.corpus import collect_by_id, documents, make_prose
from tests.support import create_dataframe


def jaccard(left: str, right: str) -> float:
    left_shingles, right_shingles = (
        set(zip(*(text.split()[n:] for n in range(5)))) for text in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def estimate_similarities(spark, pairs, minhash: MinHash) -> np.ndarray:
    df = create_dataframe(spark, "a string, b string", pairs)
    df = df.select(minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b")))
    return np.array([similarity for (similarity,) in df.collect()])


@pytest.mark.parametrize("bits", [1, 4, 8])
@pytest.mark.parametrize("length", [12, 3000])
def test_similarity_estimate_is_unbiased_for_sparse_and_full_bins(spark, bits, length):
    rng, pairs = random.Random(length), []
    for _ in range(150):
        words = [str(rng.getrandbits(40)) for _ in range(2 * length)]
        shift = rng.randint(1, length // 3)
        pairs.append(
            (" ".join(words[:length]), " ".join(words[shift : shift + length]))
        )
    errors = estimate_similarities(spark, pairs, MinHash(bits=bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.045


def test_unrelated_short_texts_have_low_similarity(spark):
    pairs = [(f"left{n}", f"right{n}") for n in range(300)] + [("", "word")]
    assert estimate_similarities(spark, pairs, MinHash()).max() < 0.06


def test_similarity_ignores_case_and_whitespace_and_treats_null_as_blank(spark):
    pairs = [
        ("A b c d e f", " a\tb c\n\nd e F "),
        (None, " \n"),
        (make_prose(1), make_prose(1)),
    ]
    assert estimate_similarities(spark, pairs, MinHash()).tolist() == [1.0] * 3


def test_long_texts_are_not_truncated(spark):
    shared_prefix = make_prose(1, 3000)
    pair = shared_prefix, f"{shared_prefix} {make_prose(2, 3000)}"
    assert estimate_similarities(spark, [pair], MinHash())[0] == pytest.approx(
        0.5, abs=0.08
    )


def test_fingerprints_are_bit_packed_and_similarity_propagates_nulls(spark):
    minhash = MinHash(bins=64, bits=2)
    fingerprints_df = add_fingerprints(documents(spark, [make_prose(1)]), minhash)
    assert len(collect_by_id(fingerprints_df)[0].fingerprint) == 16
    null_pair_df = fingerprints_df.selectExpr("fingerprint", "binary(NULL) AS other")
    assert (
        null_pair_df.select(minhash.likeness("fingerprint", "other")).first()[0] is None
    )


def test_shingles_span_block_boundaries():
    text = make_prose(1, 4000).encode()
    words = text.lower().split()
    shingles = (b" ".join(words[n : n + 5]) for n in range(len(words) - 4))
    expected = [xxhash.xxh64_intdigest(shingle, 7) for shingle in shingles]
    blocks = list(shingle_hashes(text, 5, 7))
    assert len(blocks) > 1 and np.concatenate(blocks).tolist() == expected


@pytest.mark.parametrize("settings", [{"bits": 3}, {"bins": 100}, {"shingle_words": 0}])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
