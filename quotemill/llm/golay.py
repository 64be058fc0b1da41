"""Bucket keys that guarantee a collision for 64-bit fingerprints within Hamming distance 3.

The binary Golay code is perfect: every 23-bit word lies within three bits of exactly one of its
4,096 codewords. Decoding a word and its 23 one-bit neighbours gives one or six *nearby* codewords.
Two words that differ in up to two bits share a neighbour, and therefore a nearby codeword.

A fingerprint is split into three segments. By the pigeonhole principle, three bit errors either

- leave one segment unchanged while the next segment has at most two. The keys for this case pair
  each exact segment with each nearby codeword of the next; or
- occur once in each segment. The keys for this case are triples of one nearby codeword per
  segment. Of two words one bit apart, one has odd parity, so only odd words need all their nearby
  codewords and even words just their own. Since all three parities flip, these keys also encode
  which parities are equal.

This yields about 47 keys per fingerprint. One in several million unrelated pairs shares a key.
"""

import numpy as np

MAX_DISTANCE = 3

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_MAX_NEARBY_CODEWORDS = 6
_ABSENT = -1
# The bit offset and width of each segment. Segments are zero-padded to the word length.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


class GolayKeys:
    """A bucket key generator backed by precomputed syndrome decoding tables."""

    def __init__(self) -> None:
        flip_masks = np.array([0, *(1 << bit for bit in range(_WORD_BITS))])
        error_patterns = np.unique(
            flip_masks[:, None, None] ^ flip_masks[:, None] ^ flip_masks
        )
        error_by_syndrome = error_patterns[
            np.argsort(_compute_syndromes(error_patterns))
        ]
        # Per syndrome: XOR masks mapping a word's top bits to each nearby index, its own codeword first.
        self._corrections = np.full(
            (len(error_patterns), _MAX_NEARBY_CODEWORDS), _ABSENT
        )
        neighbours = np.arange(len(error_patterns))[:, None] ^ _compute_syndromes(
            flip_masks
        )
        for syndrome, masks in enumerate(
            (flip_masks ^ error_by_syndrome[neighbours]) >> _CHECK_BITS
        ):
            distinct_masks = list(dict.fromkeys(masks.tolist()))
            self._corrections[syndrome, : len(distinct_masks)] = distinct_masks

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return six nearby codeword indices per word, its own first, padded with -1."""
        corrections = self._corrections[_compute_syndromes(words)]
        indices = (words >> _CHECK_BITS)[:, None] ^ corrections
        return np.where(corrections == _ABSENT, _ABSENT, indices)

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all bucket keys for the signed 64-bit fingerprints, and each key's fingerprint."""
        segments = [
            fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
        ]
        nearby = [self.nearby(segment) for segment in segments]
        # An absent index is negative, which makes every key built from it negative too.
        families = [
            segment[:, None] << _INDEX_BITS | next_indices
            for segment, next_indices in zip(segments, [*nearby[1:], nearby[0]])
        ]
        parities = [
            np.bitwise_count(segment).astype(np.int64) % 2 for segment in segments
        ]
        triples = ((parities[0] ^ parities[1]) << 1 | parities[0] ^ parities[2])[
            :, None
        ]
        for parity, indices in zip(parities, nearby):
            indices[parity == 0, 1:] = _ABSENT
            triples = np.hstack(
                [triples << _INDEX_BITS | index[:, None] for index in indices.T]
            )
        families.append(triples)
        keys = np.hstack(
            [family << 2 | family_id for family_id, family in enumerate(families)]
        )
        is_valid = keys >= 0
        return keys[is_valid], fingerprints.repeat(is_valid.sum(axis=1))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial over GF(2)."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> shift + _CHECK_BITS & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words
