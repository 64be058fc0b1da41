"""Word shingle hashing shared by MinHash and SimHash."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import xxhash

# Extend each block to the end of its last word so that words are never split.
_BLOCK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def shingle_hashes(text: bytes, shingle_words: int, seed: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hash of every word shingle, including duplicates, in bounded-size batches.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined with single spaces. A text
    with fewer than ``shingle_words`` words is a single shingle, and a text with no words has none.
    """
    word_buffer: list[bytes] = []
    is_short = True
    for block in _BLOCK_PATTERN.finditer(text):
        word_buffer += block[0].lower().split()
        if (num_shingles := len(word_buffer) - shingle_words + 1) > 0:
            shingles = map(
                b" ".join,
                zip(*(word_buffer[offset:] for offset in range(shingle_words))),
            )
            hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
            yield np.fromiter(hashes, np.uint64, num_shingles)
            word_buffer, is_short = word_buffer[num_shingles:], False
    if is_short and word_buffer:
        yield np.array(
            [xxhash.xxh64_intdigest(b" ".join(word_buffer), seed)], np.uint64
        )
