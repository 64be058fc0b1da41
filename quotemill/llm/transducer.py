"""Byte-level BPE encoding and decoding as streaming transducers with constant-size state.

A change at the end of a text can only affect tokens within a distance determined by the merge list
(Berglund and van der Merwe 2023). Tokens that end further back are stable and can be emitted.
"""

import codecs
import json
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from heapq import heappop, heappush
from itertools import pairwise, permutations, repeat

import regex

# Letters and digits added after Unicode 16.0. Tokenizer files are interpreted with that version,
# which classifies these code points as neither.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EEE 11B0A 11DB0-11DF1 1246F 12475-1247F 12550-12686
    16EA0-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
"""
_AFTER_UNICODE_16_ESCAPED = re.sub(
    r"\s*(\w+)\s*", lambda match: rf"\U{match[1]:0>8}", _AFTER_UNICODE_16
)
_LETTER = rf"[a-zA-Z[\p{{L}}--[{_AFTER_UNICODE_16_ESCAPED}]]]"
_DIGIT = rf"[\p{{N}}--[{_AFTER_UNICODE_16_ESCAPED}]]"
# Byte-level BPE pre-tokenization pattern. Merges never cross a pre-token boundary.
_PRETOKEN_PATTERN = regex.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?{_LETTER}+| ?{_DIGIT}+| ?[^\s{_LETTER}{_DIGIT}]+|\s+(?!\S)|\s+",
    regex.VERSION1,
)
# Maximum number of characters the pattern inspects past the end of a pre-token.
_PRETOKEN_LOOKAHEAD = 2
# Bytes that map to themselves in a vocabulary file. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CACHED_PIECES, _CACHED_PIECE_CHARS = 1 << 19, 32
_NO_MERGE = 1 << 29
# Up to this length, a linear scan of all pairs per merge is faster than maintaining a heap.
_SCANNED_BYTES = 48
# Each step discards the merges in its lookahead, so amortize that cost over several windows.
_WINDOWS_PER_STEP = 8


def compute_lookahead_bytes(merges: Sequence[Sequence[str]]) -> int:
    """Return how many bytes must follow a token before further input can no longer change it.

    Merges apply in rank order. Unseen input can merge with the last stable token, which moves the
    stable boundary back past that token. A later merge can move it again only if its right operand
    was built from that token. The result is the byte length of the longest such chain.
    """
    left_operands: dict[str, str] = {}
    chain_lengths: dict[str, int] = {}
    for left, right in merges:
        if left + right in left_operands or any(
            x[1:] and x not in left_operands for x in (left, right)
        ):
            raise ValueError(
                f"the merge {left!r} + {right!r} is repeated or before its parts"
            )
        longest_chain, prefix = 0, right
        while prefix:
            longest_chain = max(longest_chain, chain_lengths.get(prefix, 0))
            prefix = left_operands.get(prefix)
        chain_lengths[left] = max(chain_lengths.get(left, 0), len(left) + longest_chain)
        left_operands[left + right] = left
    return max(chain_lengths.values(), default=0)


class Vocabulary:
    """A parsed ``tokenizer.json`` for plain byte-level BPE. Other tokenizer types are rejected.

    Truncation, padding and special token templates are ignored.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _check_supported(config)
        token_to_id = config["model"]["vocab"]
        merges = [
            x.split(" ") if isinstance(x, str) else x for x in config["model"]["merges"]
        ]
        unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_to_char = {byte: chr(byte) for byte in _PRINTABLE_BYTES}
        byte_to_char |= {
            byte: chr(0x100 + index) for index, byte in enumerate(unprintable_bytes)
        }
        char_to_byte = {char: byte for byte, char in byte_to_char.items()}

        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.spellings = {
            token_id: (
                token.encode()
                if token in self.specials
                else bytes(map(char_to_byte.get, token))
            )
            for token, token_id in (token_to_id | self.specials).items()
        }
        self.lookahead = compute_lookahead_bytes(merges)
        # A window of this size always starts with a stable token.
        self.window = self.lookahead + max(
            self.lookahead, *map(len, self.spellings.values())
        )
        self._byte_ids = [token_to_id[byte_to_char[byte]] for byte in range(256)]
        self._ranks = {
            (token_to_id[left], token_to_id[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [token_to_id[left + right] for left, right in merges]

    def merge(self, data: bytes) -> list[int]:
        """Return the token ids for ``data``, applying merges in rank order, then left to right."""
        return (
            self._merge_by_scan if len(data) <= _SCANNED_BYTES else self._merge_by_heap
        )(data)

    def stable_tokens(self, data: bytes, final: bool) -> tuple[list[int], bytes]:
        """Encode a pre-token prefix with a sliding window; return stable ids and remaining bytes.

        ``final`` marks the end of the pre-token, which makes all its tokens stable.
        """
        stable_ids, start = [], 0
        while len(data) - start > self.window:
            chunk = data[start : start + _WINDOWS_PER_STEP * self.window]
            stable_end = start + len(chunk) - self.lookahead
            for token_id in self.merge(chunk):
                if (end := start + len(self.spellings[token_id])) > stable_end:
                    break
                stable_ids.append(token_id)
                start = end
        return (
            (stable_ids + self.merge(data[start:]), b"")
            if final
            else (stable_ids, data[start:])
        )

    def _merge_by_scan(self, data: bytes) -> list[int]:
        get_rank = self._ranks.get
        ids = [self._byte_ids[byte] for byte in data]
        ranks = list(map(get_rank, pairwise(ids), repeat(_NO_MERGE)))
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            del ranks[pos], ids[pos]
            ids[pos] = merged_id = self._merged[min_rank]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], merged_id), _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged_id, ids[pos + 1]), _NO_MERGE)
        return ids

    def _merge_by_heap(self, data: bytes) -> list[int]:
        """Apply merges from a min-heap, skipping stale entries. Tokens are indexed by offset."""
        get_rank, size = self._ranks.get, len(data)
        # The trailing None is a sentinel for both ends, since index -1 wraps around to it.
        ids = [*map(self._byte_ids.__getitem__, data), None]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [*map(get_rank, pairwise(ids)), None]
        heap = sorted(
            rank * size + i for i, rank in enumerate(ranks) if rank is not None
        )
        while heap:
            rank, pos = divmod(heappop(heap), size)
            if ranks[pos] != rank:
                continue
            left, removed_pos = prev_pos[pos], next_pos[pos]
            ids[removed_pos] = ranks[removed_pos] = None
            ids[pos] = merged_id = self._merged[rank]
            next_pos[pos] = right = next_pos[removed_pos]
            prev_pos[right] = pos
            ranks[left], ranks[pos] = get_rank((ids[left], merged_id)), get_rank(
                (merged_id, ids[right])
            )
            for changed_pos in (left, pos):
                if ranks[changed_pos] is not None:
                    heappush(heap, ranks[changed_pos] * size + changed_pos)
        return [token_id for token_id in ids if token_id is not None]


class Encoder:
    """Incrementally encodes arbitrary text chunks into token ids packed as native 32-bit integers.

    Between chunks it buffers a possible special token prefix, the last few characters, and one
    window of bytes. It can be reused after the final chunk of a text.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._special = re.compile(
            f"({'|'.join(map(re.escape, vocabulary.specials)) or '(?!)'})"
        )
        self._longest_special = max(map(len, vocabulary.specials), default=1)
        self._known = _PretokenCache(
            lambda pretoken: vocabulary.stable_tokens(pretoken.encode(), True)[0]
        )
        self._maybe_special = self._unsettled = ""
        self._open_piece = b""

    @property
    def held(self) -> int:
        """Number of buffered characters and bytes not yet emitted as tokens."""
        return len(self._maybe_special) + len(self._unsettled) + len(self._open_piece)

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Encode ``chunk`` and return the newly stable tokens. ``final`` flushes the buffers."""
        *segments, tail = self._special.split(self._maybe_special + chunk)
        emitted = [
            self._feed_plain(text, final=True)
            + _pack_token_ids([self._vocabulary.specials[special]])
            for text, special in zip(segments[::2], segments[1::2])
        ]
        safe_end = len(tail) if final else max(0, len(tail) - self._longest_special + 1)
        self._maybe_special = tail[safe_end:]
        return b"".join([*emitted, self._feed_plain(tail[:safe_end], final)])

    def _feed_plain(self, chunk: str, final: bool) -> bytes:
        pretokens = _PRETOKEN_PATTERN.findall(self._unsettled + chunk, concurrent=False)
        pending: list[str] = []
        while not final and pretokens and sum(map(len, pending)) < _PRETOKEN_LOOKAHEAD:
            pending.insert(0, pretokens.pop())
        emitted = (
            self._extend(pretokens.pop(0), final=True)
            if self._open_piece and pretokens
            else b""
        )
        emitted += b"".join(map(self._known.__getitem__, pretokens))
        if (
            pending
            and len(pending[0]) > self._vocabulary.window + 2 * _PRETOKEN_LOOKAHEAD
        ):
            # The buffered tail of a long run matches as the same pre-token type and continues it.
            emitted += self._extend(pending[0][:-_PRETOKEN_LOOKAHEAD], final=False)
            pending[0] = pending[0][-_PRETOKEN_LOOKAHEAD:]
        self._unsettled = "".join(pending)
        return emitted

    def _extend(self, text: str, final: bool) -> bytes:
        data = self._open_piece + text.encode()
        stable_ids, self._open_piece = self._vocabulary.stable_tokens(data, final)
        return _pack_token_ids(stable_ids)


class Decoder:
    """Incrementally decodes token ids into text, buffering at most one incomplete character.

    Invalid UTF-8 is replaced with U+FFFD. Null and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._spelling_of = vocabulary.spellings.get
        self._unfinished = b""

    def feed(self, ids: Iterable[int | None], final: bool = False) -> str:
        """Decode ``ids`` and return the completed characters. ``final`` flushes the buffer."""
        data = self._unfinished + b"".join(map(self._spelling_of, ids, repeat(b"")))
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        return text


class _PretokenCache(dict):
    """Cache of packed token ids for short pre-tokens, cleared when full."""

    def __init__(self, tokenize: Callable[[str], list[int]]):
        self._tokens_of = tokenize

    def __missing__(self, pretoken: str) -> bytes:
        packed_ids = _pack_token_ids(self._tokens_of(pretoken))
        if len(pretoken) <= _CACHED_PIECE_CHARS:
            if len(self) >= _CACHED_PIECES:
                self.clear()
            self[pretoken] = packed_ids
        return packed_ids


def _pack_token_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type", "BPE") != "BPE"
        or any(map(model.get, unsupported_options))
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or any(
            token["content"] in other["content"]
            for token, other in permutations(added_tokens, 2)
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
