"""Encode documents to BPE token ids and decode them back, without a shuffle."""

import os
from collections.abc import Callable, Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from quotemill.llm.columns import null_to_empty, with_struct_fields
from quotemill.llm.transducer import Decoder, Encoder, Vocabulary
from quotemill.llm.udfs import broadcast, slice_batches
from quotemill.sources.files import read_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_SIZE = 1 << 16
_TOKEN_IDS_FIELD = pa.field("token_ids", pa.list_(pa.int32()))
_DECODED_FIELD = pa.field("decoded", pa.string())


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Read a ``tokenizer.json`` from any file system that the session can access.

    Defaults to ``DEFAULT_TOKENIZER`` in the local directory given by ``TOKENIZER_DIR``.
    """
    if path is None:
        path = (
            f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
        )
    return Vocabulary(read_text(spark, path))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full ``text`` into ``token_ids``, which is empty for a null or empty text.

    No special tokens are added, but any that appear literally in a text are encoded to their ids.
    """
    return _apply_codec(
        docs, vocabulary, _Codec.encode, _text_as_binary(), _TOKEN_IDS_FIELD
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` column.

    A null or empty array decodes to the empty string. Null and unknown ids are skipped, and invalid
    UTF-8 sequences are replaced with U+FFFD.
    """
    ids = coalesce("token_ids", array())
    return _apply_codec(df, vocabulary, _Codec.decode, ids, _DECODED_FIELD)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens``, using a single Python worker per task."""
    return _apply_codec(
        docs,
        vocabulary,
        _Codec.round_trip,
        _text_as_binary(),
        _TOKEN_IDS_FIELD,
        _DECODED_FIELD,
    )


class _Codec:
    """A per-task streaming encoder and decoder that process each value in chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self._encoder = Encoder(vocabulary)
        self._decoder = Decoder(vocabulary)

    def encode(self, text: pa.Scalar) -> tuple[np.ndarray]:
        chunks = _iter_chunks(text.as_py().decode(errors="replace"))
        return (np.frombuffer(b"".join(starmap(self._encoder.feed, chunks)), np.int32),)

    def decode(self, ids: pa.Scalar) -> tuple[str]:
        return (self._spell(ids.values.drop_null().to_numpy()),)

    def round_trip(self, text: pa.Scalar) -> tuple[np.ndarray, str]:
        (ids,) = self.encode(text)
        return ids, self._spell(ids)

    def _spell(self, ids: np.ndarray) -> str:
        return "".join(
            self._decoder.feed(chunk.tolist(), is_final)
            for chunk, is_final in _iter_chunks(ids)
        )


def _apply_codec(
    df: DataFrame,
    vocabulary: Vocabulary,
    codec_method: Callable,
    input_col: Column,
    *output_fields: pa.Field,
) -> DataFrame:
    get_vocabulary = broadcast(df.sparkSession, vocabulary)
    return_type = pa.struct(output_fields)

    @arrow_udf(from_arrow_type(return_type))
    def run_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(get_vocabulary())
        for values in slice_batches(batches):
            yield pa.array(
                [codec_method(codec, value) for value in values], return_type
            )

    return with_struct_fields(df, run_codec(input_col))


def _text_as_binary() -> Column:
    return null_to_empty("text").cast("binary")


def _iter_chunks(sequence: str | np.ndarray) -> Iterator[tuple[str | np.ndarray, bool]]:
    for start in range(0, len(sequence), _CHUNK_SIZE):
        yield sequence[start : start + _CHUNK_SIZE], start + _CHUNK_SIZE >= len(
            sequence
        )
