"""Tokenize documents and split them into pieces that fit a training sequence."""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from wreckon.llm import arrays, vocabularies
from wreckon.llm.frames import append_computed_columns, columns_except

_CHUNKS_DDL = "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"

# Detects whitespace-sensitive tokenizers, which encode this text differently word by word.
_SPACING_PROBE = " One  two,\tthree's\n\n4 56 . , \u0301é\r\x0b\x0cend "

_WORDS_PER_CALL = 512


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize documents and return one row per piece, keeping all input columns except ``text``.

    Each text is encoded with a ``tokenizers`` file, without adding special tokens, and terminated
    with ``eos_token_id``. A null or empty text yields only that token. Documents longer than
    ``capacity`` are split into full-length pieces and a remainder. Adds ``piece`` (zero-based
    index), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32),
    replacing input columns with those names. Duplicate rows produce duplicate pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_broadcast = vocabularies.broadcast_tokenizer_file(
        docs.sparkSession, tokenizer_path
    )

    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        encoder = arrays.resident(TextEncoder, tokenizer_broadcast.value)
        return [_chunk_token_ids(encoder(texts), capacity, eos_token_id)]

    chunked_df = append_computed_columns(docs, tokenize_batch, _CHUNKS_DDL)
    passthrough_columns = columns_except(
        chunked_df, "text", "pieces", "piece", "start", "length", "ids"
    )
    return chunked_df.select(*passthrough_columns, inline("pieces"))


class TextEncoder:
    """Encode texts as token ids, caching the ids per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: bytes):
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = partial(tokenizer.encode, add_special_tokens=False)
        self._known_words = arrays.BatchCache(self._encode_words, capacity=1_000_000)
        probe = pa.array([_SPACING_PROBE])
        self._ignores_spacing = self._word_by_word(probe) == self._text_by_text(probe)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        return (
            self._word_by_word(texts)
            if self._ignores_spacing
            else self._text_by_text(texts)
        )

    def _text_by_text(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._encode(text.as_py()).ids for text in texts], pa.list_(pa.int32())
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        offsets = arrays.sizes_to_offsets(arrays.get_sizes(words))
        return arrays.join_lists(self._known_words(words.flatten()), offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = []
        token_counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._encode(batch, is_pretokenized=True)
            word_indices = np.array(encoding.word_ids, np.int64)
            token_counts[start : start + len(batch)] = np.bincount(
                word_indices, minlength=len(batch)
            )
            ids.append(encoding.ids)
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        return arrays.as_lists(flat_ids, arrays.sizes_to_offsets(token_counts))


def _chunk_token_ids(ids: pa.Array, capacity: int, eos_token_id: int) -> pa.Array:
    token_counts = arrays.get_sizes(ids)
    ids_with_eos = np.insert(
        ids.flatten().to_numpy(), np.cumsum(token_counts), eos_token_id
    )
    piece_counts = token_counts // capacity + 1
    doc_indices, piece_indices = arrays.expand_runs(piece_counts)
    lengths = np.minimum(
        token_counts[doc_indices] + 1 - piece_indices * capacity, capacity
    )
    packed_ids = arrays.pack_little_endian(
        arrays.as_lists(ids_with_eos, arrays.sizes_to_offsets(lengths))
    )
    fields = {
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "length": lengths,
        "ids": packed_ids,
    }
    return arrays.as_lists(
        pa.record_batch(fields).to_struct_array(), arrays.sizes_to_offsets(piece_counts)
    )
