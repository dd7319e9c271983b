"""Byte-level BPE encoding and decoding of a corpus.

Text is split into pre-tokens by :mod:`wreckon.llm.pretokenizer`. A worker merges each distinct
pre-token once and stores the result in a bounded cache. Only the vocabulary is broadcast, and no
shuffle is needed.

``ranks_path`` points to a file with one token per line: its bytes in base64, a space and its rank.
Special tokens are not supported, so their strings are treated as ordinary text. All operators
process rows independently, and output columns replace input columns of the same name.
"""

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wreckon.llm import arrays, pretokenizer, vocabularies
from wreckon.llm.frames import append_computed_columns
from wreckon.llm.merging import BpeMerger


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Append token ``ids`` and ``offsets``, each token's starting byte offset in ``text``.

    Any range of ids decodes to the bytes between its offsets. Null or empty text has no tokens.
    """
    ranks = vocabularies.broadcast_tokenizer_file(docs.sparkSession, ranks_path)

    def kernel(texts: pa.Array) -> list[pa.Array]:
        codec = arrays.resident(Codec, ranks.value)
        ids = codec.encode(texts)
        return [ids, codec.offsets(ids)]

    return append_computed_columns(docs, kernel, "ids array<int>, offsets array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` and append the resulting bytes as ``decoded``.

    The output is binary because a range of tokens may end mid-character. A null list decodes to
    empty bytes; a list containing a null or unknown id decodes to null.
    """
    ranks = vocabularies.broadcast_tokenizer_file(encoded.sparkSession, ranks_path)

    def kernel(ids: pa.Array) -> list[pa.Array]:
        return [arrays.resident(Codec, ranks.value).decode(ids)]

    return append_computed_columns(encoded, kernel, "decoded binary", "ids")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode in one pass, so that stored tokens can be verified as lossless.

    Appends ``packed_ids``, the ids as little-endian unsigned 32-bit integers, and ``decoded``.
    Both are empty for null or empty text.
    """
    ranks = vocabularies.broadcast_tokenizer_file(docs.sparkSession, ranks_path)

    def kernel(texts: pa.Array) -> list[pa.Array]:
        codec = arrays.resident(Codec, ranks.value)
        ids = codec.encode(texts)
        return [arrays.pack_little_endian(ids), codec.decode(ids)]

    return append_computed_columns(docs, kernel, "packed_ids binary, decoded binary")


class Codec:
    """A BPE encoder and decoder for Arrow arrays, built from the contents of a rank file."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, filter(None, rank_file.splitlines()))
        merger = BpeMerger(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )
        self._tokens = merger.tokens
        self._merge = arrays.BatchCache(merger)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pretokens, offsets = pretokenizer.split(texts)
        return arrays.join_lists(self._merge(pretokens), offsets)

    def offsets(self, ids: pa.Array) -> pa.Array:
        """Return the starting byte offset of each token, for each list of ids."""
        sizes = arrays.get_sizes(ids)
        bounds = arrays.sizes_to_offsets(sizes)
        starts = arrays.sizes_to_offsets(
            arrays.get_sizes(self._tokens)[ids.flatten().to_numpy()]
        )
        return arrays.as_lists(
            starts[:-1] - np.repeat(starts[bounds[:-1]], sizes), bounds
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        tokens = arrays.as_lists(
            self._tokens.take(valid_ids), arrays.sizes_to_offsets(arrays.get_sizes(ids))
        )
        return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))
