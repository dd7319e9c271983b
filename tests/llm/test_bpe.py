"""Test byte-level BPE against the pre-tokenization regex and tiktoken."""

import base64
import hashlib
import struct
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
import tiktoken

from tests.llm.corpus import column, make_documents_df, generate_fuzz_texts
from tests.support import collect_by_key
from wreckon.errors import InputError
from wreckon.llm import bpe, pretokenizer, queries, vocabularies
from wreckon.llm.arrays import BatchCache, as_lists

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FUZZ_FRAGMENTS = [
    *"''  stmdlevrS1½é!\n\t\xa0\x1c\x00日😀́",
    "re",
    "ll",
    "   ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ranks_path():
    return vocabularies.resolve_tokenizer_path(queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def library(ranks_path):
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokenizer_matches_reference_regex():
    texts = generate_fuzz_texts(2, FUZZ_FRAGMENTS, 20_000, 14)
    pretokens, offsets = pretokenizer.split(pa.array(["skipped", *texts])[1:])
    actual = as_lists(pretokens.cast(pa.string()), offsets).to_pylist()
    assert actual == [regex.findall(PATTERN, text) for text in texts]


def test_token_ids_match_tiktoken_across_scripts_and_lengths(ranks_path, library):
    rng = Random(3)
    code_points = [
        code_point for code_point in range(0x32000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *generate_fuzz_texts(3, FUZZ_FRAGMENTS, 3000, 30),
        *("".join(map(chr, rng.choices(code_points, k=20))) for _ in range(3000)),
        *("".join(rng.choices("abet", k=length)) for length in range(90, 104)),
        "a" * 20_001,
        " " * 999,
        "=-" * 777,
        "日本語" * 500,
    ]
    codec = bpe.Codec(Path(ranks_path).read_bytes())
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_offsets_map_tokens_to_source_bytes(spark, ranks_path, library):
    texts = ["Olá, 世界!  it's", "", None, "second text"]
    decoded = collect_by_key(
        bpe.decode(bpe.encode(make_documents_df(spark, texts), ranks_path), ranks_path),
        "doc_id",
    )
    for row in decoded.values():
        text_bytes = (row["text"] or "").encode()
        token_bytes = [
            text_bytes[start:end]
            for start, end in zip(row["offsets"], [*row["offsets"][1:], None])
        ]
        assert (
            token_bytes == library.decode_tokens_bytes(row["ids"])
            and row["decoded"] == text_bytes
        )


def test_unknown_ids_decode_to_null(spark, ranks_path):
    id_lists = [[0], None, [], [0, None], [-1], [10**6]]
    encoded_df = spark.createDataFrame(
        [*enumerate(id_lists)], "doc_id long, ids array<int>"
    )
    assert column(bpe.decode(encoded_df, ranks_path), "decoded") == [
        b"!",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_missing_rank_file_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="not found"):
        bpe.encode(make_documents_df(spark, []), f"{tmp_path}/nothing")


def test_cache_computes_hot_key_once_and_stays_correct_after_eviction():
    computed_keys = []

    def to_upper(keys):
        computed_keys.extend(keys.to_pylist())
        return pc.utf8_upper(keys)

    cache = BatchCache(to_upper, capacity=20)
    rng = Random(4)
    for _ in range(100):
        keys = ["always", *(f"k{rng.randrange(60)}" for _ in range(6)), "always"]
        assert cache(pa.array(keys)).to_pylist() == [key.upper() for key in keys]
    assert computed_keys.count("always") == 1 and len(computed_keys) > 61


def test_query_hashes_token_ids_and_decoded_text(spark, supplied, library):
    digests = collect_by_key(queries.byte_token_digests(spark, supplied), "doc_id")
    for doc_id, doc in collect_by_key(
        queries.table(spark, supplied, "documents"), "doc_id"
    ).items():
        ids = library.encode_ordinary(doc["text"])
        assert digests[doc_id] == {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
