"""Test chunking against the tokenizers library and sequence packing against its lower bound."""

import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, generate_fuzz_texts
from tests.support import collect_by_key, collect_rows
from wreckon.llm import packing, pieces, queries, vocabularies
from wreckon.sources.tables import create_small_dataframe


def collect_validated_sequences(
    packed_rows: list[dict], capacity: int
) -> dict[int, list[dict]]:
    """Group rows by sequence, asserting each is contiguous from offset 0 and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    for rows in sequences.values():
        ends = list(accumulate(row["length"] for row in rows))
        assert [row["offset"] for row in rows] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return sequences


def make_lengths_df(spark, lengths, num_partitions):
    rows = ({"number": index, "length": length} for index, length in enumerate(lengths))
    return create_small_dataframe(spark, rows, "number INT, length BIGINT").repartition(
        num_partitions, "number"
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    path = vocabularies.resolve_tokenizer_path(name)
    fragments = [
        *"  ''.,!\n\t\xa0\x1c\x85sTaΣİ1é̸́<日",
        "re",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = generate_fuzz_texts(5, fragments, 5000, 16)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    encoder = pieces.TextEncoder(Path(path).read_bytes())
    assert encoder(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_splits_only_documents_exceeding_capacity(spark):
    docs_df = make_documents_df(
        spark, [None, "", "a " * 7, "a " * 8, "a " * 15, "a " * 18]
    )
    chunks_df = pieces.tokenize_and_chunk(
        docs_df, vocabularies.resolve_tokenizer_path(queries.WORD_TOKENIZER), capacity=8
    )
    actual = {
        key: (row["start"], row["length"])
        for key, row in collect_by_key(chunks_df, "doc_id", "piece").items()
    }
    assert actual == {
        (0, 0): (0, 1),
        (1, 0): (0, 1),
        (2, 0): (0, 8),
        (3, 0): (0, 8),
        (3, 1): (8, 1),
        (4, 0): (0, 8),
        (4, 1): (8, 8),
        (5, 0): (0, 8),
        (5, 1): (8, 8),
        (5, 2): (16, 3),
    }


def test_best_fit_remaining_capacities_match_brute_force():
    sizes = np.random.default_rng(6).integers(1, 101, 500)
    remaining_capacities = []
    for size in sorted(sizes, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= size),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((100 if best_fit is None else best_fit) - size)
    assert sorted(
        100 - np.bincount(packing.best_fit_decreasing(sizes, 100), sizes)
    ) == sorted(remaining_capacities)


def test_merges_underfilled_sequences_across_partitions_in_multiple_rounds(spark):
    rng = Random(7)
    lengths = [min(ceil(rng.lognormvariate(4, 1)), 1000) for _ in range(1500)]
    lengths_df = make_lengths_df(spark, lengths, 24)
    packed_rows = collect_rows(packing.pack(lengths_df, capacity=1000, group_size=48))
    tokens_per_partition = (
        lengths_df.groupBy(spark_partition_id()).sum("length").collect()
    )
    unmerged_lower_bound = sum(
        ceil(token_count / 1000) for _, token_count in tokens_per_partition
    )
    assert sorted(row["number"] for row in packed_rows) == list(range(1500))
    assert (
        len(collect_validated_sequences(packed_rows, 1000))
        <= 1.02 * ceil(sum(lengths) / 1000)
        < unmerged_lower_bound
    )
    assert len({row["sequence_id"] >> 58 for row in packed_rows}) > 2


def test_packing_terminates_when_no_chunks_fit_together(spark):
    packed_rows = collect_rows(
        packing.pack(make_lengths_df(spark, [60] * 200, 3), capacity=100, group_size=20)
    )
    assert len(collect_validated_sequences(packed_rows, 100)) == 200


def test_packs_null_negative_zero_and_oversized_lengths(spark):
    rows_by_length = collect_by_key(
        packing.pack(make_lengths_df(spark, [None, -3, 0, 25, 6, 4], 1), capacity=10),
        "length",
    )
    assert (
        len(rows_by_length) == 6
        and rows_by_length[6]["sequence_id"] == rows_by_length[4]["sequence_id"]
    )
    assert (
        Counter(row["sequence_id"] for row in rows_by_length.values())[
            rows_by_length[25]["sequence_id"]
        ]
        == 1
    )


def test_assemble_sequences_concatenates_chunks_in_offset_order(spark):
    docs_df = make_documents_df(
        spark, ["one two three " * count for count in range(12)]
    )
    chunks_df = pieces.tokenize_and_chunk(
        docs_df,
        vocabularies.resolve_tokenizer_path(queries.WORD_TOKENIZER),
        capacity=16,
    )
    packed_df = packing.pack(chunks_df, capacity=16)
    assembled = collect_by_key(packing.assemble_sequences(packed_df), "sequence_id")
    for sequence_id, rows in collect_validated_sequences(
        collect_rows(packed_df), 16
    ).items():
        assert assembled[sequence_id]["ids"] == b"".join(row["ids"] for row in rows)
        assert assembled[sequence_id]["offsets"] == [row["offset"] for row in rows]


def test_query_packs_all_tokens_within_one_sequence_of_lower_bound(spark, supplied):
    tokenizer = Tokenizer.from_file(
        vocabularies.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    actual = collect_by_key(queries.packed_chunks(spark, supplied), "doc_id", "start")
    expected = {}
    for doc in collect_rows(queries.table(spark, supplied, "documents")):
        token_ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), 2048):
            chunk = token_ids[start : start + 2048]
            expected[doc["doc_id"], start] = zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )
    assert {key: row["ids_crc32"] for key, row in actual.items()} == expected
    total_tokens = sum(row["length"] for row in actual.values())
    assert (
        len(collect_validated_sequences([*actual.values()], 2048))
        <= ceil(total_tokens / 2048) + 1
    )
