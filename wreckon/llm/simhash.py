"""SimHash near-duplicate detection: group documents whose fingerprints differ by a few bits.

Grouping reads each text once and never shuffles it. Exact duplicates share a fingerprint and form
a single graph node, so even a group containing a third of the corpus adds very little cost.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from wreckon.functions.sql import aggregate, assign, project
from wreckon.llm.components import find_component_roots, salted_join
from wreckon.llm.frames import append_computed_columns, apply_with_isolated_columns
from wreckon.llm.hamming_join import find_spanning_edges
from wreckon.operators.joins import LookupTable
from wreckon.sources import scratch

SEED = 42
_SHINGLES_PER_STEP = 2**16


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ID in the connected component. It is null only if all IDs in
    the component are null. Null, empty or blank text has fingerprint 0, which is matched like any
    other. Rows are matched on text only, not on a shared ID. Other input columns are ignored.
    """
    groups_df = _group_near_duplicates(
        docs.select("doc_id", "text"), "doc_id", shingle_words, max_distance
    )
    return project(groups_df, "doc_id", "fingerprint", component_id="leader")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per :func:`near_duplicates` group, preserving the columns of ``docs``.

    The row with the smallest ``doc_id`` is kept, with nulls last and ties broken by text hash.
    Rows with the same ID and text hash are deduplicated to one.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        df = assign(
            df, key="struct(doc_id IS NULL AS last, doc_id, xxhash64(text) AS hash)"
        )
        groups_df = _group_near_duplicates(
            df.select("key", "text"), "key", shingle_words, max_distance
        )
        key_stats_df = aggregate(
            groups_df, ["key"], leads="any(key = leader)", copies="count(*)"
        )
        duplicate_keys = LookupTable(
            key_stats_df.filter("NOT leads OR copies > 1").drop("copies"), ["key"]
        )
        duplicate_leaders_df = duplicate_keys.table.filter("leads").select("key")
        if duplicate_leaders_df.isEmpty():
            return duplicate_keys.excluding(df)
        deduped_leaders_df = (
            LookupTable(duplicate_leaders_df, ["key"])
            .matching(df)
            .dropDuplicates(["key"])
        )
        return duplicate_keys.excluding(df).unionByName(deduped_leaders_df)

    return apply_with_isolated_columns(docs, deduplicate, "doc_id", "text")


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Append the SimHash ``fingerprint``: the bits set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` words
    joined by spaces, or all words if there are fewer. Every occurrence of a shingle is counted.
    """

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return append_computed_columns(docs, fingerprint_batch, "fingerprint long")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _group_near_duplicates(
    df: DataFrame, key_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``key_col``, ``fingerprint`` and ``leader``, the minimum key in a row's component."""
    fingerprints_df = scratch.materialize(
        with_fingerprint(df, shingle_words).drop("text")
    )
    distinct_df = scratch.materialize(
        aggregate(fingerprints_df, ["fingerprint"], leader=f"min({key_col})")
    )
    roots_df = find_component_roots(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    )
    components_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components_df = assign(components_df, root="coalesce(root, fingerprint)")
    leaders_df = aggregate(components_df, ["root"], leader="min(leader)")
    leader_lookup_df = salted_join(
        components_df.drop("leader"), leaders_df, "root", spread_by="fingerprint"
    ).drop("root")
    return salted_join(
        fingerprints_df,
        leader_lookup_df,
        "fingerprint",
        spread_by=f"{key_col}, _metadata.row_index",
    )
