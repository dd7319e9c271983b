"""Test generic operators against brute force on skewed data (one key has a third of the rows)."""

import hashlib
import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_rows,
)
from wreckon.operators import duplicates, ranking, rollup
from wreckon.operators.checksums import file_checksums
from wreckon.operators.joins import BROADCAST_LIMIT_SETTING, LookupTable
from wreckon.session import settings
from wreckon.sources.tables import create_small_dataframe, write_table

RANDOM = Random(3)
ROWS = [
    {
        "line": line,
        "key": RANDOM.choice(["hot", "hot", None, *(str(RANDOM.randrange(200)),) * 3]),
    }
    for line in RANDOM.sample(range(-(10**12), 10**12), 1500) + list(range(1500))
]


@pytest.fixture(scope="module")
def rows(spark):
    return create_small_dataframe(spark, ROWS, "line BIGINT, key STRING").repartition(5)


@pytest.mark.parametrize("limit", [0, 2**20], ids=["shuffled", "broadcast"])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_broadcast_and_shuffle_lookups_return_same_rows(spark, rows, how, limit):
    entries = {key: f"value {key}" for key in (None, *map(str, range(0, 400, 2)))}
    lookup_df = create_small_dataframe(
        spark,
        ({"key": k, "value": v} for k, v in entries.items()),
        "key STRING, value STRING",
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        lookup = LookupTable(lookup_df, ["key"])
    expected = [
        row
        for row in ROWS
        if how == "left" or (row["key"] in entries) != (how == "anti")
    ]
    if how in ("inner", "left"):
        expected = [row | {"value": entries.get(row["key"])} for row in expected]
    assert lookup.is_small == bool(limit)
    assert_same_rows(collect_rows(lookup.attach(rows, how)), expected)


def test_large_lookup_spreads_hot_key_across_partitions(spark, rows):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        lookup = LookupTable(rows.select("key").distinct(), ["key"])
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        joined_df = lookup.attach(rows.repartition(32, "line"))
        joined_rows = collect_rows(
            joined_df.selectExpr("key", "spark_partition_id() AS task")
        )
    hot_key_counts = Counter(row["task"] for row in joined_rows if row["key"] == "hot")
    assert len(joined_rows) == len(ROWS) and hot_key_counts.total() > len(ROWS) / 3.2
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 5


def test_large_lookup_scans_wide_rows_once_without_materializing_them(
    spark, rows, tmp_path
):
    wide_df = write_table(
        rows.selectExpr("*", "repeat('x', 50) AS payload"), f"{tmp_path}/wide"
    )
    expected_df = wide_df.filter("key IS NULL OR key = '7'")
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        matched_df = LookupTable(
            expected_df.select("key", "line"), ["key", "line"]
        ).matching(wide_df)
    assert_same_rows(collect_rows(matched_df), collect_rows(expected_df))
    payload_files = [
        path
        for path in matched_df.inputFiles()
        if "payload" in pq.read_schema(path).names
    ]
    assert sorted(payload_files) == sorted(wide_df.inputFiles())
    assert (
        len(
            re.findall(
                "ReadSchema: .*payload", get_physical_plan(matched_df.select("*"))
            )
        )
        == 1
    )


def test_top_k_per_group(rows):
    group_sizes = Counter(row["key"] for row in ROWS)
    ranks = Counter()
    expected = []
    for row in sorted(ROWS, key=lambda row: -row["line"]):
        ranks[row["key"]] += 1
        if ranks[row["key"]] <= 4:
            expected.append(
                row | {"rank": ranks[row["key"]], "group_size": group_sizes[row["key"]]}
            )
    assert_same_rows(
        collect_rows(ranking.top_k_per_group(rows, ["key"], ["line DESC"], 4)), expected
    )


def test_global_row_numbers_are_contiguous_across_range_partitions(spark, rows):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ranking.with_global_row_number(rows.sort("line"))
        rows_by_position = collect_by_key(
            numbered_df.selectExpr("*", "spark_partition_id() AS task"), "position"
        )
    lines = [rows_by_position[i + 1]["line"] for i in range(len(ROWS))]
    assert lines == sorted(row["line"] for row in ROWS)
    assert len({row["task"] for row in rows_by_position.values()}) == 8


def test_shuffled_ranks_do_not_depend_on_partitioning(spark, rows):
    strata_df = rows.selectExpr("line", "key <=> 'hot' AS stratum")

    def collect_ranks(num_partitions, seed=42):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            ranked_df = ranking.with_shuffled_rank(
                strata_df.repartition(num_partitions), "stratum", "line", seed
            )
            return collect_by_key(ranked_df, "stratum", "rank")

    baseline = collect_ranks(2)
    assert baseline == collect_ranks(19) != collect_ranks(2, seed=43)
    assert all(0 <= row["rank"] < row["stratum_size"] for row in baseline.values())
    assert len(baseline) == len(ROWS)
    assert baseline[True, 0]["stratum_size"] + baseline[False, 0][
        "stratum_size"
    ] == len(ROWS)


@pytest.mark.parametrize("n", [1, 1234, 2999, 3000, 5000])
def test_first_n(rows, n):
    lines = sorted(
        row["line"] for row in collect_rows(ranking.first_n(rows, "line", n))
    )
    assert lines == sorted(row["line"] for row in ROWS)[:n]


def test_conflict_detection_ignores_nulls(spark):
    data = [(1, "x", "p"), (1, None, "q"), (2, None, None)]
    consolidated_df = rollup.consolidate_values(
        spark.createDataFrame(data, "k INT, a STRING, b STRING"), ["k"], ["a", "b"]
    )
    assert {
        key: (row["a"], row["conflicts"])
        for key, row in collect_by_key(consolidated_df, "k").items()
    } == {
        1: ("x", ["b"]),
        2: (None, []),
    }


def test_duplicate_detection_respects_column_boundaries(spark):
    data = [
        ("a", "bc"),
        ("ab", "c"),
        ("a\xff", "b"),
        ("a", "\xffb"),
        (None, "a"),
        ("a", None),
        ("a", ""),
    ]
    groups_df = duplicates.find_duplicate_groups(
        spark.createDataFrame(data, "a STRING, b STRING"), ["a", "b"]
    )
    assert [row["copies"] for row in collect_rows(groups_df)] == [2]


def test_checksums_span_blocks_and_arrow_batches(spark):
    rng = Random(5)
    lines = [
        {
            "linha_origem": line_number,
            "arquivo": rng.choice("aaabc"),
            "conteudo": rng.randbytes(line_number % 9),
        }
        for line_number in range(-3000, 30000, 7)
    ]
    lines_df = create_small_dataframe(
        spark,
        rng.sample(lines, len(lines)),
        "linha_origem BIGINT, arquivo STRING, conteudo BINARY",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_by_key(file_checksums(lines_df), "arquivo")
    for filename in "abc":
        content = b"".join(
            line["conteudo"] + b"\n" for line in lines if line["arquivo"] == filename
        )
        assert actual[filename]["tamanho_bytes"] == len(content)
        assert actual[filename]["sha256"] == hashlib.sha256(content).hexdigest()
