"""Tests for large-table code paths and query plans, which small test data does not cover alone."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, collect_rows, run_sql
from tests.test_queries import REFERENCE_SQL
from wreckon.operators.joins import BROADCAST_LIMIT_SETTING
from wreckon.queries import (
    analysis,
    cleaning,
    diagnosis,
    ingestion,
    modelling,
    operations,
    validation,
)

# Simulate a cluster with broadcast joins disabled and defaults that differ from the test session.
LARGE_CLUSTER_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}
LOOKUP_QUERIES = (
    ingestion.ingest_raw_files,
    cleaning.quarantine_rows,
    cleaning.person_table,
    cleaning.layout_label_map,
    cleaning.level_consistency,
    cleaning.victims_by_cause,
    validation.validate_exports,
    validation.duplicate_key_rows,
    validation.violating_rows,
    modelling.one_hot_encoding,
    operations.merge_late_deliveries,
    operations.merge_revisions,
)

# Per-query limits: (max shuffles in the plan, max columns read by any scan).
QUERY_BUDGETS = {
    cleaning.standardize_rows: (0, 38),
    validation.typed_reload: (0, 45),
    modelling.model_inputs: (0, 12),
    diagnosis.date_age_profile: (1, 2),
    diagnosis.approx_numeric_quantiles: (1, 5),
    diagnosis.victim_sum_inflation: (2, 7),
    diagnosis.accident_drilldown: (2, 6),
    cleaning.accident_calendar: (2, 20),
    cleaning.accident_counts: (4, 20),
    analysis.severity_by_state_month: (2, 5),
}


def name_of(query) -> str:
    return query.__name__


@pytest.fixture(scope="module")
def unbroadcast(spark, awkward):
    session = spark.newSession()
    for key, value in LARGE_CLUSTER_CONF.items():
        session.conf.set(key, value)

    def run_query(query):
        return collect_rows(query(session, awkward))

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {query: pool.submit(run_query, query) for query in LOOKUP_QUERIES}


@pytest.mark.parametrize("query", LOOKUP_QUERIES, ids=name_of)
def test_results_match_reference_sql_without_broadcast_joins(
    unbroadcast, awkward, query
):
    assert_same_rows(
        unbroadcast[query].result(), run_sql(REFERENCE_SQL[query], awkward)
    )


@pytest.mark.parametrize("query", QUERY_BUDGETS, ids=name_of)
def test_plans_stay_within_budget_and_avoid_expensive_operators(
    spark, awkward, capsys, query
):
    query(spark, awkward).explain("formatted")
    plan = capsys.readouterr().out
    max_shuffles, max_columns = QUERY_BUDGETS[query]
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) <= max_shuffles
    assert (
        max(schema.count(":") for schema in re.findall("ReadSchema: (.*)", plan))
        <= max_columns
    )
    assert not re.search("CartesianProduct|NestedLoop|Python|Arrow|Window", plan)


def test_training_example_filters_are_pushed_down(spark, awkward, capsys):
    modelling.model_inputs(spark, awkward).explain("formatted")
    (pushed_filters,) = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert (
        "EqualTo(elegivel_modelo,Sim)" in pushed_filters
        and "In(classificacao_acidente" in pushed_filters
    )
