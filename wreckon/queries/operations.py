"""Queries for staged pipeline runs, incremental merges into the base table, and streaming updates."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wreckon.errors import BaseRejectedError
from wreckon.functions.sql import literal, project
from wreckon.plans.merge import AccidentStore, add_unchanged_accidents
from wreckon.plans.stages import CONTRACT_VERSION, StagedRun
from wreckon.queries.validation import LIMITS
from wreckon.sources.dataset import Dataset
from wreckon.streaming import accidents, monitors, rows
from wreckon.streaming.runner import Arrivals
from wreckon.validation.rules import Rulebook

log = logging.getLogger(__name__)

LATE_ARRIVAL_CUTOFF = "2025-07-01 00:00:00Z"


def run_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingestion through training, stopping at a failed quality gate, and return stage metrics."""
    return _run_all_stages(spark, folder).figures()


def run_provenance(
    spark: SparkSession, folder: str, contract_version: str = CONTRACT_VERSION
) -> DataFrame:
    """Run every stage and return its lineage: the raw files, base table and data contract used."""
    return _run_all_stages(spark, folder, contract_version).origins()


def merge_late_deliveries(
    spark: SparkSession, folder: str, late_from: str = LATE_ARRIVAL_CUTOFF
) -> DataFrame:
    """Merge rows received at or after ``late_from`` into the base table built from earlier rows."""
    data = Dataset(spark, folder)
    raw_rows = data.raw_rows()
    is_late = f"recebido_em >= TIMESTAMP {literal(late_from)}"
    store = AccidentStore(spark, data.config, data.output("store"))
    store.add_deliveries(raw_rows.filter(f"NOT {is_late}"))
    old_base = store.base()
    changes = store.add_deliveries(raw_rows.filter(is_late))
    return project(
        add_unchanged_accidents(changes, old_base).filter("acao <> 'retida'"),
        "id",
        "acao",
        pessoas_antes="antes.qtd_pessoas",
        pessoas_depois="depois.qtd_pessoas",
        mortos_antes="antes.qtd_mortos",
        mortos_depois="depois.qtd_mortos",
    )


def merge_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Replace accidents with their latest revision and return each merge action and resulting row."""
    data = Dataset(spark, folder)
    store = AccidentStore(spark, data.config, data.output("store"))
    store.add_deliveries(data.raw_rows())
    return store.apply_revisions(data.revisions()).select("id", "acao", "depois.*")


def stream_clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw rows into a deduplicated, standardized table."""
    data = Dataset(spark, folder)
    source = Arrivals(data.path("accident_rows"))
    return rows.append_clean_rows(spark, source, data.config, data.output("stream"))


def stream_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw rows into a running data quality profile of each monthly file."""
    data = Dataset(spark, folder)
    source = Arrivals(data.path("accident_rows"))
    return monitors.profile_deliveries(
        spark, source, data.config, data.output("stream")
    )


def stream_accident_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw rows and upsert one row per accident, whether valid or quarantined."""
    data = Dataset(spark, folder)
    source = Arrivals(data.path("accident_rows"))
    return accidents.upsert_accidents(spark, source, data.config, data.output("stream"))


def stream_daily_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the published base table into daily severity and victim totals per state."""
    data = Dataset(spark, folder)
    return monitors.daily_severity(
        spark, Arrivals(data.path("occurrences")), data.output("stream")
    )


def stream_rule_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the drafts into running violation counts per export and rule."""
    data = Dataset(spark, folder)
    source = Arrivals(data.path("occurrence_drafts"))
    rulebook = Rulebook(data.config, LIMITS)
    return monitors.rule_violations(spark, source, rulebook, data.output("stream"))


def _run_all_stages(
    spark: SparkSession, folder: str, version: str = CONTRACT_VERSION
) -> StagedRun:
    data = Dataset(spark, folder)
    lines_path = data.path("accident_file_lines")
    run = StagedRun(spark, lines_path, data.config, data.output("run"), LIMITS, version)
    try:
        run.resume()
    except BaseRejectedError as exc:
        log.warning("run stopped: %s", exc)
    return run
