"""Streaming aggregates for raw data quality, daily severity, and rule violations in exports."""

from pyspark.sql import DataFrame, SparkSession

from wreckon.accidents import diagnosis, severity
from wreckon.config import Config
from wreckon.functions.sql import aggregate, assign
from wreckon.operators.profiling import defect_counts
from wreckon.schema import BASE_CELLS_DDL, DRAFTS_DDL, RAW_ROWS_DDL
from wreckon.sources.versioned import build_range_bucket_sql
from wreckon.streaming.runner import Arrivals, upsert_aggregates
from wreckon.validation.audit import count_violations
from wreckon.validation.rules import Rulebook


def profile_deliveries(
    spark: SparkSession, arrivals: Arrivals, config: Config, output: str
) -> DataFrame:
    """Maintain counts of total, null, malformed and padded values per raw file and field."""
    keys = ["arquivo_origem", "coluna"]
    fields = [field.name for field in config.dictionary]
    source_file_sql = "coalesce(arquivo_origem, raise_error('a raw row does not name its arquivo_origem'))"
    stream_df = assign(
        arrivals.read(spark, RAW_ROWS_DDL), arquivo_origem=source_file_sql
    )
    unpivoted_df = diagnosis.unpivot_raw_fields(
        stream_df, fields, keep=["arquivo_origem"]
    )
    totals_df = aggregate(
        unpivoted_df,
        keys,
        **defect_counts(diagnosis.get_field_patterns(config.dictionary)),
    )
    return upsert_aggregates(
        totals_df, keys, "pmod(xxhash64(arquivo_origem), 8)", arrivals, output
    )


def daily_severity(spark: SparkSession, arrivals: Arrivals, output: str) -> DataFrame:
    """Aggregate severity and victims by day and state; late data updates its event date."""
    totals_df = severity.aggregate_by_day_and_state(
        arrivals.read(spark, BASE_CELLS_DDL)
    )
    return upsert_aggregates(
        totals_df, ["dia", "uf"], "coalesce(year(dia), 0)", arrivals, output
    )


def rule_violations(
    spark: SparkSession, arrivals: Arrivals, rulebook: Rulebook, output: str
) -> DataFrame:
    """Track the violation count and first failing row per export and row-level rule."""
    totals_df = count_violations(arrivals.read(spark, DRAFTS_DDL), rulebook, ["lote"])
    return upsert_aggregates(
        totals_df,
        ["lote", "regra"],
        build_range_bucket_sql("lote", 100_000),
        arrivals,
        output,
    )
