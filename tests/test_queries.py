"""Compare every query that can be expressed in SQL with its reference SQL, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, collect_rows, run_sql
from wreckon.queries import (
    analysis,
    analysis_sql,
    cleaning,
    cleaning_sql,
    diagnosis,
    diagnosis_sql,
    ingestion,
    ingestion_sql,
    modelling,
    modelling_sql,
    operations,
    operations_sql,
    validation,
    validation_sql,
)

REFERENCE_SQL = {
    ingestion.ingest_raw_files: ingestion_sql.LOADED_ROWS,
    ingestion.raw_header_check: ingestion_sql.HEADER_FINDINGS,
    ingestion.line_reconciliation: ingestion_sql.LINE_RECONCILIATION,
    ingestion.file_checksums: ingestion_sql.FILE_CHECKSUMS,
    diagnosis.diagnose_raw: diagnosis_sql.COLUMN_PROFILE,
    diagnosis.category_frequencies: diagnosis_sql.CATEGORY_FREQUENCIES,
    diagnosis.top_categories: diagnosis_sql.TOP_CATEGORIES,
    diagnosis.grain_discovery: diagnosis_sql.GRAIN,
    diagnosis.format_failures: diagnosis_sql.FORMAT_FAILURES,
    diagnosis.date_age_profile: diagnosis_sql.DATES_AND_AGES,
    diagnosis.key_conflict_profile: diagnosis_sql.KEY_CONFLICTS,
    diagnosis.exact_duplicates: diagnosis_sql.EXACT_DUPLICATES,
    diagnosis.victim_sum_inflation: diagnosis_sql.VICTIM_SUM_INFLATION,
    diagnosis.accident_drilldown: diagnosis_sql.FAN_OUT,
    diagnosis.most_inflated_accident: diagnosis_sql.MOST_INFLATED_ACCIDENT,
    cleaning.clean_accidents: cleaning_sql.CLEAN_BASE,
    cleaning.first_rows_trial: cleaning_sql.SAMPLE_BASE,
    cleaning.rerun_fingerprint: cleaning_sql.RUN_FINGERPRINTS,
    cleaning.export_clean_base: cleaning_sql.EXPORTED_LINES,
    cleaning.standardize_rows: cleaning_sql.STANDARDIZED_ROWS,
    cleaning.cleaning_audit: cleaning_sql.CLEANING_AUDIT,
    cleaning.change_counts: cleaning_sql.CHANGE_COUNTS,
    cleaning.layout_label_map: cleaning_sql.LAYOUT_LABELS,
    cleaning.unmapped_categories: cleaning_sql.UNMAPPED_CATEGORIES,
    cleaning.fields_for_review: cleaning_sql.FIELDS_FOR_REVIEW,
    cleaning.quarantine_rows: cleaning_sql.QUARANTINED_ROWS,
    cleaning.quarantine_reasons: cleaning_sql.ATTRIBUTE_CONFLICTS,
    cleaning.person_table: cleaning_sql.PERSONS,
    cleaning.row_reconciliation: cleaning_sql.ROW_RECONCILIATION,
    cleaning.accident_counts: cleaning_sql.ACCIDENT_COUNTS,
    cleaning.accident_calendar: cleaning_sql.ACCIDENT_CALENDAR,
    cleaning.conversion_failures: cleaning_sql.CONVERSION_FAILURES,
    cleaning.person_outcomes: cleaning_sql.PERSON_OUTCOMES,
    cleaning.weekday_divergences: cleaning_sql.WEEKDAY_DIVERGENCES,
    cleaning.eligibility_summary: cleaning_sql.ELIGIBILITY_SUMMARY,
    cleaning.class_composition: cleaning_sql.CLASS_COMPOSITION,
    cleaning.level_consistency: cleaning_sql.LEVEL_CONSISTENCY,
    cleaning.victims_by_cause: cleaning_sql.VICTIMS_BY_CAUSE,
    cleaning.cleaning_before_after: cleaning_sql.QUALITY_BEFORE_AFTER,
    cleaning.cell_changes: cleaning_sql.CELL_CHANGES,
    cleaning.before_after_evidence: cleaning_sql.EVIDENCE_SAMPLES,
    validation.validate_exports: validation_sql.EXPORT_RULES,
    validation.export_verdicts: validation_sql.EXPORT_VERDICTS,
    validation.rule_status_counts: validation_sql.RULE_STATUS_COUNTS,
    validation.quality_gate: validation_sql.QUALITY_GATE,
    validation.clean_then_validate: validation_sql.CLEANED_BASE_RULES,
    validation.header_rules: validation_sql.HEADER_RULES,
    validation.unverifiable_rules: validation_sql.UNVERIFIABLE_RULES,
    validation.reconciliation_rule: validation_sql.RECONCILIATION_RULE,
    validation.audited_before_after: validation_sql.DECLARED_AND_MEASURED,
    validation.key_rules: validation_sql.KEY_RULES,
    validation.column_rules: validation_sql.COLUMN_RULES,
    validation.temporal_rules: validation_sql.TEMPORAL_RULES,
    validation.count_rules: validation_sql.COUNT_RULES,
    validation.derived_rules: validation_sql.DERIVED_RULES,
    validation.eligibility_rules: validation_sql.ELIGIBILITY_RULES,
    validation.duplicate_key_rows: validation_sql.DUPLICATE_ID_ROWS,
    validation.violating_rows: validation_sql.VIOLATING_ROWS,
    validation.rule_examples: validation_sql.RULE_EXAMPLES,
    validation.typed_reload: validation_sql.TYPED_DRAFTS,
    analysis.analyze_severity: analysis_sql.SEVERITY_COMPOSITION,
    analysis.class_distribution: analysis_sql.CLASS_DISTRIBUTION,
    analysis.volume_series: analysis_sql.VOLUME_SERIES,
    analysis.category_composition: analysis_sql.CATEGORY_COMPOSITION,
    analysis.severity_by_layout_component: analysis_sql.SEVERITY_BY_LAYOUT_COMPONENT,
    analysis.severity_by_state_month: analysis_sql.SEVERITY_BY_STATE_AND_MONTH,
    analysis.severity_association: analysis_sql.SEVERITY_ASSOCIATION,
    analysis.road_hotspots: analysis_sql.ROAD_HOTSPOTS,
    analysis.severity_patterns: analysis_sql.SEVERITY_PATTERNS,
    modelling.model_inputs: modelling_sql.TRAINING_TABLE,
    modelling.class_support: modelling_sql.CLASS_SUPPORT,
    modelling.one_hot_encoding: modelling_sql.ONE_HOT_DRAFTS,
    modelling.one_hot_vocabulary: modelling_sql.ONE_HOT_VOCABULARY,
    modelling.majority_baseline: modelling_sql.MAJORITY_BASELINE,
    operations.run_all_stages: operations_sql.STAGE_METRICS,
    operations.merge_late_deliveries: operations_sql.LATE_DELIVERY_CHANGES,
    operations.merge_revisions: operations_sql.REVISION_CHANGES,
    operations.stream_clean_rows: operations_sql.DISTINCT_STANDARDIZED_ROWS,
    operations.stream_profile: operations_sql.DELIVERY_PROFILE,
    operations.stream_accident_upsert: operations_sql.CURRENT_ACCIDENTS,
    operations.stream_daily_severity: operations_sql.DAILY_SEVERITY,
    operations.stream_rule_monitor: operations_sql.VIOLATIONS_PER_EXPORT,
}
DATASETS = ("supplied", "awkward", "empty")


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Start the selected comparisons in a thread pool, as query planning dominates on small data."""

    def assert_matches_reference(query, data_dir):
        assert_same_rows(
            collect_rows(query(spark, data_dir)),
            run_sql(REFERENCE_SQL[query], data_dir),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["query"], case["dataset"]): pool.submit(
            assert_matches_reference,
            case["query"],
            request.getfixturevalue(case["dataset"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, dataset):
    comparisons[query, dataset].result()
