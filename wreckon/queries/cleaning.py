"""Queries for cleaning raw rows, aggregating to one row per accident, and auditing the changes."""

from pyspark.sql import DataFrame, SparkSession

from wreckon.accidents import (
    accounting,
    cleaning,
    conversions,
    outcomes,
    standardization,
)
from wreckon.accidents.evidence import find_changed_cells, get_first_raw_rows
from wreckon.functions.sql import project
from wreckon.plans import clean, evidence, export
from wreckon.schema import RAW_FIELDS
from wreckon.sources.dataset import Dataset
from wreckon.sources.tables import write_table

SAMPLE_ROW_LIMIT = 5000


def clean_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job and return the base table, with one row per accident."""
    data = Dataset(spark, folder)
    return clean.run(data.raw_rows(), data.config, data.output("clean"))


def first_rows_trial(
    spark: SparkSession, folder: str, first_rows: int = SAMPLE_ROW_LIMIT
) -> DataFrame:
    """Build the base table from the first ``first_rows`` raw rows as a quick trial run."""
    data = Dataset(spark, folder)
    return clean.run_trial(
        data.raw_rows(), data.config, data.output("clean"), first_rows
    )


def rerun_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Run cleaning twice and return the content fingerprints, which must match."""
    data = Dataset(spark, folder)
    fingerprints = clean.check_determinism(
        data.raw_rows(), data.config, data.output("rerun")
    )
    return fingerprints.drop("impressao_exata")


def export_clean_base(spark: SparkSession, folder: str) -> DataFrame:
    """Export the published base table as sorted CSV and return each accident's line and position."""
    data = Dataset(spark, folder)
    return export.run(data.base(), data.config, data.output("export"), numbered=True)


def export_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the published base table, read it back, and count missing or unexpected rows."""
    data = Dataset(spark, folder)
    base, output = data.base(), data.output("export")
    export.run(base, data.config, output)
    return export.check_round_trip(base, data.config, output)


def standardize_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize text, convert missing-value markers to null and standardize labels in every raw row."""
    data = Dataset(spark, folder)
    rows = project(data.raw_rows(), "linha_origem", *RAW_FIELDS)
    return standardization.standardize(rows, data.config)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an audit log of changed cells, with the rule and the old and new values."""
    data = Dataset(spark, folder)
    return write_table(
        standardization.audit(data.raw_rows(), data.config), data.output("audit")
    )


def change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values and accidents affected by each cleaning rule, per field."""
    data = Dataset(spark, folder)
    return standardization.count_changes(
        standardization.audit(data.raw_rows(), data.config)
    )


def layout_label_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each road layout spelling to its canonical label."""
    data = Dataset(spark, folder)
    return standardization.layout_labels(data.raw_rows(), data.config)


def unmapped_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return category values with no mapping, grouped regardless of case and accents."""
    data = Dataset(spark, folder)
    return standardization.find_unmapped_categories(data.raw_rows(), data.config)


def fields_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return out-of-range ages for manual review."""
    data = Dataset(spark, folder)
    return write_table(
        standardization.fields_for_review(data.raw_rows()), data.output("review")
    )


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the rows quarantined for conflicting accident attributes or a missing id."""
    data = Dataset(spark, folder)
    rows = data.raw_rows()
    quarantined_ids = cleaning.get_quarantined_ids(
        cleaning.aggregate_attributes(rows, data.config)
    )
    return write_table(
        cleaning.quarantine(rows, data.config, quarantined_ids),
        data.output("quarantine"),
    )


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conflicting attributes and values of each quarantined accident."""
    data = Dataset(spark, folder)
    return cleaning.find_attribute_conflicts(data.raw_rows(), data.config)


def person_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write one row per person per accident, sorted by id, and return the table."""
    data = Dataset(spark, folder)
    rows = data.raw_rows()
    quarantined_ids = cleaning.get_quarantined_ids(
        cleaning.aggregate_attributes(rows, data.config)
    )
    persons = clean.sort_persons(cleaning.persons(rows, data.config, quarantined_ids))
    return write_table(persons, data.output("persons"))


def row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the raw row count against the duplicate, quarantined and retained row counts."""
    data = Dataset(spark, folder)
    rows = data.raw_rows()
    summary = cleaning.summarize(rows, data.config)
    return accounting.reconciliation(
        accounting.count_raw_rows(rows), rows.count(), data.config, summary
    )


def accident_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct people, victims, vehicles, causes and event types per accident."""
    data = Dataset(spark, folder)
    valid_accidents = cleaning.summarize(data.raw_rows(), data.config).filter("kept")
    return project(valid_accidents, "id", *cleaning.COUNT_COLUMNS)


def accident_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accident's calendar attributes, flagging weekdays that do not match the date."""
    data = Dataset(spark, folder)
    valid_accidents = cleaning.aggregate_attributes(
        data.raw_rows(), data.config
    ).filter("kept")
    return project(
        cleaning.with_calendar(valid_accidents), "id", *cleaning.CALENDAR_COLUMNS
    )


def conversion_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the original text and source row of each date, time or number nulled by a failed conversion."""
    data = Dataset(spark, folder)
    rows, config = data.raw_rows(), data.config
    quarantined_ids = cleaning.get_quarantined_ids(
        cleaning.aggregate_attributes(rows, config)
    )
    candidate_rows = standardization.with_accident_id(
        rows.filter(conversions.may_fail_conversion()), config
    )
    person_rows = cleaning.person_rows(
        rows, config, quarantined_ids, *conversions.LINEAGE_COLUMNS
    )
    return conversions.find_conversion_failures(
        quarantined_ids.excluding(candidate_rows), person_rows, config
    )


def person_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate injuries and deaths by role, sex, age band and vehicle type, counting each person once."""
    data = Dataset(spark, folder)
    rows = data.raw_rows()
    quarantined_ids = cleaning.get_quarantined_ids(
        cleaning.aggregate_attributes(rows, data.config)
    )
    return outcomes.aggregate_by_person_category(
        cleaning.persons(rows, data.config, quarantined_ids, "tipo_veiculo")
    )


def weekday_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Count accidents for each mismatched pair of recorded and date-derived weekdays."""
    data = Dataset(spark, folder)
    return accounting.find_weekday_mismatches(
        cleaning.build_base_without_totals(data.raw_rows(), data.config)
    )


def eligibility_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count cleaned accidents by training eligibility and missing model inputs."""
    data = Dataset(spark, folder)
    return accounting.summarize_eligibility(
        cleaning.build_base_without_totals(data.raw_rows(), data.config)
    )


def class_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the severity class balance before and after excluding ineligible accidents."""
    data = Dataset(spark, folder)
    return accounting.class_composition(
        cleaning.build_base_without_totals(data.raw_rows(), data.config)
    )


def level_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether person, vehicle, cause and event fields are constant within each entity."""
    data = Dataset(spark, folder)
    return accounting.check_level_consistency(data.raw_rows(), data.config)


def victims_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Count accidents and victims per cause and event type, without overcounting from row fan-out."""
    data = Dataset(spark, folder)
    return accounting.count_victims_by_cause(data.raw_rows(), data.config)


def cleaning_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Compare data quality metrics between the raw rows and the cleaned base table."""
    data = Dataset(spark, folder)
    rows = data.raw_rows()
    base = cleaning.build_base_without_totals(rows, data.config)
    return accounting.before_after(accounting.count_raw_rows(rows), base, data.config)


def cell_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accident's raw and cleaned values where they differ, with the rule applied."""
    data = Dataset(spark, folder)
    rows = data.raw_rows()
    return find_changed_cells(
        get_first_raw_rows(rows), cleaning.build_base_without_totals(rows, data.config)
    )


def before_after_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Run the evidence job and return a sample accident for each known raw data quality issue."""
    data = Dataset(spark, folder)
    return evidence.run(data.raw_rows(), data.config, data.output("evidence"))
