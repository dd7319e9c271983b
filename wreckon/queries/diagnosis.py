"""Queries for profiling the raw rows before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from wreckon.accidents import diagnosis
from wreckon.plans import diagnose
from wreckon.sources.dataset import Dataset


def diagnose_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Run the diagnosis job and return a profile of every raw field."""
    data = Dataset(spark, folder)
    return diagnose.run(data.raw_rows(), data.config, data.output("diagnose"))


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequency and percentage of every value in each categorical field."""
    data = Dataset(spark, folder)
    rows = data.raw_rows()
    counts = diagnosis.compute_value_counts(
        rows, diagnosis.categorical(data.config.dictionary)
    )
    return diagnosis.category_frequencies(counts, rows.count())


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent values and the cardinality of each categorical field."""
    data = Dataset(spark, folder)
    fields = diagnosis.categorical(data.config.dictionary)
    return diagnosis.get_top_categories(
        diagnosis.compute_value_counts(data.raw_rows(), fields)
    )


def grain_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct values of progressively finer keys to identify the grain of the raw data."""
    return diagnosis.profile_grain(Dataset(spark, folder).raw_rows())


def format_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the malformed value count and first five examples for each date, time and numeric field."""
    data = Dataset(spark, folder)
    return diagnosis.find_format_failures(data.raw_rows(), data.config.dictionary)


def date_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the date formats, date range and negative ages in the raw rows."""
    cells = diagnosis.unpivot_raw_fields(
        Dataset(spark, folder).raw_rows(), diagnosis.DATE_AND_AGE_FIELDS
    )
    return diagnosis.profile_dates_and_ages(cells.selectExpr("*", "1L AS frequencia"))


def key_conflict_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report, for each accident attribute, the ids whose conflicting values prevent aggregation."""
    return diagnosis.find_key_conflicts(Dataset(spark, folder).raw_rows())


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each group of identical raw rows with its duplicate count."""
    return diagnosis.find_exact_duplicates(Dataset(spark, folder).raw_rows())


def victim_sum_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much summing raw rows overcounts each victim category."""
    return diagnosis.measure_victim_overcount(Dataset(spark, folder).raw_rows())


def accident_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accident's row fan-out and its death counts by row and by distinct person."""
    return diagnosis.measure_fan_out(Dataset(spark, folder).raw_rows())


def most_inflated_accident(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accident with the largest death overcount among those with four to eight rows."""
    return diagnosis.find_most_overcounted_accident(Dataset(spark, folder).raw_rows())


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of every raw field and grain key in a single pass."""
    return diagnosis.estimate_cardinalities(Dataset(spark, folder).raw_rows())


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate frequent values in non-categorical fields, such as a skewed accident id, in a single pass."""
    data = Dataset(spark, folder)
    return diagnosis.estimate_frequent_values(data.raw_rows(), data.config.dictionary)


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the percentiles of the numeric raw fields in a single pass."""
    return diagnosis.estimate_percentiles(Dataset(spark, folder).raw_rows())
