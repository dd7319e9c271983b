"""Analyze accident severity in the published base table by time, weather, road and location."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wreckon.accidents import outcomes, severity
from wreckon.errors import BaseRejectedError
from wreckon.mining import association
from wreckon.mining.examples import select_examples
from wreckon.plans import analyze
from wreckon.queries.validation import LIMITS
from wreckon.sources.dataset import Dataset
from wreckon.validation.rules import Rulebook

log = logging.getLogger(__name__)


def analyze_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analysis job and return severity shares per condition; empty if validation fails."""
    dataset = Dataset(spark, folder)
    base = dataset.base()
    try:
        return analyze.run(
            base, Rulebook(dataset.config, LIMITS), dataset.output("analyze")
        )
    except BaseRejectedError as error:
        log.warning("no analysis: %s", error)
        return severity.compute_class_shares(severity.preaggregate(base.limit(0)))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of each severity label."""
    return severity.class_distribution(
        severity.preaggregate(Dataset(spark, folder).base(), ())
    )


def volume_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return accident counts by weekday, time band and weather, with their display order."""
    base = Dataset(spark, folder).base()
    return severity.compute_volume_series(
        severity.preaggregate(base, severity.SERIES_DIMENSIONS)
    )


def category_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Return the severity distribution by urban/rural area, weekday/weekend and lane type."""
    base = Dataset(spark, folder).base()
    return severity.compare_categories(
        severity.preaggregate(base, severity.COMPARED_DIMENSIONS)
    )


def severity_by_layout_component(spark: SparkSession, folder: str) -> DataFrame:
    """Return the severity distribution per road layout component, such as a curve or a bridge."""
    return severity.aggregate_by_layout_component(Dataset(spark, folder).base())


def severity_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return severity and victim counts by state and month, with subtotals."""
    return severity.aggregate_by_state_and_month(Dataset(spark, folder).base())


def severity_association(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the chi-square association between each model feature and severity."""
    dataset = Dataset(spark, folder)
    features = dataset.config.model_inputs
    return association.chi_square(select_examples(dataset.base(), features), features)


def severity_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Find combinations of conditions with high support and lift for a severity class."""
    dataset = Dataset(spark, folder)
    features = dataset.config.model_inputs
    return association.mine_severity_patterns(
        select_examples(dataset.base(), features), features
    )


def road_hotspots(spark: SparkSession, folder: str, radius: int = 2) -> DataFrame:
    """Find non-overlapping accident hotspots on each road, ranked within each state."""
    return outcomes.find_hotspots(Dataset(spark, folder).base(), radius)
