"""Tests for how many times the large jobs scan their input, measured by the rows Spark produces."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from tests.support import assert_same_rows, collect_by_key, collect_rows, run_sql
from wreckon.mining import training
from wreckon.mining.examples import select_examples
from wreckon.mining.split import split_examples
from wreckon.plans import clean, diagnose, validate
from wreckon.queries import cleaning_sql, diagnosis_sql, validation_sql
from wreckon.queries.validation import LIMITS
from wreckon.sources.dataset import Dataset
from wreckon.validation.rules import Rulebook


class ScanCountingTable:
    """Wrap a DataFrame to count scans that read any column; plain row counts are not tracked."""

    def __init__(self, table: DataFrame):
        self._size = table.count()
        self._produced = rows_scanned = table.sparkSession.sparkContext.accumulator(0)

        def count_rows(batch):
            rows_scanned.add(len(batch))
            return batch

        tracked_df = table.withColumn(
            "_tick", arrow_udf(count_rows, "long")(xxhash64(table.columns[0]))
        )
        self.table = tracked_df.selectExpr(
            *(f"nvl2(_tick, {name}, NULL) AS {name}" for name in table.columns)
        )

    @property
    def passes(self) -> float:
        return self._produced.value / self._size


def assert_output_matches_sql(spark, path, sql, data_dir):
    assert_same_rows(
        collect_rows(spark.read.parquet(str(path))), run_sql(sql, data_dir)
    )


def test_cleaning_scans_at_most_six_times_and_matches_reference_sql(
    spark, awkward, tmp_path
):
    dataset = Dataset(spark, awkward)
    raw = ScanCountingTable(dataset.raw_rows())
    clean.run(raw.table, dataset.config, str(tmp_path))
    assert 1 <= raw.passes <= 6
    for name, sql in {
        "fields_for_review": cleaning_sql.FIELDS_FOR_REVIEW,
        "layout_labels": cleaning_sql.LAYOUT_LABELS,
        "reconciliation": cleaning_sql.ROW_RECONCILIATION,
        "before_after": cleaning_sql.QUALITY_BEFORE_AFTER,
        "conversion_failures": cleaning_sql.CONVERSION_FAILURES,
    }.items():
        assert_output_matches_sql(spark, tmp_path / name, sql, awkward)


def test_diagnosis_scans_at_most_four_times_and_matches_reference_sql(
    spark, awkward, tmp_path
):
    dataset = Dataset(spark, awkward)
    raw = ScanCountingTable(dataset.raw_rows())
    diagnose.run(raw.table, dataset.config, str(tmp_path))
    assert 1 <= raw.passes <= 4
    summary = json.loads((tmp_path / "summary.json").read_text())
    assert_same_rows([summary["granularidade"]], run_sql(diagnosis_sql.GRAIN, awkward))
    assert_same_rows(
        [summary["datas_e_idades"]], run_sql(diagnosis_sql.DATES_AND_AGES, awkward)
    )
    assert_same_rows(
        summary["somas_de_vitimas"],
        run_sql(diagnosis_sql.VICTIM_SUM_INFLATION, awkward),
    )
    duplicate_counts = [
        group["excedentes"]
        for group in run_sql(diagnosis_sql.EXACT_DUPLICATES, awkward)
    ]
    assert summary["duplicatas_exatas"] == {
        "grupos": len(duplicate_counts),
        "duplicatas": sum(duplicate_counts),
    }
    assert_output_matches_sql(
        spark,
        tmp_path / "category_frequencies",
        diagnosis_sql.CATEGORY_FREQUENCIES,
        awkward,
    )


def test_validation_scans_at_most_three_times_and_reports_low_support_classes(
    spark, awkward, tmp_path
):
    dataset = Dataset(spark, awkward)
    drafts = ScanCountingTable(dataset.drafts())
    result = validate.run(
        drafts.table,
        dataset.manifests(),
        Rulebook(dataset.config, LIMITS),
        str(tmp_path),
    )
    assert 1 <= drafts.passes <= 3
    assert_output_matches_sql(
        spark, tmp_path / "before_after", validation_sql.DECLARED_AND_MEASURED, awkward
    )
    support_failures = collect_by_key(
        result.rules.filter("regra = 'M404' AND status = 'FALHOU'"), "lote"
    ).values()
    assert support_failures and all(
        len(rule["exemplos"]) == min(rule["violacoes"], 5) for rule in support_failures
    )
    assert all(
        int(example["valores"][1]) < 30
        for rule in support_failures
        for example in rule["exemplos"]
    )


def test_training_computes_split_once(spark, awkward):
    dataset = Dataset(spark, awkward)
    baseline_input, training_input = (
        ScanCountingTable(select_examples(dataset.base(), dataset.config.model_inputs))
        for _ in range(2)
    )
    collect_rows(split_examples(baseline_input.table))
    training.HoldoutSplit(training_input.table, dataset.config.model_inputs)
    assert 1 <= training_input.passes == baseline_input.passes
