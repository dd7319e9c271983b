"""Test data splits, trees and evaluation using brute-force references and held-out accuracy."""

import json
import os
from collections import Counter, defaultdict
from statistics import mean

import pytest

from tests import brute_force
from tests.builders import base_row, make_dataframe, write_dataset
from tests.support import assert_same_rows, collect_by_key, collect_rows, run_sql
from wreckon.errors import InputError, QualityError
from wreckon.mining.examples import select_examples
from wreckon.mining.growth import grow_tree
from wreckon.mining.split import require_disjoint
from wreckon.mining.training import COMPARISON_DDL, DEPTHS, OVERALL_METRICS
from wreckon.plans import train
from wreckon.queries import cleaning_sql, modelling, modelling_sql
from wreckon.queries.shared_sql import MODEL_INPUTS
from wreckon.schema import CLASSES, FATAL, INJURED, NO_VICTIMS
from wreckon.session import settings
from wreckon.sources.dataset import Dataset
from wreckon.sources.tables import create_small_dataframe


@pytest.fixture(scope="module", params=["supplied", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def examples(spark, folder):
    splits_by_id = collect_by_key(modelling.stratified_split(spark, folder), "id")
    rows = run_sql(modelling_sql.TRAINING_TABLE, folder)
    assert len(splits_by_id) == len(rows)
    return [splits_by_id[row["id"]] | row for row in rows]


def test_split_is_exactly_stratified_and_independent_of_id_order(examples):
    for label in CLASSES.values():
        rows = sorted(
            (row for row in examples if row["classe"] == label),
            key=lambda row: int(row["id"]),
        )
        fold_sizes = Counter(row["dobra"] for row in rows)
        test_count = fold_sizes.pop(None)
        assert (
            test_count
            == round(len(rows) / 5)
            == sum(row["conjunto"] == "teste" for row in rows)
        )
        assert (
            sorted(fold_sizes) == [0, 1, 2, 3, 4]
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
        if len(rows) >= 2000:
            first_half_test_count = sum(
                row["dobra"] is None for row in rows[: len(rows) // 2]
            )
            assert 0.4 <= first_half_test_count / test_count <= 0.6


def test_tree_rules_match_brute_force(spark, folder, examples):
    expected = [
        {
            "caminho": path,
            "profundidade": len(path) - 1,
            **dict(zip(("entrada", "categoria"), node.test or (None, None))),
            **{name: node.counts[label] for name, label in CLASSES.items()},
            "classe_prevista": node.prediction,
        }
        for path, node in brute_force.grow(
            examples, MODEL_INPUTS, 4, balanced=True
        ).items()
    ]
    assert_same_rows(collect_rows(modelling.tree_rules(spark, folder)), expected)


def test_feature_importances_match_brute_force(spark, folder, examples):
    gains = defaultdict(list)
    for node in brute_force.grow(examples, MODEL_INPUTS, 10, balanced=True).values():
        if node.test:
            gains["_".join(node.test)].append(node.gain)
    total_gain = sum(map(sum, gains.values()))
    top_features = sorted(gains, key=lambda feature: (-sum(gains[feature]), feature))[
        :25
    ]
    expected = [
        {
            "atributo": feature,
            "posicao": rank,
            "importancia": sum(gains[feature]) / total_gain,
            "divisoes": len(gains[feature]),
        }
        for rank, feature in enumerate(top_features, 1)
    ]
    assert_same_rows(collect_rows(modelling.tree_importances(spark, folder)), expected)


def test_depth_search_matches_brute_force_cross_validation(spark, folder, examples):
    cv_results = collect_by_key(
        modelling.depth_search(spark, folder), "profundidade", "dobra"
    )
    assert len(cv_results) == 5 * len(DEPTHS)
    scores = defaultdict(list)
    for (depth, fold), row in cv_results.items():
        train_examples = [
            example for example in examples if example["dobra"] not in (None, fold)
        ]
        tree = brute_force.grow(train_examples, MODEL_INPUTS, depth, balanced=True)
        label_pairs = [
            (e["classe"], brute_force.predict(tree, e))
            for e in examples
            if e["dobra"] == fold
        ]
        assert (row["exemplos"], row["macro_f1"]) == (
            len(label_pairs),
            pytest.approx(brute_force.macro_f1(label_pairs)),
        )
        scores[depth].append(row["macro_f1"])
    best_depth = max(DEPTHS, key=lambda depth: mean(scores[depth]))
    for (depth, _), row in cv_results.items():
        assert (row["media"], row["escolhida"]) == (
            pytest.approx(mean(scores[depth])),
            depth == best_depth,
        )
    assert 0.34 <= mean(scores[best_depth]) <= 0.65


@pytest.mark.parametrize("balanced", [False, True], ids=["unweighted", "balanced"])
def test_held_out_metrics_match_reference(spark, folder, examples, balanced):
    query = modelling.train_balanced_tree if balanced else modelling.train_severity_tree
    report = collect_by_key(query(spark, folder), "modelo", "classe")
    tree_metrics = report["arvore", FATAL]
    baseline_metrics = report["referencia", FATAL]
    train_examples = [
        example for example in examples if example["conjunto"] == "treino"
    ]
    tree = brute_force.grow(
        train_examples, MODEL_INPUTS, tree_metrics["profundidade"], balanced
    )
    label_pairs = [
        (e["classe"], brute_force.predict(tree, e))
        for e in examples
        if e["conjunto"] == "teste"
    ]

    for true_label in CLASSES.values():
        row = report["arvore", true_label]
        assert [row[f"prev_{name}"] for name in CLASSES] == [
            label_pairs.count((true_label, p)) for p in CLASSES.values()
        ]
    assert tree_metrics["macro_f1"] == pytest.approx(
        brute_force.macro_f1(label_pairs), abs=5e-5
    )
    assert tree_metrics["acuracia_global"] == pytest.approx(
        mean(a == p for a, p in label_pairs), abs=5e-5
    )
    for expected in run_sql(modelling_sql.MAJORITY_BASELINE, folder):
        assert report["referencia", expected["classe"]] == expected | {
            "modelo": "referencia",
            "profundidade": None,
        }
    if balanced:
        assert 0.44 <= tree_metrics["acuracia_balanceada"] <= 0.70
        assert all(report["arvore", label]["recall"] > 0 for label in CLASSES.values())
    else:
        assert (
            tree_metrics["acuracia_global"]
            >= baseline_metrics["acuracia_global"] - 0.03
        )


@pytest.mark.parametrize("folder", ["awkward"], indirect=True)
def test_model_comparison_evaluates_trees_and_baseline_on_same_test_set(
    spark, folder, examples
):
    comparison_df = modelling.model_comparison(spark, folder)
    assert (
        comparison_df.dtypes == create_small_dataframe(spark, [], COMPARISON_DDL).dtypes
    )
    metrics_by_model = collect_by_key(comparison_df, "modelo")
    baseline_metrics = metrics_by_model.pop("referencia")
    assert (
        baseline_metrics["macro_f1"]
        == run_sql(modelling_sql.MAJORITY_BASELINE, folder)[0]["macro_f1"]
    )
    assert (
        metrics_by_model.keys() == {"arvore", "arvore_balanceada"}
        and not baseline_metrics["supera_macro_f1"]
    )

    train_examples = [
        example for example in examples if example["conjunto"] == "treino"
    ]
    test_examples = [example for example in examples if example["conjunto"] == "teste"]
    for name, metrics in metrics_by_model.items():
        tree = brute_force.grow(
            train_examples, MODEL_INPUTS, metrics["profundidade"], name != "arvore"
        )
        label_pairs = [
            (example["classe"], brute_force.predict(tree, example))
            for example in test_examples
        ]
        assert metrics["macro_f1"] == pytest.approx(
            brute_force.macro_f1(label_pairs), abs=5e-5
        )
        for metric in OVERALL_METRICS:
            assert metrics[f"supera_{metric}"] == (
                metrics[metric] > baseline_metrics[metric]
            )


def test_tree_outperforms_baseline_on_large_dataset(spark, supplied):
    large_dataset_dir = os.path.join(os.path.dirname(supplied), "sf0.1")
    report = collect_by_key(
        modelling.train_severity_tree(spark, large_dataset_dir), "modelo", "classe"
    )
    tree_metrics = report["arvore", FATAL]
    baseline_metrics = report["referencia", FATAL]
    assert (
        sum(report["arvore", label]["suporte"] for label in CLASSES.values())
        >= 40_000 / 5
    )
    assert 0.03 <= tree_metrics["macro_f1"] - baseline_metrics["macro_f1"] <= 0.35
    assert tree_metrics["acuracia_global"] >= baseline_metrics["acuracia_global"] - 0.03


def test_scores_new_accidents_with_tree_trained_on_published_base(
    spark, folder, supplied, examples
):
    tree = brute_force.grow(examples, MODEL_INPUTS, 4, balanced=True)
    expected = [
        {
            "id": row["id"],
            "classe_registrada": row["classificacao_acidente"],
            "classe_prevista": brute_force.predict(
                tree,
                {feature: str(row[feature] or "(ausente)") for feature in MODEL_INPUTS},
            ),
        }
        for row in run_sql(cleaning_sql.CLEAN_BASE, folder)
    ]
    assert_same_rows(
        collect_rows(modelling.score_new_accidents(spark, folder)), expected
    )
    if folder == supplied:
        recalls = (
            mean(
                row["classe_prevista"] == label
                for row in expected
                if row["classe_registrada"] == label
            )
            for label in CLASSES.values()
        )
        assert 0.46 <= mean(recalls) <= 0.70


def test_split_tie_break_prefers_first_feature_and_smallest_category(spark):
    rows = [
        {"a": a, "b": b, "classe": label}
        for a, b, label in (("y", "p", NO_VICTIMS), ("x", "q", FATAL))
    ] * 3
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        tree = grow_tree(
            create_small_dataframe(spark, rows, "a STRING, b STRING, classe STRING"),
            ["a", "b"],
            4,
            True,
            min_leaf=3,
        )
    assert list(tree.rules()) == [
        f"a = x -> {FATAL} (n=3)",
        f"a != x -> {NO_VICTIMS} (n=3)",
    ]
    assert tree.prediction("r") == FATAL


def test_training_job_writes_a_model_that_can_be_reloaded(
    spark, config, awkward, tmp_path
):
    base_df = Dataset(spark, awkward).base()
    train.run(
        base_df,
        config.model_inputs,
        None,
        str(tmp_path),
        True,
        depths=[2, 5],
        min_support=400,
    )
    model_dir = tmp_path / "balanced_tree"
    assert [path.name for path in tmp_path.iterdir()] == [model_dir.name]

    summary = json.loads((model_dir / "summary.json").read_text("utf-8"))
    assert (
        summary["profundidade"] in (2, 5)
        and summary["arvore_supera_referencia"]["macro_f1"]
    )
    low_support_classes = summary["classes_abaixo_do_minimo"]
    assert FATAL in low_support_classes and INJURED not in low_support_classes
    tree = train.load_tree(spark, str(model_dir / "model.json"))
    assert (model_dir / "rules.txt").read_text("utf-8").splitlines() == list(
        tree.truncated(4).rules()
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(str(model_dir / "importances"))),
        tree.importances(),
    )


def test_single_class_yields_empty_results_and_root_only_tree(spark, tmp_path):
    folder = write_dataset(
        tmp_path, occurrences=[base_row(i, INJURED) for i in range(120)]
    )
    for query in (
        modelling.train_severity_tree,
        modelling.depth_search,
        modelling.tree_importances,
    ):
        assert query(spark, folder).isEmpty()
    assert [
        row["caminho"] for row in collect_rows(modelling.tree_rules(spark, folder))
    ] == ["r"]


def test_training_handles_empty_folds_and_empty_test_set(spark, tmp_path):
    folder = write_dataset(tmp_path, occurrences=[base_row(0), base_row(1)])
    report = collect_by_key(
        modelling.train_severity_tree(spark, folder), "modelo", "classe"
    )
    assert len(report) == 4 and report["arvore", INJURED]["profundidade"] == 3
    assert {(row["suporte"], row["macro_f1"]) for row in report.values()} == {(0, 0)}


@pytest.mark.parametrize(
    "query",
    [
        modelling.stratified_split,
        modelling.depth_search,
        modelling.tree_rules,
        modelling.score_new_accidents,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).isEmpty()


def test_train_test_overlap_raises_quality_error(spark):
    split_df = spark.createDataFrame(
        [("1", "treino"), ("1", "teste")], "id STRING, conjunto STRING"
    )
    with pytest.raises(QualityError, match="both"):
        require_disjoint(split_df)


def test_missing_feature_column_raises_input_error(spark):
    with pytest.raises(InputError, match="uso_solo"):
        select_examples(
            make_dataframe(spark, "occurrences", []).drop("uso_solo"), MODEL_INPUTS
        )
