"""Test that the rule ensemble recovers a known rule and classifies held-out data. The low-quality text is synthetic."""

import math
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from railcast.llm import queries
from railcast.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from railcast.llm.rule_ensemble import (
    EnsembleSettings,
    RuleEnsemble,
    fit_lasso_logistic,
)
from tests.comparison import get_final_plan, collect_sorted
from tests.llm.corpus import (
    assert_unchanged_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

MANUAL_ENSEMBLE = RuleEnsemble(
    2.0, {"words <= 3.0D": -5.0, "symbol_share > 0.1D AND words > 3.0D": -4.0}
)


def test_job_is_accurate_on_held_out_labels(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir).toPandas()
    assert sorted(scores["doc_id"]) == sorted(
        pd.read_parquet(f"{medium_dir}/documents.parquet")["doc_id"]
    )
    assert list(scores["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores["doc_id"]
    ]
    assert (scores["predicted"] == (scores["score"] >= 0.3)).all()
    held_out = scores.query("held_out").merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    is_correct = held_out["predicted"] == held_out["quality"]
    assert is_correct.mean() >= 0.93
    assert is_correct.groupby(held_out["quality"]).mean().mean() >= 0.8


def test_held_out_labels_are_excluded_from_training(spark, small_dir, monkeypatch):
    monkeypatch.setattr(queries, "fit_quality_model", lambda docs, labels: labels)
    training_ids = collect_sorted(
        queries.train_quality_model(spark, small_dir), "doc_id"
    )
    assert training_ids and all(
        zlib.crc32(str(doc_id).encode()) % 5 for (doc_id,) in training_ids
    )


def test_learns_conjunction_with_sparse_rule_set(spark):
    feature_exprs = [f"pmod(xxhash64(id, '{name}'), 100) AS {name}" for name in "xyz"]
    training_df = spark.range(2_000, numPartitions=1).selectExpr(
        *feature_exprs, "double(x > 30 AND y <= 60) AS label"
    )
    data = np.array(training_df.collect())
    model = RuleEnsemble.fit(
        "xyz", data[:, :3], data[:, 3], EnsembleSettings(penalty=0.02)
    )
    assert (
        training_df.where((model.probability() > 0.5) != (col("label") == 1)).count()
        <= 20
    )
    assert len(model.rules) <= 12
    assert max(model.rules, key=model.rules.get) == "x > 30.5D AND y <= 60.5D"


def test_lasso_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    rule_matrix = rng.random((1_000, 12)) < 0.4
    labels = rng.random(1_000) < 0.2 + 0.4 * rule_matrix[:, 0] + 0.3 * rule_matrix[:, 1]
    intercept, *weights = fit_lasso_logistic(rule_matrix, labels, penalty=0.01)
    residuals = (1 / (1 + np.exp(-intercept - rule_matrix @ weights)) - labels) / 1_000
    gradients = residuals @ rule_matrix
    is_active = np.array(weights) != 0
    assert 2 <= is_active.sum() <= 6
    assert residuals.sum() == pytest.approx(0, abs=1e-6)
    assert gradients[is_active] == pytest.approx(
        -0.01 * np.sign(weights)[is_active], abs=1e-6
    )
    assert np.abs(gradients[~is_active]).max() <= 0.01


def test_text_statistics_match_hand_computed_values(spark):
    statistics = (
        spark.range(1).select(text_statistics(lit("Éa Éa 1.\n\n#\n#"))).first().asDict()
    )
    assert statistics == pytest.approx(
        {
            "words": 5,
            "word_length": 13 / 5,
            "word_variety": math.log(4) / math.log(6),
            "stutter_share": 2 / 5,
            "line_variety": 2 / 3,
            "capital_share": 2 / 13,
            "digit_share": 1 / 13,
            "punctuation_share": 1 / 13,
            "symbol_share": 2 / 13,
        }
    )


def test_training_limits_rows_and_ignores_invalid_labels(spark, monkeypatch):
    fit_calls = []
    monkeypatch.setattr(
        RuleEnsemble,
        "fit",
        lambda _, inputs, labels, __: fit_calls.append(zip(inputs[:, 0], labels)),
    )
    docs = make_documents_df(
        spark,
        [*make_edge_case_rows(), *[(n, generate_text(n, 20 + n)) for n in range(6)]],
    )
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (77, 1),
        (900, 0),
        (906, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    for max_rows in (100, 2):
        fit_quality_model(docs, labels, max_rows)
    words_and_labels, limited_rows = map(sorted, fit_calls)
    assert words_and_labels == [(0, 0), (20, 1), (21, 0), (120, 1), (120, 1)]
    assert len(limited_rows) == 2


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(0, 1)], 0.75), ([(0, 1), (1, 0)], 0.5)]
)
def test_uninformative_labels_give_constant_score(spark, marks, score):
    docs = make_documents_df(spark, [(0, "same"), (1, "same")])
    model = fit_quality_model(
        docs, spark.createDataFrame(marks, "doc_id long, quality int")
    )
    assert collect_sorted(score_quality(docs, model)) == [
        (0, pytest.approx(score)),
        (1, pytest.approx(score)),
    ]


def test_edge_case_rows_are_scored_and_filtered_in_one_pass_without_udfs(spark):
    docs = make_documents_df(spark, [*make_edge_case_rows(), (1, "a$$ b%% c&& d##")])
    scores = dict(score_quality(docs, MANUAL_ENSEMBLE).collect())
    filtered_df = drop_low_quality(docs, MANUAL_ENSEMBLE, 0.3)
    assert scores[900] == scores[901] == pytest.approx(1 / (1 + math.exp(3)))
    assert [doc_id for (doc_id,) in collect_sorted(filtered_df, "doc_id")] == [
        None,
        904,
        906,
        906,
        907,
        907,
    ]
    assert_unchanged_columns(filtered_df, docs)
    plan = get_final_plan(filtered_df)
    assert "Python" not in plan and plan.count("regexp_extract_all(coalesce(text") <= 5
    assert drop_low_quality(
        make_documents_df(spark, []), MANUAL_ENSEMBLE, 0.3
    ).isEmpty()
