"""Fitted logistic models meet their optimality conditions; scores, rankings and persistence behave."""

import numpy as np
import pandas as pd
import pytest

from bedside.operators.features import fit_min_max_sets
from bedside.operators.linear import LinearModel, fit_logistic_sets, rank_influence
from bedside.plans import hypertension
from bedside.presets import VITAL_ITEMS
from tests.conftest import duck_query


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def test_sets_fitted_together_reach_their_own_optimum(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 3)) * [1, 50, 0] + [0, 1000, 7]
    y = (rng.random(600) < _sigmoid(2 * x[:, 0] - 3)).astype(int)
    rows = [(int(label), *map(float, row)) for label, row in zip(y, x)]
    rows = [(r[0], None if i % 5 == 0 else r[1], r[2], r[3]) for i, r in enumerate(rows)] + [(None, 0.0, 0.0, 7.0), (2, 0.0, 0.0, 7.0)]
    df = spark.createDataFrame(rows, "y int, a double, b double, c double")
    sets = {"a": ["a"], "bc": ["b", "c"], "all": ["c", "a", "b"]}
    scalers = fit_min_max_sets(df.where("y IN (0, 1)"), sets)
    for name, model in fit_logistic_sets(df, sets, "y", C=3.0, scalers=scalers).items():
        cols = np.array([[np.nan if v is None else v for v in r[1:]] for r in rows[:600]])[:, ["abc".index(c) for c in sets[name]]]
        known = ~np.isnan(cols).any(axis=1)
        cols, low, high = cols[known], cols[known].min(axis=0), cols[known].max(axis=0)
        assert [scalers[name].stats[c] for c in sets[name]] == list(zip(low, high))
        scaled = (cols - low) / np.where(high > low, high - low, 1)
        residual = _sigmoid(scaled @ model.coefficients + model.intercept) - y[known]
        assert model.n_train == known.sum() == (600 if name == "bc" else 480)
        assert np.abs(np.array(model.coefficients) + 3 * scaled.T @ residual).max() < 1e-6
        assert abs(residual.sum()) < 1e-6 and model.objective_history == sorted(model.objective_history, reverse=True)


def test_one_class_and_no_rows(spark):
    df = spark.createDataFrame([(1, 0.5, None), (1, 2.0, None)], "y int, a double, b double")
    model = fit_logistic_sets(df, {"a": ["a"]}, "y")["a"]
    assert (model.coefficients, model.intercept, model.n_train) == ([0.0], np.inf, 2)
    assert [r.probability for r in model.score(df).collect()] == [1.0, 1.0]
    with pytest.raises(ValueError, match="no training rows for b"):
        fit_logistic_sets(df, {"a": ["a"], "b": ["b"]}, "y")


def test_influence_ranking_ties_by_name(spark):
    coefs = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", -2.0), ("d", 0.0), ("e", 0.5), ("f", -0.5)],
                                  "feature string, coef double")
    rows = rank_influence(coefs, "feature", k=2).collect()
    got = {(r.kind, r.rank): r.feature for r in rows}
    assert got[("high", 1)] == "a" and got[("high", 2)] == "b"
    assert got[("low", 1)] == "c" and got[("zero", 1)] == "d" and got[("zero", 2)] == "e"


def test_hypertension_models_report_every_set(spark, sf001, tmp_path):
    metrics = hypertension.hypertension_vitals_models(spark, sf001, str(tmp_path / "h")).collect()
    assert sorted(r.feature_set for r in metrics) == ["all", "bpmm", "heartrate", "rbpm", "spo2"]
    for r in metrics:
        assert r.n_train > 0 and r.n_test > 0 and 0.0 <= r.f1 <= 1.0


def _auc(labels, scores):
    """Share of (positive, negative) pairs in the right order, ties as one half."""
    pos, neg = (np.array([s for y, s in zip(labels, scores) if y == k]) for k in (1, 0))
    return float(np.mean((pos[:, None] > neg) + 0.5 * (pos[:, None] == neg)))


def test_hypertension_metrics_and_curves_follow_from_the_scores(spark, sf001):
    metrics = {r.feature_set: r for r in hypertension.hypertension_vitals_models(spark, sf001).collect()}
    scores = hypertension.hypertension_vitals_scores(spark, sf001).toPandas()
    curves = hypertension.hypertension_vitals_roc(spark, sf001).toPandas()
    assert set(scores["feature_set"]) == set(curves["feature_set"]) == set(metrics)
    for name, rows in scores.groupby("feature_set"):
        assert rows["hadm_id"].is_unique and len(rows) == metrics[name].n_test
        assert metrics[name].auc == pytest.approx(_auc(rows["hypertension"], rows["probability"]), abs=1e-6)
        ends = curves[curves["feature_set"] == name].sort_values(["fpr", "tpr"])[["fpr", "tpr"]].to_numpy()
        assert tuple(ends[0]) == (0.0, 0.0) and tuple(ends[-1]) == (1.0, 1.0)


def test_uncoded_hypertension_follows_from_the_saved_model(spark, sf001, tmp_path):
    found = hypertension.uncoded_hypertension_review(spark, sf001, str(tmp_path)).toPandas().set_index("hadm_id")
    model = LinearModel.load(spark, str(tmp_path / "model"))
    ranges = duck_query(sf001, "SELECT itemid, min(valuenum) a, max(valuenum) b FROM hypertension_charts GROUP BY 1")
    events = duck_query(sf001, "SELECT hadm_id, itemid, valuenum FROM chartevents").merge(ranges, on="itemid")
    events["valuenum"] = events["valuenum"].where(events["valuenum"].between(events["a"], events["b"]))
    stats = events.groupby(["hadm_id", "itemid"])["valuenum"].agg(["size", "min", "max", "mean"])
    stats = stats[stats["size"] >= 2].unstack("itemid")
    columns = {f"{name}_{s}": stats[s, code] for code, name in VITAL_ITEMS.items() for s in ("min", "max", "mean")}
    features = pd.DataFrame(columns).dropna()
    assert sorted(features.index) == sorted(found.index) and len(found) > 50
    margin = model.intercept
    for name, weight in zip(model.features, model.coefficients):
        low, high = model.scaler.stats[name]
        margin = margin + weight * (features[name] - low) / (high - low)
    assert found["probability"].sort_index().to_numpy() == pytest.approx((1 / (1 + np.exp(-margin))).sort_index().to_numpy())
    coded = set(duck_query(sf001, "SELECT hadm_id FROM diagnoses_icd WHERE icd9_code SIMILAR TO '40[1-5].*'")["hadm_id"])
    assert (found["coded"] == [int(i in coded) for i in found.index]).all() and found["coded"].nunique() == 2
    assert (found["review"] == ((found["probability"] > 0.4) & (found["coded"] == 0))).all()
