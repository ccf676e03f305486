"""The sequence classifier: exact gradients, a learned order signal, stable scores and persistence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bedside.operators.ordering import spread_keys
from bedside.operators.sequence import SequenceModel, fit_sequence_classifier, flatten, forward, init_params, \
    joint_loss_and_grads, loss_and_grads, score_sequences, training_pieces, unflatten, _pad
from bedside.plans import sequences
from bedside.presets import VITAL_ITEMS


def test_gradients_match_finite_differences():
    units = 4
    p = init_params(units, 3)
    rng = np.random.default_rng(1)
    x, m = _pad([rng.normal(size=5), rng.normal(size=2), rng.normal(size=4)])
    y = np.array([1.0, 0.0, 1.0])
    _, grads, _ = loss_and_grads(p, x, m, y)
    vec = flatten(p)
    g = flatten(grads)
    for idx in rng.choice(len(vec), size=25, replace=False):
        step = np.zeros_like(vec)
        step[idx] = 1e-6
        up = loss_and_grads(unflatten(vec + step, units), x, m, y)[0]
        down = loss_and_grads(unflatten(vec - step, units), x, m, y)[0]
        assert (up - down) / 2e-6 == pytest.approx(g[idx], abs=1e-6)


def _order_data(spark, n=400):
    # Invented sequences: the label is 1 when values rise and 0 when they fall, so order carries the signal.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(n):
        base = np.sort(rng.normal(size=int(rng.integers(3, 9))))
        label = i % 2
        seq = base if label == 1 else base[::-1]
        rows.append((i, [float(v) for v in seq], label, i % 4 != 0))
    return spark.createDataFrame(rows, "k long, seq array<double>, y int, train boolean")


def test_learns_order_and_scores_stably(spark, tmp_path):
    data = _order_data(spark)
    model = fit_sequence_classifier(data.where("train"), ["k"], "y", units=8, epochs=6, batch_size=1,
                                    shards=3, seed=1)
    assert model.n_train == data.where("train").count() and len(model.history) == 6
    test = data.where("NOT train")
    one = {r.k: r.probability for r in model.score(test.repartition(1), ["k", "y"]).collect()}
    many = {r.k: r.probability for r in model.score(test.repartition(7), ["k", "y"]).collect()}
    assert one.keys() == many.keys() and all(one[k] == pytest.approx(many[k], abs=1e-12) for k in one)
    labels = {r.k: r.y for r in test.collect()}
    acc = np.mean([(one[k] > 0.5) == (labels[k] == 1) for k in one])
    assert acc > 0.8
    model.save(spark, str(tmp_path / "m"))
    again = SequenceModel.load(spark, str(tmp_path / "m"))
    reloaded = {r.k: r.probability for r in again.score(test, ["k"]).collect()}
    assert all(reloaded[k] == pytest.approx(one[k], abs=1e-12) for k in one)


def test_shards_trained_together_have_the_gradients_of_each():
    rng = np.random.default_rng(4)
    params = [init_params(5, seed) for seed in range(3)]
    batches = [[rng.normal(size=n) for n in sizes] for sizes in ((4, 2), (1, 6), (3, 3))]
    labels = np.array([[1.0, 0.0], [0.0, 0.0], [1.0, 1.0]])
    x, m = [a.reshape(3, 2, -1) for a in _pad([s for batch in batches for s in batch])]
    loss, grads, prob = joint_loss_and_grads({k: np.stack([p[k] for p in params]) for k in params[0]}, x, m, labels,
                                             np.full((3, 2), 0.5))
    for at, (p, batch) in enumerate(zip(params, batches)):
        one = loss_and_grads(p, *_pad(batch), labels[at])
        assert loss[at] == pytest.approx(one[0]) and prob[at] == pytest.approx(one[2])
        assert flatten({k: g[at] for k, g in grads.items()}) == pytest.approx(flatten(one[1]), abs=1e-12)


def test_shards_train_in_the_precision_of_their_weights():
    params = {k: v[None].astype(np.float32) for k, v in init_params(5, 0).items()}
    x = np.ones((1, 1, 4), dtype=np.float32)
    loss, grads, prob = joint_loss_and_grads(params, x, x, x[:, :, 0], x[:, :, 0])
    assert {a.dtype for a in (loss, prob, *grads.values())} == {np.dtype(np.float32)}


def test_more_sequences_make_more_shards_and_all_are_learned(spark):
    data = _order_data(spark, 3000)
    model = fit_sequence_classifier(data.where("train"), ["k"], "y", units=8, epochs=6, shards=3, most=100, seed=1)
    assert model.n_train == 2250 and model.history[-1][2] > 0.8
    scored = model.score(data.where("NOT train"), ["k", "y"]).toPandas()
    assert ((scored["probability"] > 0.5) == (scored["y"] == 1)).mean() > 0.8


def test_long_sequences_are_scored_in_steps(spark):
    rng = np.random.default_rng(2)
    params = init_params(6, 1)
    seqs = [rng.normal(size=n) for n in (1, 3000, 7, 0, 40, 9, 2500, 7)]
    whole = [forward(params, *_pad([s]))[0][0] for s in seqs]
    for steps, together in ((1000, 256), (7, 2), (5000, 3)):
        assert score_sequences(params, seqs, steps, together) == pytest.approx(whole, abs=1e-12)
    rows = [(k, at // 100, s[at:at + 100].tolist()) for k, s in enumerate(seqs) for at in range(0, max(len(s), 1), 100)]
    chunks = spark.createDataFrame(rows[::-1], "k long, chunk int, seq array<double>").repartition(5)
    model = SequenceModel(6, flatten(params))
    got = {r.k: r.probability for r in model.score_chunks(chunks, ["k"]).collect()}
    assert [got[k] for k in range(len(seqs))] == pytest.approx(whole, abs=1e-12)


def test_one_long_sequence_fills_no_training_shard(spark):
    rows = [(i, [float(i)] * 20) for i in range(500)] + [(1000, [0.5] * 50_000)]
    pieces = training_pieces(spark.createDataFrame(rows, "k long, seq array<double>"), ["k"], "seq", 4, 1000)
    dealt = pieces.selectExpr("_shard", "size(seq) AS n", "k", "_piece").toPandas()
    sizes = dealt.groupby("_shard")["n"].sum()
    assert sizes.sum() == 60_000 and len(sizes) == 4 and sizes.max() < 2 * sizes.median() and dealt["n"].max() == 1000


def test_no_training_sequences(spark, tmp_path):
    charts = spark.createDataFrame([], "hadm_id long, itemid int, charttime timestamp_ntz, valuenum double")
    charts.write.parquet(str(tmp_path / "hypertension_charts.parquet"))
    cohort = spark.createDataFrame([(1, 1, 1)], "hadm_id long, hypertension int, train int")
    cohort.write.parquet(str(tmp_path / "hypertension_patients.parquet"))
    for job in (sequences.hypertension_sequence_models, sequences.sequence_model_persistence):
        assert job(spark, str(tmp_path)).count() == 0


def test_saved_models_score_identically(spark, sf0001):
    rows = sequences.sequence_model_persistence(spark, sf0001).collect()
    assert {r.signal for r in rows} <= set(VITAL_ITEMS.values()) and rows
    assert all(r.n_scored > 0 and r.max_abs_diff == 0.0 and r.n_unmatched == 0 for r in rows)


def test_sequence_curves_run_from_the_origin_to_one(spark, sf0001):
    curves = sequences.hypertension_sequence_roc(spark, sf0001).toPandas()
    assert len(curves) > 0
    for _, points in curves.groupby("signal"):
        ends = points.sort_values(["fpr", "tpr"])[["fpr", "tpr"]].to_numpy()
        assert tuple(ends[0]) == (0.0, 0.0) and tuple(ends[-1]) == (1.0, 1.0)


@pytest.mark.parametrize("n", [1, 7, 36])
def test_groups_numbered_by_spread_keys_get_a_partition_each(spark, n):
    keys = spread_keys(spark, n)
    dealt = spark.createDataFrame([(k,) for k in keys], "group long").repartition(n, "group")
    assert [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()] == [1] * n
