"""A one-layer LSTM binary classifier over variable-length value sequences, trained data-parallel.

MLlib has no recurrent model, so the network is a small NumPy helper: one
LSTM layer (tanh cell, logistic gates, input/forget/cell/output order) read
at the last step, one logistic output unit, binary cross-entropy and Adam.

Training runs on Spark. Sequences are hashed into shards of bounded size. In
each epoch every shard starts from the same weights and optimiser state, makes
one pass over its sequences in a seeded order, and ends in a state of its own;
the new global state is the example-weighted average (federated averaging).
A task takes its shards forward together, a step of each at a time.
With a single shard and batches of one this is plain sequential training.
Scoring is a ``mapInPandas`` forward pass with the weights shipped in the
task closure (about 4,400 numbers).
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bedside.operators.ordering import spread_keys

# Executors may not have this package installed; ship its functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEARNING_RATE = 0.001
BETA1, BETA2, EPSILON = 0.9, 0.999, 1e-7
NAMES = ("W", "U", "b", "w_out", "b_out")


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-x))


def init_params(units: int, seed: int) -> dict[str, np.ndarray]:
    """Glorot-uniform input and output weights, orthogonal recurrent weights, forget-gate bias of one."""
    rng = np.random.default_rng(seed)
    lim_in = math.sqrt(6.0 / (1 + 4 * units))
    q, r = np.linalg.qr(rng.normal(size=(4 * units, units)))
    q = q * np.sign(np.diag(r))
    b = np.zeros(4 * units)
    b[units:2 * units] = 1.0
    lim_out = math.sqrt(6.0 / (units + 1))
    return {"W": rng.uniform(-lim_in, lim_in, size=(1, 4 * units)), "U": q.T.copy(), "b": b,
            "w_out": rng.uniform(-lim_out, lim_out, size=units), "b_out": np.zeros(1)}


def flatten(params: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([params[n].ravel() for n in NAMES])


def unflatten(vec: np.ndarray, units: int) -> dict[str, np.ndarray]:
    shapes = {"W": (1, 4 * units), "U": (units, 4 * units), "b": (4 * units,), "w_out": (units,), "b_out": (1,)}
    out, pos = {}, 0
    for n in NAMES:
        size = int(np.prod(shapes[n]))
        out[n] = np.asarray(vec[pos:pos + size], dtype=float).reshape(shapes[n])
        pos += size
    return out


def _pad(seqs: list) -> tuple[np.ndarray, np.ndarray]:
    t_max = max(len(s) for s in seqs)
    x = np.zeros((len(seqs), t_max))
    m = np.zeros((len(seqs), t_max))
    for i, s in enumerate(seqs):
        x[i, :len(s)] = s
        m[i, :len(s)] = 1.0
    return x, m


def advance(p: dict[str, np.ndarray], x: np.ndarray, m: np.ndarray, h: np.ndarray, c: np.ndarray,
            cache: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The LSTM's state after some more steps of padded sequences; masked steps carry it unchanged."""
    t_max, units = x.shape[1], p["U"].shape[0]
    for t in range(t_max):
        z = x[:, t:t + 1] * p["W"] + h @ p["U"] + p["b"]
        i, f = _sigmoid(z[:, :units]), _sigmoid(z[:, units:2 * units])
        g, o = np.tanh(z[:, 2 * units:3 * units]), _sigmoid(z[:, 3 * units:])
        c_new = f * c + i * g
        tc = np.tanh(c_new)
        h_new = o * tc
        mt = m[:, t:t + 1]
        if cache is not None:
            cache.append((h, c, i, f, g, o, tc, mt))
        h = mt * h_new + (1 - mt) * h
        c = mt * c_new + (1 - mt) * c
    return h, c


def verdict(p: dict[str, np.ndarray], h: np.ndarray) -> np.ndarray:
    """Probability of the label at a state."""
    return _sigmoid(h @ p["w_out"] + p["b_out"][0])


def forward(p: dict[str, np.ndarray], x: np.ndarray, m: np.ndarray, keep: bool = False):
    """Run the LSTM over whole padded sequences."""
    start, cache = np.zeros((len(x), p["U"].shape[0])), []
    h, _ = advance(p, x, m, start, start, cache if keep else None)
    return verdict(p, h), h, cache


def score_sequences(p: dict[str, np.ndarray], seqs: list, steps: int = 1000, together: int = 256) -> np.ndarray:
    """Probability of each sequence. Up to ``together`` of similar length are padded, ``steps`` values at a time."""
    out = np.zeros(len(seqs))
    order = np.argsort([len(s) for s in seqs], kind="stable")
    for at in range(0, len(order), together):
        rows = order[at:at + together]
        h = c = np.zeros((len(rows), p["U"].shape[0]))
        for start in range(0, len(seqs[rows[-1]]), steps):
            # The shorter sequences stand first and are left out once they have ended.
            open_ = np.array([len(seqs[r]) > start for r in rows])
            part = _pad([np.asarray(seqs[r][start:start + steps], dtype=float) for r in rows[open_]])
            h, c = h.copy(), c.copy()
            h[open_], c[open_] = advance(p, *part, h[open_], c[open_])
        out[rows] = verdict(p, h)
    return out


def loss_and_grads(p: dict[str, np.ndarray], x: np.ndarray, m: np.ndarray, y: np.ndarray):
    """Mean binary cross-entropy over the batch and its gradients by backpropagation through time."""
    prob, h_last, cache = forward(p, x, m, keep=True)
    n = x.shape[0]
    units = p["U"].shape[0]
    eps = 1e-7
    pc = np.clip(prob, eps, 1 - eps)
    loss = float(-np.mean(y * np.log(pc) + (1 - y) * np.log(1 - pc)))
    dlogit = (prob - y) / n
    grads = {k: np.zeros_like(v) for k, v in p.items()}
    grads["w_out"] = h_last.T @ dlogit
    grads["b_out"] = np.array([dlogit.sum()])
    dh = np.outer(dlogit, p["w_out"])
    dc = np.zeros((n, units))
    for t in range(x.shape[1] - 1, -1, -1):
        h_prev, c_prev, i, f, g, o, tc, mt = cache[t]
        dct = dc + dh * o * (1 - tc * tc)
        dz = np.concatenate([dct * g * i * (1 - i), dct * c_prev * f * (1 - f), dct * i * (1 - g * g),
                             dh * tc * o * (1 - o)], axis=1) * mt
        grads["W"] += x[:, t:t + 1].T @ dz
        grads["U"] += h_prev.T @ dz
        grads["b"] += dz.sum(axis=0)
        dh = mt * (dz @ p["U"].T) + (1 - mt) * dh
        dc = mt * (dct * f) + (1 - mt) * dc
    return loss, grads, prob


def _train_pass(vec, m_vec, v_vec, step, seqs, labels, units, batch_size, seed):
    p = unflatten(vec, units)
    mom = unflatten(m_vec, units)
    vel = unflatten(v_vec, units)
    order = np.random.default_rng(seed).permutation(len(seqs))
    total_loss, correct = 0.0, 0
    for start in range(0, len(order), batch_size):
        idx = order[start:start + batch_size]
        x, msk = _pad([seqs[i] for i in idx])
        y = labels[idx]
        loss, grads, prob = loss_and_grads(p, x, msk, y)
        total_loss += loss * len(idx)
        correct += int(np.sum((prob > 0.5) == (y > 0.5)))
        step += 1
        for k in NAMES:
            mom[k] = BETA1 * mom[k] + (1 - BETA1) * grads[k]
            vel[k] = BETA2 * vel[k] + (1 - BETA2) * grads[k] ** 2
            m_hat = mom[k] / (1 - BETA1 ** step)
            v_hat = vel[k] / (1 - BETA2 ** step)
            p[k] = p[k] - LEARNING_RATE * m_hat / (np.sqrt(v_hat) + EPSILON)
    return flatten(p), flatten(mom), flatten(vel), step, total_loss, correct


def joint_loss_and_grads(p: dict[str, np.ndarray], x: np.ndarray, m: np.ndarray, y: np.ndarray, share: np.ndarray):
    """:func:`loss_and_grads` of several shards at once, each with weights of its own.

    Every array has the shards as first axis. ``share`` (shards x batch) weighs
    the sequences of a batch; 0 leaves one out. Returns losses, gradients and probabilities.
    """
    n, batch, t_max = x.shape
    units, cache = p["U"].shape[1], []
    h = c = np.zeros((n, batch, units), dtype=x.dtype)
    bias = p["b"][:, None]
    for t in range(t_max):
        z = x[:, :, t:t + 1] * p["W"] + h @ p["U"] + bias
        gates = _sigmoid(z)
        i, f, o = gates[..., :units], gates[..., units:2 * units], gates[..., 3 * units:]
        g, mt = np.tanh(z[..., 2 * units:3 * units]), m[:, :, t:t + 1]
        c_new = f * c + i * g
        tc = np.tanh(c_new)
        cache.append((h, c, i, f, g, o, tc, mt))
        h, c = h + mt * (o * tc - h), c + mt * (c_new - c)
    prob = _sigmoid((h @ p["w_out"][:, :, None])[..., 0] + p["b_out"])
    pc = np.clip(prob, 1e-7, 1 - 1e-7)
    loss = -(share * (y * np.log(pc) + (1 - y) * np.log(1 - pc))).sum(axis=1)
    dlogit = (prob - y) * share
    grads = {"w_out": (dlogit[:, None] @ h)[:, 0], "b_out": dlogit.sum(axis=1, keepdims=True)}
    dh, dc, back = dlogit[..., None] * p["w_out"][:, None], np.zeros_like(h), p["U"].transpose(0, 2, 1)
    slopes = np.zeros((n, t_max, batch, 4 * units), dtype=x.dtype)
    for t in range(t_max - 1, -1, -1):
        _, c_prev, i, f, g, o, tc, mt = cache[t]
        dct = dc + dh * o * (1 - tc * tc)
        dz = np.concatenate([dct * g * i * (1 - i), dct * c_prev * f * (1 - f), dct * i * (1 - g * g),
                             dh * tc * o * (1 - o)], axis=2) * mt
        slopes[:, t] = dz
        dh, dc = dz @ back + (1 - mt) * dh, mt * (dct * f) + (1 - mt) * dc
    slopes = slopes.reshape(n, t_max * batch, -1)
    before = np.stack([step[0] for step in cache], axis=1).reshape(n, t_max * batch, units)
    grads |= {"U": before.transpose(0, 2, 1) @ slopes, "b": slopes.sum(axis=1),
              "W": x.transpose(0, 2, 1).reshape(n, 1, -1) @ slopes}
    return loss, grads, prob


def _train_together(vec, m_vec, v_vec, step, shards, units, batch_size, seed):
    """One pass of every shard (sequences, labels) from the same state; returns the averaged state and sums.

    The order of a pass is drawn over the ranks by length, so sequences of
    similar length meet and little is padded. The pass runs in single precision,
    on arrays with a row of all weights for each shard.
    """
    shards = sorted(shards, key=lambda s: -len(s[0]))
    ranks = [sorted(range(len(s)), key=lambda i: -len(s[i])) for s, _ in shards]
    sizes = np.array([len(s) for s, _ in shards])
    weights, mom, vel = [np.repeat(x[None].astype(np.float32), len(shards), axis=0) for x in (vec, m_vec, v_vec)]
    ends = np.cumsum([v.size for v in unflatten(vec, units).values()])[:-1]
    p = {k: part.reshape(len(shards), *v.shape) for (k, v), part in zip(
        unflatten(vec, units).items(), np.split(weights, ends, axis=1))}
    steps, total_loss, correct = np.full(len(shards), step), 0.0, 0
    order = np.random.default_rng(seed).permutation(sizes[0])
    for start in range(0, len(order), batch_size):
        places = order[start:start + batch_size]
        on = int((sizes > places.min()).sum())
        used = places[None, :] < sizes[:on, None]
        picked = [[(shards[s][0][ranks[s][r]], shards[s][1][ranks[s][r]]) if r < sizes[s] else ((), 0.0)
                   for r in places] for s in range(on)]
        x, msk = [a.reshape(on, len(places), -1).astype(np.float32) for a in _pad([q for row in picked for q, _ in row])]
        y = np.array([[label for _, label in row] for row in picked], dtype=np.float32)
        count = used.sum(axis=1)
        loss, grads, prob = joint_loss_and_grads({k: v[:on] for k, v in p.items()}, x, msk, y,
                                                 (used / count[:, None]).astype(np.float32))
        total_loss += float(loss @ count)
        correct += int((((prob > 0.5) == (y > 0.5)) & used).sum())
        steps[:on] += 1
        grad = np.concatenate([grads[k].reshape(on, -1) for k in NAMES], axis=1)
        n = steps[:on, None]
        mom[:on] *= BETA1
        mom[:on] += (1 - BETA1) * grad
        vel[:on] *= BETA2
        vel[:on] += (1 - BETA2) * np.square(grad, out=grad)
        slowed = np.sqrt(vel[:on], out=grad)
        slowed *= (1 / np.sqrt(1 - BETA2 ** n)).astype(np.float32)
        slowed += EPSILON
        move = mom[:on] / slowed
        move *= (LEARNING_RATE / (1 - BETA1 ** n)).astype(np.float32)
        weights[:on] -= move
    mean = [np.average(state, axis=0, weights=sizes) for state in (weights, mom, vel)]
    return *mean, int(round(np.average(steps, weights=sizes))), total_loss, correct


def _shard_trainer(states, key, seq, units, batch_size, seed):
    """The training function for one epoch of a task's shards, closed over each model's starting state."""

    def train_shards(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_shard", *key, "_piece"])
        model, first = str(pdf["_model"].iloc[0]), int(pdf["_shard"].iloc[0])
        state = states[model]
        shards = [([np.asarray(s, dtype=float) for s in rows[seq]], rows["_y"].to_numpy(float))
                  for _, rows in pdf.groupby("_shard")]
        if len(shards) == 1:
            out = _train_pass(*state, *shards[0], units, batch_size, seed + first)
        else:
            out = _train_together(*state, shards, units, batch_size, seed + first)
        return pd.DataFrame([{"model": model, "n": len(pdf), "steps": out[3] - state[3],
                              "loss": out[4], "correct": out[5], "params": out[0], "m": out[1], "v": out[2]}])

    return train_shards


_STATE_SCHEMA = ("model string, n long, steps long, loss double, correct long, params array<double>, "
                 "m array<double>, v array<double>")


@dataclass
class SequenceModel:
    units: int
    params: np.ndarray
    history: list[tuple[int, float, float]] = field(default_factory=list)
    n_train: int = 0

    def score(self, seqs: DataFrame, keep: list[str], seq: str = "seq") -> DataFrame:
        """Adds ``probability`` to every sequence, computed in batches per partition."""
        units, vec = self.units, self.params
        schema = StructType(seqs.select(*keep).schema.fields + [StructField("probability", DoubleType(), True)])

        def run(batches):
            p = unflatten(vec, units)
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                out = pdf[keep].copy()
                out["probability"] = score_sequences(p, pdf[seq].tolist())
                yield out

        return seqs.select(*keep, seq).mapInPandas(run, schema)

    def score_chunks(self, chunks: DataFrame, key: list[str], chunk: str = "chunk", seq: str = "seq") -> DataFrame:
        """``key, probability`` of sequences that come in pieces, in the order of ``chunk``.

        The state goes from one piece to the next, so a sequence of any length
        is scored without ever being put together.
        """
        units, vec = self.units, self.params
        schema = StructType(chunks.select(*key).schema.fields + [StructField("probability", DoubleType(), True)])

        def run(batches):
            p, now, h, c = unflatten(vec, units), None, None, None
            for pdf in batches:
                done = []
                for row, values in zip(pdf[key].itertuples(index=False, name=None), pdf[seq]):
                    if row != now:
                        if now is not None:
                            done.append((*now, verdict(p, h)[0]))
                        now, h, c = row, np.zeros((1, units)), np.zeros((1, units))
                    if len(values):
                        h, c = advance(p, *_pad([np.asarray(values, dtype=float)]), h, c)
                yield pd.DataFrame(done, columns=schema.names)
            if now is not None:
                yield pd.DataFrame([(*now, verdict(p, h)[0])], columns=schema.names)

        dealt = chunks.select(*key, chunk, seq).repartition(*key).sortWithinPartitions(*key, chunk)
        return dealt.mapInPandas(run, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the weights as a table of (tensor, idx, value)."""
        parts = unflatten(self.params, self.units)
        rows = [(n, int(i), float(v)) for n in NAMES for i, v in enumerate(parts[n].ravel())]
        rows.append(("units", 0, float(self.units)))
        spark.createDataFrame(rows, "tensor string, idx int, value double").coalesce(1).write.mode(
            "overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "SequenceModel":
        pdf = spark.read.parquet(path).toPandas()
        units = int(pdf.loc[pdf.tensor == "units", "value"].iloc[0])
        vec = np.concatenate([pdf[pdf.tensor == n].sort_values("idx")["value"].to_numpy() for n in NAMES])
        return SequenceModel(units, vec)


def training_pieces(seqs: DataFrame, key: list[str], seq: str, shards: int | Column, longest: int, seed: int = 0
                    ) -> DataFrame:
    """The sequences in pieces (``_piece``, from 0) of up to ``longest`` values, each with its ``_shard``.

    The pieces of one sequence go to the shards in turn.
    """
    pieces = F.sequence(F.lit(0), F.floor(F.greatest(F.size(seq) - 1, F.lit(0)) / longest).cast("int"))
    cut = seqs.select("*", F.explode(pieces).alias("_piece")).withColumn(
        seq, F.slice(seq, F.col("_piece") * longest + 1, longest))
    return cut.withColumn("_shard", F.pmod(F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(shards)) + F.col("_piece"), F.lit(shards)))


def fit_sequence_classifiers(seqs: DataFrame, model_col: str, key: list[str], label: str, seq: str = "seq",
                             units: int = 32, epochs: int = 5, batch_size: int = 1, shards: int = 4,
                             most: int = 500, longest: int = 2000, seed: int = 0, together: int = 32
                             ) -> dict[str, SequenceModel]:
    """Train one model per value of ``model_col`` on (key..., seq, label) rows, all in the same jobs.

    Each epoch is one ``applyInPandas`` over groups of shards, so the models
    train side by side; every model keeps its own weights, optimiser state and
    per-epoch (epoch, loss, accuracy) history. Returns models keyed by the model
    column's value as text.

    Every sequence is used. A model has ``shards`` shards, and more where they
    would hold over ``most`` sequences on average, so a pass takes about as many
    steps however large the data is. Up to about ``together`` shards share a
    task, which returns their average. Sequences of more than ``longest``
    values are cut into pieces that long; each piece learns the label on its own
    and goes to a shard of its own, so one very long sequence fills no shard.
    """
    data = seqs.select(F.col(model_col).cast("string").alias("_model"), *key, seq,
                       F.col(label).cast("double").alias("_y"))
    pieces = F.greatest(F.ceil(F.size(seq) / longest), F.lit(1))
    sizes = {r["_model"]: r["n"] for r in data.groupBy("_model").agg(F.sum(pieces).alias("n")).collect()}
    shards_of = {m: max(shards, -(-n // most)) for m, n in sizes.items()}
    groups_of = {m: max(shards, -(-n // together)) for m, n in shards_of.items()}

    def of_model(numbers: dict[str, int]) -> Column:
        return F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])[F.col("_model")] if numbers else F.lit(1)

    data = training_pieces(data, key, seq, of_model(shards_of), longest, seed)
    firsts = dict(zip(groups_of, np.cumsum([0, *groups_of.values()]).tolist()))
    tasks = max(1, sum(groups_of.values()))
    keys = F.array(*map(F.lit, spread_keys(seqs.sparkSession, tasks))).cast("array<long>")
    data = data.withColumn("_group", keys[of_model(firsts) + F.pmod("_shard", of_model(groups_of))])
    # An explicit partitioning by group keeps adaptive execution from merging the small groups
    # into one task, and the grouped training below reuses it without another shuffle.
    data = data.repartition(tasks, "_group").persist()
    used_of = {r["_model"]: r["n"] for r in data.where("_piece = 0").groupBy("_model").agg(F.count("*").alias("n")).collect()}
    states, history = {}, {m: [] for m in sizes}
    for m in sizes:
        vec = flatten(init_params(units, seed))
        states[m] = (vec, np.zeros_like(vec), np.zeros_like(vec), 0)
    for epoch in range(epochs):
        trainer = _shard_trainer(dict(states), key, seq, units, batch_size, seed * 100003 + epoch * 1009)
        rows = data.groupBy("_model", "_group").applyInPandas(trainer, _STATE_SCHEMA).collect()
        for m in sizes:
            mine = [r for r in rows if r["model"] == m]
            weights = np.array([r["n"] for r in mine], dtype=float)
            weights /= weights.sum()
            avg = [sum(w * np.asarray(r[f]) for w, r in zip(weights, mine)) for f in ("params", "m", "v")]
            step = states[m][3] + int(round(sum(w * r["steps"] for w, r in zip(weights, mine))))
            states[m] = (avg[0], avg[1], avg[2], step)
            used = sum(r["n"] for r in mine)
            history[m].append((epoch + 1, sum(r["loss"] for r in mine) / used,
                               sum(r["correct"] for r in mine) / used))
    data.unpersist()
    return {m: SequenceModel(units, states[m][0], history[m], used_of[m]) for m in sizes}


def fit_sequence_classifier(seqs: DataFrame, key: list[str], label: str, seq: str = "seq", units: int = 32,
                            epochs: int = 5, batch_size: int = 1, shards: int = 4,
                            most: int = 500, longest: int = 2000, seed: int = 0) -> SequenceModel:
    """Train a single model on (key..., seq, label) rows; see :func:`fit_sequence_classifiers`."""
    one = seqs.withColumn("_one", F.lit(0))
    return fit_sequence_classifiers(one, "_one", key, label, seq, units, epochs, batch_size, shards, most,
                                    longest, seed)["0"]
