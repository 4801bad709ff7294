"""Sequence-model inference over token batches, and a softmax head on fixed encoder vectors.

``score_batches`` runs a caller-supplied model in ``mapInPandas``: the model is
built once per task, rows are grouped into batches and padded to each batch's
longest row, and the model's outputs come back as an array column.

``fit_heads`` trains two-class softmax heads on a vector column by mini-batch
SGD, one for each run of settings. Rows are split into shards by a seeded hash; every epoch each shard runs
SGD from the current weights in ``applyInPandas`` and the shard weights are
averaged by row count (parameter averaging, Zinkevich et al. 2010). Only
model-sized arrays reach the driver. The shard count grows with the rows, so
a shard holds about ``shard_rows`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlab.operators import metrics as M
from textlab.operators.sampling import shuffle_key
from textlab.session import ship_by_value


def score_batches(
    tokens: DataFrame,
    make_predict_fn: Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]],
    batch_size: int = 8,
    id_col: str = "essay_id",
    out: str = "logits",
    pad_id: int = 0,
) -> DataFrame:
    """``id, out``: model outputs for each tokenized row.

    ``make_predict_fn()`` runs once per task and returns ``predict(ids, mask)``
    taking two int arrays of shape (batch, length) and returning a float array
    of shape (batch, k): logits, or encoder vectors.
    """
    rows = tokens.select(id_col, "input_ids", "attention_mask")

    def run(batches):
        predict = make_predict_fn()
        for pdf in batches:
            results = []
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size]
                width = max(len(x) for x in chunk["input_ids"])
                ids = np.full((len(chunk), width), pad_id, dtype=np.int64)
                mask = np.zeros((len(chunk), width), dtype=np.int64)
                for i, (a, m) in enumerate(zip(chunk["input_ids"], chunk["attention_mask"])):
                    ids[i, : len(a)] = a
                    mask[i, : len(m)] = m
                results.extend(np.asarray(predict(ids, mask), dtype=np.float64).tolist())
            yield pd.DataFrame({id_col: pdf[id_col].to_numpy(), out: pd.Series(results, dtype=object)})

    return rows.mapInPandas(run, f"{id_col} long, {out} array<double>")


def mean_pool_model(vocab_size: int, dim: int = 24, seed: int = 42) -> Callable:
    """A closed-form encoder for tests and demos: seeded token embeddings, masked mean
    pooling and a fixed linear head. Padding never changes its output."""

    def make():
        rng = np.random.default_rng(seed)
        emb = rng.normal(size=(vocab_size, dim))
        head = rng.normal(size=(dim, 2))

        def predict(ids, mask):
            vec = (emb[ids] * mask[..., None]).sum(axis=1) / np.maximum(mask.sum(axis=1, keepdims=True), 1)
            return vec @ head

        return predict

    return make


# Rows that one task trains on before weights are averaged.
SHARD_ROWS = 2_000


@dataclass(frozen=True)
class HeadSettings:
    learning_rate: float
    batch_size: int
    epochs: int


@dataclass
class HeadModel:
    """Softmax head: logits = x @ W + b, W of shape (dim, 2)."""

    weights: np.ndarray
    bias: np.ndarray

    def logits_column(self, features: str = "features"):
        """Logits as a Spark array expression; the weights are literals, so no Python runs."""
        x = F.col(features)
        cols = []
        for k in range(2):
            w = F.array(*[F.lit(float(v)) for v in self.weights[:, k]])
            dot = F.aggregate(F.zip_with(x, w, lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, v: s + v)
            cols.append(dot + F.lit(float(self.bias[k])))
        return F.array(*cols)

    def predict(self, df: DataFrame, features: str = "features") -> DataFrame:
        from textlab.functions import logits as L

        scored = df.withColumn("logits", self.logits_column(features))
        return scored.withColumn("prediction", L.predicted_class("logits")).withColumn(
            "probability", L.positive_probability("logits")
        )


def _softmax_loss(x, y, w, b):
    z = x @ w + b
    z = z - z.max(axis=1, keepdims=True)
    p = np.exp(z)
    p /= p.sum(axis=1, keepdims=True)
    loss = -np.log(np.maximum(p[np.arange(len(y)), y], 1e-300)).sum()
    p[np.arange(len(y)), y] -= 1.0
    return loss, p


def _sgd_shard(pdf: pd.DataFrame, w: np.ndarray, b: np.ndarray, lr: float, batch_size: int):
    order = np.argsort(pdf["_order"].to_numpy(), kind="stable")
    x = np.stack(pdf["features"].to_numpy())[order].astype(np.float64)
    y = pdf["label"].to_numpy()[order].astype(np.int64)
    w, b = w.copy(), b.copy()
    total = 0.0
    for start in range(0, len(y), batch_size):
        xb, yb = x[start:start + batch_size], y[start:start + batch_size]
        loss, g = _softmax_loss(xb, yb, w, b)
        total += loss
        w -= lr * (xb.T @ g) / len(yb)
        b -= lr * g.sum(axis=0) / len(yb)
    return w, b, total


def _epoch_runner(heads: dict[int, tuple[HeadModel, HeadSettings]]):
    """One epoch of SGD for one run on one shard, from the run's start weights."""

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        start, settings = heads[int(key[0])]
        w, b, loss = _sgd_shard(pdf, start.weights, start.bias, settings.learning_rate, settings.batch_size)
        return pd.DataFrame({"_run": [key[0]], "rows": [len(pdf)], "loss": [loss], "w": [w.ravel().tolist()], "b": [b.tolist()]})

    return run


def _validate(models: dict[int, HeadModel], validation: DataFrame) -> dict[int, dict]:
    """Validation metrics and mean cross-entropy of each run's weights, in one pass over the rows."""
    from textlab.functions import logits as L

    scored = F.array(*[F.struct(F.lit(i).alias("_run"), m.logits_column().alias("logits")) for i, m in models.items()])
    pred = validation.where(F.col("features").isNotNull()).select("label", F.explode(scored).alias("_s")).select("label", "_s.*")
    y, p = F.col("label"), F.col("prediction")
    rows = pred.withColumn("prediction", L.predicted_class("logits")).groupBy("_run").agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.avg(L.cross_entropy("logits", "label")).alias("eval_loss"),
    ).select("_run", *M.metric_columns(), "eval_loss").collect()
    nothing = dict.fromkeys(M.METRICS, 0.0) | {"eval_loss": None}
    return dict.fromkeys(models, nothing) | {r["_run"]: {k: r[k] for k in nothing} for r in rows}


def fit_heads(
    train: DataFrame,
    settings: dict[str, HeadSettings],
    seed: int = 42,
    validation: DataFrame | None = None,
    shard_rows: int = SHARD_ROWS,
    id_col: str = "essay_id",
    keep_best: bool = True,
) -> dict[str, tuple[HeadModel, list[dict]]]:
    """Train one head per named run on the same rows; each run's weights and one history row per epoch.

    An epoch of all runs is one job, in which every run trains on every shard in
    a group of its own. With ``validation`` and ``keep_best`` the epoch with the best validation F1
    is kept (the first on a tie); otherwise the last epoch. Shards of about
    ``shard_rows`` rows are trained apart and averaged after each epoch, so the
    result depends on the rows and settings, not on the cluster's cores or on the other runs.
    """
    if not settings:
        return {}
    names = list(settings)
    rows = train.select(id_col, "features", "label").where(F.col("features").isNotNull())
    n = rows.count()
    dim = len(rows.select("features").first()[0]) if n else 0
    shards = max(1, math.ceil(n / shard_rows))
    sharded = (
        rows.withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(shards)).cast("int"))
        .withColumn("_run", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))))
        .repartition(shards * len(names), "_run", "_shard")
        .checkpoint()
    )
    start = HeadModel(np.random.default_rng(seed).normal(scale=0.01, size=(dim, 2)), np.zeros(2))
    models = dict.fromkeys(range(len(names)), start)
    best: dict[int, tuple[float, HeadModel]] = {}
    history: dict[int, list[dict]] = {i: [] for i in models}
    for epoch in range(1, max(s.epochs for s in settings.values()) + 1):
        active = {i: (models[i], settings[name]) for i, name in enumerate(names) if settings[name].epochs >= epoch}
        epoch_rows = sharded.where(F.col("_run").isin(*active)).withColumn("_order", shuffle_key(id_col, seed, f"epoch{epoch}"))
        parts = epoch_rows.groupBy("_run", "_shard").applyInPandas(
            _epoch_runner(active), "_run int, rows long, loss double, w array<double>, b array<double>"
        )
        # Summed in Spark, so that the driver gets one set of weights a run however many shards there are.
        places = parts.select("_run", "rows", F.posexplode(F.concat("w", "b", F.array("loss"))).alias("place", "value"))
        weight = F.when(F.col("place") < 2 * dim + 2, F.col("rows")).otherwise(1)
        sums = places.groupBy("_run", "place").agg((F.sum(F.col("value") * weight) / F.sum("rows")).alias("mean"))
        means: dict[int, list[float]] = {i: [] for i in active}
        for r in sums.orderBy("_run", "place").collect():
            means[r["_run"]].append(r["mean"])
        for i, values in means.items():
            if values:
                models[i] = HeadModel(np.array(values[: 2 * dim]).reshape(dim, 2), np.array(values[2 * dim : -1]))
            history[i].append({"epoch": epoch, "train_loss": values[-1] if values else None})
        if validation is not None:
            for i, measured in _validate({i: models[i] for i in active}, validation).items():
                history[i][-1].update(measured)
                if i not in best or measured["f1"] > best[i][0]:
                    best[i] = (measured["f1"], models[i])
    return {name: (best[i][1] if keep_best and i in best else models[i], history[i]) for i, name in enumerate(names)}


def fit_head(train: DataFrame, learning_rate: float, batch_size: int, epochs: int, **options) -> tuple[HeadModel, list[dict]]:
    """Train a single head; ``options`` as for ``fit_heads``."""
    return fit_heads(train, {"head": HeadSettings(learning_rate, batch_size, epochs)}, **options)["head"]


ship_by_value(__name__)
