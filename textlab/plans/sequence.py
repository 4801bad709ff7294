"""Subword tokens, sequence-model scoring and the encoder-vector classifier head."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.functions import logits as L
from textlab.operators import metrics as M
from textlab.operators import sampling as S
from textlab.operators import sequence as Q
from textlab.operators import wordpiece as W
from textlab.plans import common as C
from textlab.session import run_folder
from textlab.sources import files
from textlab.sources.tables import collect_small, read_table

MAX_LENGTH = 256
TRAIN_SUBSET = 8_000
VALIDATION_SUBSET = 2_000
HISTORY_SCHEMA = (
    "epoch int, train_loss double, accuracy double, precision double, recall double, f1 double, eval_loss double"
)


def tokens(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    vocab = W.load_vocabulary(read_table(spark, folder, "wordpiece_vocab"))
    return W.wordpiece_tokenize(C.usable(spark, folder), vocab, keep=keep, max_length=MAX_LENGTH)


def wordpiece_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Uncased WordPiece ids of each usable essay, truncated to 256 tokens with markers."""
    return tokens(spark, folder).select("essay_id", "input_ids", "attention_mask", "full_length")


def pad_token_batches(spark: SparkSession, folder: str, batch_size: int = 8) -> DataFrame:
    """Token rows in essay_id order, in batches of eight padded to each batch's longest row."""
    return W.pad_batches(tokens(spark, folder), batch_size)


def truncation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved split and class: essays over the 256-token limit and the tokens lost."""
    t = tokens(spark, folder, keep=("label",))
    m = C.manifest(spark, folder).select("essay_id", "split")
    return W.truncation_report(t.join(m, "essay_id"), max_length=MAX_LENGTH)


def token_length_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and quartiles of untruncated subword lengths per saved split and class, to choose the limit from."""
    joined = tokens(spark, folder, keep=("label",)).join(C.manifest(spark, folder).select("essay_id", "split"), "essay_id")
    quartiles = [F.percentile("full_length", q).alias(name) for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))]
    return joined.groupBy("split", "label").agg(F.count(F.lit(1)).alias("documents"), F.avg("full_length").alias("mean"), *quartiles)


def score_sequences(spark: SparkSession, folder: str, batch_size: int = 8) -> DataFrame:
    """A sequence model run over the tokenized essays in padded batches: logits per essay.

    The model here is a seeded mean-pooling encoder; callers pass their own
    ``make_predict_fn`` to ``score_batches``.
    """
    vocab = W.load_vocabulary(read_table(spark, folder, "wordpiece_vocab"))
    out = Q.score_batches(tokens(spark, folder), Q.mean_pool_model(len(vocab)), batch_size)
    return out.select(
        "essay_id", "logits", L.predicted_class("logits").alias("prediction"),
        L.positive_probability("logits").alias("probability"),
    )


def vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Encoder vectors of usable essays with their label and saved split."""
    v = read_table(spark, folder, "essay_vectors").where(F.col("features").isNotNull())
    labels = C.usable(spark, folder).select("essay_id", "label")
    m = C.manifest(spark, folder).select("essay_id", "split")
    return v.join(labels, "essay_id").join(m, "essay_id")


def _runs(spark: SparkSession, folder: str) -> list:
    return collect_small(read_table(spark, folder, "run_configs").orderBy("run"), limit=10_000)


def _history(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = ["epoch", "train_loss", "accuracy", "precision", "recall", "f1", "eval_loss"]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], HISTORY_SCHEMA)


def fit_vector_head(spark: SparkSession, folder: str, learning_rate: float = 0.05, batch_size: int = 16,
                    epochs: int = 2) -> DataFrame:
    """Train the softmax head on saved train vectors; per-epoch loss and validation metrics."""
    v = vectors(spark, folder)
    train, val = v.where(F.col("split") == "train"), v.where(F.col("split") == "validation")
    _, history = Q.fit_head(train, learning_rate, batch_size, epochs, validation=val, keep_best=False)
    return _history(spark, history)


def _subsets(v: DataFrame, train_rows: int, validation_rows: int) -> tuple[DataFrame, DataFrame]:
    """Class-proportional subsets of the saved splits, for quick comparisons of settings."""
    train_ids = S.stratified_subset(v.where(F.col("split") == "train"), train_rows)
    val_ids = S.stratified_subset(v.where(F.col("split") == "validation"), validation_rows)
    train = v.join(train_ids.select("essay_id"), "essay_id", "left_semi").checkpoint()
    val = v.join(val_ids.select("essay_id"), "essay_id", "left_semi").checkpoint()
    return train, val


def run_head_experiments(
    spark: SparkSession, folder: str, train_rows: int = TRAIN_SUBSET, validation_rows: int = VALIDATION_SUBSET
) -> DataFrame:
    """Fit the head for every configured run on the same subsets; runs ranked by validation F1.

    The subsets hold ``train_rows`` and ``validation_rows`` rows, or all if there are fewer.
    """
    return _experiments(spark, folder, vectors(spark, folder).checkpoint(), train_rows, validation_rows)


def _experiments(spark: SparkSession, folder: str, v: DataFrame, train_rows: int, validation_rows: int) -> DataFrame:
    train, val = _subsets(v, train_rows, validation_rows)
    runs = {r.run: Q.HeadSettings(float(r.learning_rate), int(r.batch_size), int(r.epochs)) for r in _runs(spark, folder)}
    fitted = Q.fit_heads(train, runs, validation=val, keep_best=False)
    rows = [(name, s.learning_rate, s.batch_size, s.epochs, *[fitted[name][1][-1][k] for k in (*M.METRICS, "eval_loss")])
            for name, s in runs.items()]
    table = spark.createDataFrame(
        rows, "run string, learning_rate double, batch_size int, epochs int, accuracy double, precision double, "
              "recall double, f1 double, eval_loss double",
    )
    return M.rank_by_f1(table, tie_cols=("run",))


def tune_encoder_head(
    spark: SparkSession, folder: str, train_rows: int = TRAIN_SUBSET, validation_rows: int = VALIDATION_SUBSET
) -> DataFrame:
    """The tuning table of ``run_head_experiments``, written as a report."""
    table = run_head_experiments(spark, folder, train_rows, validation_rows).checkpoint()
    files.write_report(table, f"{run_folder(spark, 'tune_encoder_head')}/experiments")
    return table


def _refit(spark: SparkSession, folder: str, train_rows: int, validation_rows: int):
    v = vectors(spark, folder).checkpoint()
    best = _experiments(spark, folder, v, train_rows, validation_rows).where(F.col("rank") == 1).first()
    train, val = v.where(F.col("split") == "train"), v.where(F.col("split") == "validation")
    model, history = Q.fit_head(train, best.learning_rate, best.batch_size, best.epochs, validation=val)
    return v, best, model, history


def refit_best_head(
    spark: SparkSession, folder: str, train_rows: int = TRAIN_SUBSET, validation_rows: int = VALIDATION_SUBSET
) -> DataFrame:
    """Refit the top run on all training vectors, validating each epoch; the kept epoch is flagged.

    Runs are compared on subsets of ``train_rows`` and ``validation_rows`` rows first.
    """
    _, best, _, history = _refit(spark, folder, train_rows, validation_rows)
    kept = max(history, key=lambda h: (h["f1"], -h["epoch"]))["epoch"]
    return _history(spark, history).withColumn("run", F.lit(best.run)).withColumn(
        "kept", F.col("epoch") == F.lit(kept)
    )


def refit_and_test_encoder_head(
    spark: SparkSession, folder: str, train_rows: int = TRAIN_SUBSET, validation_rows: int = VALIDATION_SUBSET
) -> DataFrame:
    """Refit the best run, test once on the saved test vectors, save model and predictions."""
    out = run_folder(spark, "refit_and_test_encoder_head")
    v, best, model, _ = _refit(spark, folder, train_rows, validation_rows)
    weights = [(int(i), int(k), float(model.weights[i, k])) for i in range(model.weights.shape[0]) for k in range(2)]
    weights += [(-1, k, float(model.bias[k])) for k in range(2)]
    spark.createDataFrame(weights, "dim int, class int, weight double").coalesce(1).write.parquet(f"{out}/head")
    pred = model.predict(v.where(F.col("split") == "test")).select(
        "essay_id", F.col("label").alias("true_label"), "prediction", "probability", "logits"
    ).checkpoint()
    files.write_predictions(pred.drop("logits"), f"{out}/predictions", by=None)
    with_model = pred.withColumn("model", F.lit(f"vector_head_{best.run}"))
    metrics = M.binary_metrics(with_model).join(M.log_loss(with_model).drop("rows"), "model")
    files.write_report(metrics, f"{out}/test_metrics")
    return metrics
