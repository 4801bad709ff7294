"""Jobs over the saved scores of externally trained sequence classifiers.

Predictions come from each model's two logits; exact repeated score rows count
once. Comparisons put external, classic and previously saved metrics side by
side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.operators import errors as X
from textlab.operators import metrics as M
from textlab.operators import model_pairs
from textlab.plans import common as C
from textlab.session import run_folder
from textlab.sources import files
from textlab.sources.tables import collect_small, read_table

PREDICTION_SCHEMA = "essay_id bigint, true_label int, prediction int, probability double, model string"
METRICS_SCHEMA = "model string, accuracy double, precision double, recall double, f1 double, loss double"
CHALLENGER = "encoder_distilled"
LARGE_MODEL = "encoder_large"


def scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "essay_logits")


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    return M.decode_logits(scores(spark, folder))


def decode_logits(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class and machine-written probability of each distinct scored row."""
    return predictions(spark, folder)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's predictions by true and predicted class, empty cells included."""
    return M.confusion_matrix(predictions(spark, folder))


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, and precision, recall and F1 of the machine-written class, per model."""
    return M.binary_metrics(predictions(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages, per model."""
    return M.classification_report(predictions(spark, folder))


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cross-entropy of each model's logits against its recorded labels."""
    return M.log_loss(scores(spark, folder))


def probability_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Per external model and tenth of the probability scale: mean probability beside the real share of machine-written essays."""
    p = F.col("probability")
    # Compared with each border, since multiplying by ten may round a value up to the next bin.
    place = sum(((p >= i / 10).cast("int") for i in range(1, 10)), F.lit(0))
    counted = predictions(spark, folder).groupBy("model", place.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"),
        (F.count_if(F.col("true_label") == 1) / F.count(F.lit(1))).alias("ai_share"))
    bins = scores(spark, folder).select("model").distinct().withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(9))))
    return bins.join(counted, ["model", "bin"], "left").fillna(0, ["rows"])


def score_external_models(spark: SparkSession, folder: str) -> DataFrame:
    """Test metrics and loss per model; predictions and the metrics are written alongside."""
    out = run_folder(spark, "score_external_models")
    pred = predictions(spark, folder)
    files.write_predictions(pred, f"{out}/predictions")
    metrics = M.binary_metrics(pred).join(M.log_loss(scores(spark, folder)).drop("rows"), "model")
    files.write_report(metrics, f"{out}/test_metrics")
    return metrics


def export_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded predictions written as gzip CSV, one folder per model, and read back."""
    out = f"{run_folder(spark, 'export_predictions')}/predictions"
    files.write_predictions(predictions(spark, folder), out)
    back = files.read_predictions(spark, out, PREDICTION_SCHEMA)
    return back.select("model", "essay_id", "true_label", "prediction", "probability")


def _saved_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Saved metrics written to and read back from the report store."""
    path = f"{run_folder(spark, 'saved_metrics')}/saved_metrics"
    files.write_report(read_table(spark, folder, "saved_metrics"), path)
    return files.read_report(spark, path, METRICS_SCHEMA)


def report_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Saved metrics saved as one headed CSV file and read back with a declared schema."""
    return _saved_metrics(spark, folder)


def _common_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions on saved test essays that every model scored."""
    pred = predictions(spark, folder)
    test = C.manifest(spark, folder).where(F.col("split") == "test").select("essay_id")
    in_test = pred.join(test, "essay_id", "left_semi")
    n_models = pred.select("model").distinct().count()
    shared = in_test.groupBy("essay_id").agg(F.count_distinct("model").alias("_m")).where(F.col("_m") == n_models)
    return in_test.join(shared.select("essay_id"), "essay_id", "left_semi")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """One metrics row per model on the same test essays, then saved metrics; by F1."""
    new = M.binary_metrics(_common_test_predictions(spark, folder)).withColumn("source", F.lit("new"))
    saved = _saved_metrics(spark, folder).drop("loss").withColumn("source", F.lit("saved"))
    both = new.unionByName(saved)
    ranked = M.rank_by_f1(both, out="position", tie_cols=(F.when(F.col("source") == "new", 0).otherwise(1), "model"))
    return ranked.select("model", "source", "accuracy", "precision", "recall", "f1", "position")


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """The model with the highest unrounded F1 in the comparison."""
    return compare_models(spark, folder).where(F.col("position") == 1).select("model", "source", "f1")


def metric_deltas(spark: SparkSession, folder: str, challenger: str = CHALLENGER) -> DataFrame:
    """Challenger minus the best other model for each metric, marked higher, lower or equal."""
    return M.metric_deltas(compare_models(spark, folder), challenger)


def metrics_by_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's metrics per essay prompt, to show where detection fails."""
    pred = predictions(spark, folder).join(C.essays(spark, folder).select("essay_id", "prompt_id"), "essay_id")
    counts = M.confusion_counts(pred, by=("model", "prompt_id"))
    prompts = read_table(spark, folder, "prompts").select("prompt_id", "title")
    return counts.join(prompts, "prompt_id", "left").select(
        "model", "prompt_id", "title", "rows", *M.metric_columns()
    )


def prediction_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct prediction joined to the raw essay and labelled by outcome."""
    out = X.prediction_outcomes(predictions(spark, folder), C.essays(spark, folder))
    return out.select("model", "essay_id", "true_label", "prediction", "word_count", "outcome", "is_error")


def _outcomes(spark: SparkSession, folder: str, keep_text: bool = False, null_texts: bool = False) -> DataFrame:
    return X.prediction_outcomes(predictions(spark, folder), C.essays(spark, folder), keep_text=keep_text, null_texts=null_texts)


def outcome_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Word-count statistics per model and outcome."""
    return X.outcome_length_stats(_outcomes(spark, folder))


def error_rate_by_length(spark: SparkSession, folder: str, model: str = LARGE_MODEL) -> DataFrame:
    """Error rate of one model by essay length group."""
    o = _outcomes(spark, folder).where(F.col("model") == model)
    return X.error_rate_by_length(o).select("length_group", "texts", "errors", "error_rate_percent")


def error_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Three examples of each error type per model with a short excerpt."""
    return X.error_examples(_outcomes(spark, folder, keep_text=True))


def error_rate_by_slice(spark: SparkSession, folder: str) -> DataFrame:
    """False positives and negatives per model within named, possibly overlapping slices."""
    slices = read_table(spark, folder, "error_slices")
    return X.error_rate_by_slice(_outcomes(spark, folder, keep_text=True), slices).select(
        "model", "slice_name", "texts", "false_positives", "false_negatives"
    )


def analyse_model_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Error rates by length group for every model; outcomes, statistics, examples and slices
    are written alongside."""
    out = run_folder(spark, "analyse_model_errors")
    outcomes = _outcomes(spark, folder, keep_text=True, null_texts=True)
    outcomes.drop("text").write.parquet(f"{out}/outcomes")
    saved = spark.read.parquet(f"{out}/outcomes")
    files.write_report(X.outcome_length_stats(saved), f"{out}/outcome_length_stats")
    files.write_report(X.error_examples(outcomes), f"{out}/error_examples")
    files.write_report(
        X.error_rate_by_slice(outcomes, read_table(spark, folder, "error_slices")), f"{out}/error_rate_by_slice"
    )
    return X.error_rate_by_length(saved, by=("model",)).select(
        "model", "length_group", "texts", "errors", "error_rate_percent"
    )


def compare_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """External, classic and saved models on one table ranked by F1; the table is written."""
    from textlab.plans.classic import classic_predictions

    out = run_folder(spark, "compare_all_models")
    classic = M.binary_metrics(classic_predictions(spark, folder))
    test = C.manifest(spark, folder).where(F.col("split") == "test").select("essay_id")
    external = M.binary_metrics(predictions(spark, folder).join(test, "essay_id", "left_semi"))
    saved = _saved_metrics(spark, folder).drop("loss")
    table = M.rank_by_f1(classic.unionByName(external).unionByName(saved))
    table = table.select("model", "accuracy", "precision", "recall", "f1", "rank").checkpoint()
    files.write_report(table, f"{out}/model_comparison")
    return table


def compare_model_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every two models, classic or external, on the saved test essays that both have scored.

    An external model with conflicting predictions for an essay has not scored it.
    """
    from textlab.plans.classic import MODELS, classic_predictions

    external = predictions(spark, folder).groupBy("model", "essay_id").agg(
        F.min("prediction").alias("prediction"), F.max("prediction").alias("_other")).where("prediction = _other")
    labels = C.test_rows(spark, folder).select("essay_id", "label")
    classic = classic_predictions(spark, folder).select("model", "essay_id", "prediction", F.col("true_label").alias("label"))
    both = classic.unionByName(external.drop("_other").join(labels, "essay_id")).checkpoint()
    names = [r.model for r in collect_small(scores(spark, folder).select("model").distinct(), limit=1_000)]
    return model_pairs.compare_pairs(both, [*MODELS, *names])
