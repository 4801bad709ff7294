"""Classic TF-IDF models: features, Naive Bayes, logistic regression and squared-hinge SVM.

Features are learned from the saved train split only (de-duplicated among
themselves); test and validation rows are scored as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.operators import errors as X
from textlab.operators import features as feat
from textlab.operators import linear as LM
from textlab.operators import metrics as M
from textlab.operators import sampling as S
from textlab.plans import common as C
from textlab.plans.corpus import preparation_summary
from textlab.session import run_folder
from textlab.sources import files

MODELS = ("naive_bayes", "logistic", "linear_svm")


def _training(spark: SparkSession, folder: str, max_features: int | None = 50_000) -> LM.TrainingSet:
    return LM.training_set(C.train_rows(spark, folder), C.stop_words(spark, folder), max_features=max_features)


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each unigram and bigram in each usable essay."""
    return feat.term_counts(C.clean_corpus(spark, folder), C.stop_words(spark, folder))


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The TF-IDF vocabulary of the saved train split."""
    counts = feat.term_counts(C.train_rows(spark, folder), C.stop_words(spark, folder))
    return feat.fit_vocabulary(counts)


def fit_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed idf of each vocabulary term over the saved train split."""
    tfidf = _training_tfidf(spark, folder)
    return tfidf.vocabulary.select("term", "term_id", "idf")


def _training_tfidf(spark: SparkSession, folder: str) -> feat.TfidfModel:
    return feat.fit_tfidf(C.train_rows(spark, folder), C.stop_words(spark, folder))


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """L2-normalized sublinear TF-IDF weights of the saved test essays."""
    return _training_tfidf(spark, folder).transform(C.test_rows(spark, folder))


def fit_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes coefficients per term, plus the intercept in a null-term row."""
    return LM.fit_naive_bayes(_training(spark, folder)).coefficient_table()


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """L2 logistic regression coefficients per term, plus the intercept."""
    return LM.fit_logistic(_training(spark, folder)).coefficient_table()


def fit_squared_hinge_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Squared-hinge linear SVM coefficients per term, plus the intercept."""
    return LM.fit_squared_hinge_svm(_training(spark, folder)).coefficient_table()


def _score(model: LM.LinearTextModel, docs: DataFrame) -> DataFrame:
    return model.margins(docs, keep=("label",)).select("essay_id", "label", "margin", "prediction")


def score_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes margin and prediction for every saved test essay."""
    model = LM.fit_naive_bayes(_training(spark, folder))
    return _score(model, C.test_rows(spark, folder))


def top_model_features(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The terms pushing hardest toward each class in the Naive Bayes model."""
    return LM.top_features(LM.fit_naive_bayes(_training(spark, folder)), n)


def svm_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning, TF-IDF and the squared-hinge SVM fitted as one unit; test predictions."""
    train = C.in_saved_split(spark, folder, "train").select("essay_id", "text", "label")
    pipeline = LM.TextPipeline("linear_svm", tuple(C.stop_words(spark, folder)))
    fitted = pipeline.fit(train)
    test = C.test_rows(spark, folder).select("essay_id", "text", "label")
    return fitted.predict(test, keep=("label",)).select("essay_id", "label", "margin", "prediction")


def svm_error_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """SVM test outcomes by essay length group: texts, false positives, false negatives."""
    pred = svm_test_predictions(spark, folder).withColumnRenamed("label", "true_label")
    outcomes = X.prediction_outcomes(pred, C.essays(spark, folder))
    return X.error_rate_by_length(outcomes).select("length_group", "texts", "false_positives", "false_negatives")


def model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Save the Naive Bayes model with vocabulary and settings, reload it, score test rows."""
    model = LM.fit_naive_bayes(_training(spark, folder))
    path = f"{run_folder(spark, 'model_save_reload')}/naive_bayes"
    model.save(path)
    reloaded = LM.LinearTextModel.load(spark, path)
    return reloaded.margins(C.test_rows(spark, folder)).select("essay_id", "margin", "prediction")


def tune_bayes_smoothing(spark: SparkSession, folder: str, alphas=(0.1, 0.5, 1.0, 2.0)) -> DataFrame:
    """Naive Bayes smoothing values ranked by F1 on the saved validation split."""
    models = LM.fit_bayes_family(_training(spark, folder), alphas)
    scored = LM.score_models({str(a): m for a, m in models.items()}, C.test_rows(spark, folder, "validation"), keep=("label",))
    metrics = M.binary_metrics(scored.withColumn("alpha", F.col("model").cast("double")), by=("alpha",), label="label")
    return M.rank_by_f1(metrics, tie_cols=("alpha",))


def fit_and_score(
    spark: SparkSession, folder: str, train: DataFrame, test: DataFrame, save_to: str | None = None
) -> tuple[dict[str, LM.LinearTextModel], DataFrame]:
    """The three classic models fitted on ``train``, and their predictions for ``test``.

    The predictions are checkpointed: ``model, essay_id, true_label, prediction, margin``.
    """
    fitted = LM.fit_all(LM.training_set(train, C.stop_words(spark, folder)))
    if save_to:
        for name, model in fitted.items():
            model.save(f"{save_to}/{name}")
    scored = LM.score_models(fitted, test, keep=("label",))
    return fitted, scored.select("model", "essay_id", F.col("label").alias("true_label"), "prediction", "margin").checkpoint()


def classic_predictions(spark: SparkSession, folder: str, save_to: str | None = None) -> DataFrame:
    """Predictions of the three classic models, fitted on saved train rows, for the saved test rows."""
    return fit_and_score(spark, folder, C.train_rows(spark, folder), C.test_rows(spark, folder), save_to)[1]


def train_classic_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the three classic models on saved train rows and measure them on saved test rows.

    Each fitted model is saved with its vocabulary, and the comparison is written
    as a report.
    """
    out = run_folder(spark, "train_classic_baselines")
    metrics = M.binary_metrics(classic_predictions(spark, folder, save_to=f"{out}/models"))
    files.write_report(metrics, f"{out}/model_comparison")
    return metrics


def report_classic_models(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-class quality of the three classic models on the saved test split.

    Fits each model once and writes the other reports on them under ``out``: each
    model's confusion counts and, for the squared-hinge SVM, its strongest terms,
    word counts per outcome, error rate by length and examples of its errors.
    """
    out = out or run_folder(spark, "report_classic_models")
    fitted, preds = fit_and_score(spark, folder, C.train_rows(spark, folder), C.test_rows(spark, folder), f"{out}/models")
    svm = preds.where(F.col("model") == "linear_svm").drop("model")
    outcomes = X.prediction_outcomes(svm, C.essays(spark, folder)).checkpoint()
    errors = X.prediction_outcomes(svm.where("true_label != prediction"), C.essays(spark, folder), keep_text=True)
    files.write_report(M.confusion_matrix(preds), f"{out}/confusion_matrix")
    files.write_report(LM.top_features(fitted["linear_svm"]), f"{out}/svm_top_terms")
    files.write_report(X.outcome_length_stats(outcomes, by=()), f"{out}/svm_word_counts_by_outcome")
    files.write_report(X.error_rate_by_length(outcomes), f"{out}/svm_error_rate_by_length")
    files.write_report(X.error_examples(errors, by=()), f"{out}/svm_error_examples")
    return M.classification_report(preds)


def classic_baselines_80_20(
    spark: SparkSession, folder: str, out: str | None = None, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Split the de-duplicated corpus 80/20 and compare the three classic models on the test part.

    Features and models are learned from the train part only. Writes the split
    membership, the preparation summary and the comparison under ``out``.
    """
    out = out or run_folder(spark, "classic_baselines_80_20")
    corpus = C.deduplicated(spark, folder).select("essay_id", "label", "clean_text")
    S.stratified_split(corpus.select("essay_id", "label"), test_size=test_size, seed=seed).write.parquet(f"{out}/split_membership")
    split = spark.read.parquet(f"{out}/split_membership")
    sizes = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    parts = {name: corpus.join(split.where(F.col("split") == name).select("essay_id"), "essay_id", "left_semi") for name in (S.TRAIN, S.TEST)}
    _, preds = fit_and_score(spark, folder, parts[S.TRAIN], parts[S.TEST], f"{out}/models")
    files.write_report(preparation_summary(spark, folder, test_size, seed), f"{out}/preparation_summary")
    metrics = M.binary_metrics(preds).select(
        "model", F.lit(sizes[S.TRAIN]).cast("long").alias("train_rows"), F.lit(sizes[S.TEST]).cast("long").alias("test_rows"), *M.METRICS)
    files.write_report(metrics, f"{out}/model_comparison")
    return metrics


def classic_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows of each classic model by true and predicted class, empty cells included."""
    return M.confusion_matrix(classic_predictions(spark, folder))


def _svm_outcomes(spark: SparkSession, folder: str, keep_text: bool = False) -> DataFrame:
    """Test outcomes of the squared-hinge SVM with word counts of the raw essays."""
    model = LM.fit_squared_hinge_svm(_training(spark, folder))
    pred = _score(model, C.test_rows(spark, folder)).withColumnRenamed("label", "true_label")
    return X.prediction_outcomes(pred, C.essays(spark, folder), keep_text=keep_text)


def classic_error_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Three false positives and three false negatives of the squared-hinge SVM, with excerpts."""
    return X.error_examples(_svm_outcomes(spark, folder, keep_text=True), by=())


def svm_outcome_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the squared-hinge SVM's right and wrong test predictions."""
    return X.outcome_length_stats(_svm_outcomes(spark, folder), by=())


def svm_top_features(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The terms pushing hardest toward each class in the squared-hinge SVM."""
    return LM.top_features(LM.fit_squared_hinge_svm(_training(spark, folder)), n)
