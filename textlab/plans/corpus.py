"""Corpus jobs: validate, clean, de-duplicate, number, split, and reuse a saved split.

Each public function takes a session and the folder holding the corpus tables
and returns a DataFrame; jobs that also write tables put them in a new run
folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.functions import text as T
from textlab.operators import prepare as P
from textlab.operators import sampling as S
from textlab.plans import common as C
from textlab.session import run_folder
from textlab.sources import files


def validate_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Check text and label columns and binary labels; ``essay_id, text, label``."""
    return P.validate_corpus(C.essays(spark, folder))


def drop_unusable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Essays with a text, a label and a non-blank text, all columns unchanged."""
    return P.drop_unusable(C.essays(spark, folder))


def normalize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Each essay with whitespace runs collapsed to one space and trimmed."""
    return C.essays(spark, folder).select("essay_id", T.normalize_whitespace("text").alias("text"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """The lower-cased, URL-free, whitespace-normalized text of each essay with a text."""
    e = C.essays(spark, folder).where(F.col("text").isNotNull())
    return e.select("essay_id", T.clean_text("text").alias("clean_text"))


def text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Raw length of each essay in code points and whitespace-separated words."""
    e = C.essays(spark, folder).where(F.col("text").isNotNull())
    return e.select("essay_id", T.char_length("text").alias("char_len"), T.word_count("text").alias("word_count"))


def dedup_clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """The first essay for each cleaned text; the dropped duplicates are written alongside."""
    corpus = C.clean_corpus(spark, folder)
    out = run_folder(spark, "dedup_clean_text")
    keys = P.clean_keys(corpus).checkpoint()
    P.duplicates_dropped(corpus, keys=keys).write.parquet(f"{out}/dropped_duplicates")
    return P.first_per_clean_text(corpus, keys=keys).select("essay_id", "label", "clean_text")


def preview_rows(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The first ``n`` essays in load (essay_id) order, as stored."""
    return C.essays(spark, folder).select("essay_id", "text", "generated").orderBy("essay_id").limit(n)


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 0-based positions of usable essays in essay_id order."""
    ids = C.usable(spark, folder).select("essay_id")
    return P.dense_positions(ids, "essay_id").select("essay_id", "row_id")


def sample_exact(spark: SparkSession, folder: str, n: int = 500, seed: int = 42) -> DataFrame:
    """Exactly min(n, usable rows) usable essays, reproducible from the seed."""
    return S.sample_exact(C.usable(spark, folder).select("essay_id", "label"), n, seed=seed)


def stratified_train_test_split(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """80/20 split of the de-duplicated corpus with exact per-class quotas."""
    return S.stratified_split(C.deduplicated(spark, folder).select("essay_id", "label"), test_size=test_size, seed=seed)


def three_way_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """80/10/10 split of the de-duplicated corpus with exact per-class quotas."""
    return S.three_way_split(C.deduplicated(spark, folder).select("essay_id", "label"), seed=seed)


def stratified_subset(spark: SparkSession, folder: str, n: int = 800, seed: int = 42) -> DataFrame:
    """A class-proportional subset of exactly n saved train rows for quick tuning."""
    ids = C.manifest(spark, folder).where(F.col("split") == "train").select("essay_id")
    rows = C.usable(spark, folder).join(ids, "essay_id", "left_semi").select("essay_id", "label")
    return S.stratified_subset(rows, n, seed=seed)


def _summary(spark: SparkSession, metrics: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame([(k, float(v)) for k, v in metrics], "metric string, value double")


def preparation_summary(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Source, usable and de-duplicated row counts and the 80/20 split sizes."""
    source = C.essays(spark, folder).count()
    usable_n = C.usable(spark, folder).count()
    dedup = C.deduplicated(spark, folder)
    counts = S.class_counts(dedup, "label")
    kept = sum(counts.values())
    quotas = S.train_test_quotas(counts, test_size)
    train = sum(q[0] for q in quotas.values())
    return _summary(
        spark,
        [
            ("source_rows", source),
            ("non_empty_rows", usable_n),
            ("rows_after_clean_dedup", kept),
            ("dropped_cleaned_text_duplicates", usable_n - kept),
            ("train_rows", train),
            ("test_rows", kept - train),
            ("test_size", test_size),
            ("random_state", seed),
        ],
    )


def prepare_corpus(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Validate, clean, de-duplicate and split the essays 80/10/10 into prepared rows.

    Writes the prepared rows partitioned by split, the split manifest and a
    preparation summary to a new run folder, and returns the prepared rows read
    back from it.
    """
    out = run_folder(spark, "prepare_corpus")
    valid = P.validate_corpus(C.essays(spark, folder))
    usable = valid.where(F.col("text").isNotNull() & F.col("label").isNotNull() & T.has_content("text"))
    dedup = P.first_per_clean_text(P.with_clean_text(usable)).checkpoint()
    split = S.three_way_split(dedup.select("essay_id", "label"), seed=seed)
    prepared = dedup.join(split.select("essay_id", "split"), "essay_id").select(
        "essay_id", T.normalize_whitespace("text").alias("text"), "label", "split"
    )
    prepared.write.partitionBy("split").parquet(f"{out}/prepared")
    back = spark.read.parquet(f"{out}/prepared").select("essay_id", "text", "label", "split")
    back.select("essay_id", "label", "split").write.parquet(f"{out}/manifest")
    summary = back.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 0).alias("human"),
        F.count_if(F.col("label") == 1).alias("ai_generated"),
    )
    files.write_report(summary, f"{out}/split_summary")
    source, n_usable, kept = C.essays(spark, folder).count(), usable.count(), dedup.count()
    files.write_report(
        _summary(spark, [("source_rows", source), ("non_empty_rows", n_usable), ("rows_after_clean_dedup", kept),
                         ("dropped_cleaned_text_duplicates", n_usable - kept), ("random_state", seed)]),
        f"{out}/preparation_summary",
    )
    return back


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per saved split in total and per class."""
    return C.manifest(spark, folder).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 0).alias("human"),
        F.count_if(F.col("label") == 1).alias("ai_generated"),
    )


def apply_split_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Saved split membership reattached to the usable essays it still names."""
    m = C.manifest(spark, folder).select("essay_id", F.col("label").alias("manifest_label"), "split")
    return C.usable(spark, folder).join(m, "essay_id").select("essay_id", "label", "manifest_label", "split")


def extend_split_manifest(spark: SparkSession, folder: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Add essays that arrived after the saved split to its manifest, written under ``out``.

    Old essays keep their split. A new essay whose clean text is known already is left out,
    so no text gets into two splits.
    """
    path = f"{out or run_folder(spark, 'extend_split_manifest')}/manifest"
    S.extend_split(P.clean_keys(C.clean_corpus(spark, folder)), C.manifest(spark, folder), seed).write.parquet(path)
    return spark.read.schema("essay_id long, label int, split string, is_new boolean").parquet(path)


def resume_from_manifest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild prepared splits from the saved manifest instead of splitting again.

    Writes the manifest ids without a usable essay, the usable essays missing
    from the manifest, and the prepared rows partitioned by split. Each run writes a
    new version under ``out``, which replaces the one before only when it is whole, so
    the partial output of a stopped run is never read.
    """
    m = C.manifest(spark, folder).select("essay_id", "split")
    usable = C.usable(spark, folder)

    def write(path: str) -> None:
        m.join(usable.select("essay_id"), "essay_id", "left_anti").write.parquet(f"{path}/manifest_without_essay")
        usable.select("essay_id", "label").join(m, "essay_id", "left_anti").write.parquet(f"{path}/essays_without_manifest")
        prepared = usable.join(m, "essay_id").select("essay_id", T.normalize_whitespace("text").alias("text"), "label", "split")
        prepared.write.partitionBy("split").parquet(f"{path}/prepared")

    path = files.new_version(spark, out or run_folder(spark, "resume_from_manifest"), write)
    return spark.read.schema("essay_id long, text string, label int, split string").parquet(f"{path}/prepared")


def membership_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per external model: test rows, scored, missing, extra, repeated and relabelled ids."""
    from textlab.sources.tables import read_table

    logits = read_table(spark, folder, "essay_logits")
    test = C.manifest(spark, folder).where(F.col("split") == "test").select("essay_id", "label")
    test_rows = test.count()
    per_id = logits.groupBy("model", "essay_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("true_label").alias("_lo"), F.max("true_label").alias("_hi")
    )
    joined = per_id.join(test, "essay_id", "left")
    in_test = F.col("label").isNotNull()
    audit = joined.groupBy("model").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(in_test).alias("_in_test"),
        F.count_if(~in_test).alias("extra"),
        F.sum(F.col("_rows") - 1).alias("repeated"),
        F.count_if(in_test & ((F.col("_lo") != F.col("label")) | (F.col("_hi") != F.col("label")))).alias("label_mismatch"),
    )
    return audit.select(
        "model",
        F.lit(test_rows).cast("long").alias("test_rows"),
        "scored",
        (F.lit(test_rows) - F.col("_in_test")).cast("long").alias("missing"),
        "extra",
        F.col("repeated").cast("long").alias("repeated"),
        "label_mismatch",
    )


def split_leakage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned texts found in more than one saved split, which de-duplication forbids.

    Groups by a digest of the cleaned text, so texts cross no shuffle; the texts
    of the (usually few) leaking groups are joined back by their lowest id.
    """
    corpus = C.clean_corpus(spark, folder)
    joined = corpus.join(C.manifest(spark, folder).select("essay_id", "split"), "essay_id")
    leaks = (
        joined.groupBy(T.clean_key("clean_text").alias("_key"))
        .agg(
            F.array_sort(F.collect_set("split")).alias("splits"),
            F.count(F.lit(1)).alias("essays"),
            F.min("essay_id").alias("min_essay_id"),
        )
        .where(F.size("splits") >= 2)
    )
    texts = corpus.select(F.col("essay_id").alias("min_essay_id"), "clean_text")
    return leaks.join(texts, "min_essay_id").select("clean_text", "splits", "essays", "min_essay_id")


def duplicate_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned texts that occur with both labels, and the row de-duplication keeps."""
    corpus = C.clean_corpus(spark, folder)
    conflicts = (
        corpus.groupBy(T.clean_key("clean_text").alias("_key"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("label") == 0).alias("human_rows"),
            F.count_if(F.col("label") == 1).alias("ai_rows"),
            F.min("essay_id").alias("kept_essay_id"),
            F.min_by("label", "essay_id").alias("kept_label"),
        )
        .where((F.col("human_rows") > 0) & (F.col("ai_rows") > 0))
    )
    texts = corpus.select(F.col("essay_id").alias("kept_essay_id"), "clean_text")
    return conflicts.join(texts, "kept_essay_id").select(
        "clean_text", "rows", "human_rows", "ai_rows", "kept_essay_id", "kept_label"
    )
