"""Corpus profiling: inspection counts, class shares, length statistics and histograms.

Statistics are grouped aggregates. Exact quartiles use Spark's ``percentile``,
whose buffer is a map from value to frequency: its size is bounded by the
number of distinct lengths, not by the number of rows, and partial buffers
merge before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textlab.functions import text as T
from textlab.functions.numeric import percent, round_half_even



def class_name(label: str = "label"):
    """'human' for class 0, 'ai' for class 1."""
    return F.when(F.col(label) == 0, "human").when(F.col(label) == 1, "ai")

STATISTICS = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")


def inspection_summary(df: DataFrame, text_col: str = "text", label_col: str = "generated",
                       columns: int | None = None) -> DataFrame:
    """``metric, value`` rows: rows, columns, nulls, duplicate rows and texts, blank texts.

    A duplicate is each occurrence after the first, with nulls equal; texts are
    compared through a SHA-256 digest, so only digests are shuffled.
    """
    digest = T.clean_key(F.col(text_col))
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(text_col).isNull()).alias("missing_text"),
        F.count_if(F.col(label_col).isNull()).alias("missing_generated"),
        F.count_distinct(F.struct(digest.alias("d"), F.col(label_col).alias("g"))).alias("_distinct_rows"),
        F.count_distinct(F.struct(digest.alias("d"))).alias("_distinct_texts"),
        F.count_if(F.col(text_col).isNotNull() & ~T.has_content(text_col)).alias("empty_or_whitespace_texts"),
    )
    ncols = columns if columns is not None else 2
    metrics = [
        ("rows", F.col("rows")),
        ("columns", F.lit(ncols).cast("long")),
        ("missing_text", F.col("missing_text")),
        ("missing_generated", F.col("missing_generated")),
        ("duplicate_full_rows", F.col("rows") - F.col("_distinct_rows")),
        ("duplicate_texts", F.col("rows") - F.col("_distinct_texts")),
        ("empty_or_whitespace_texts", F.col("empty_or_whitespace_texts")),
    ]
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("metric"), v.cast("long").alias("value")) for k, v in metrics]))
    )


def class_distribution(df: DataFrame, decimals: int = 2) -> DataFrame:
    """``label, class_name, count, proportion_percent`` over rows with text and label."""
    counts = df.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "label", class_name().alias("class_name"), "count", percent(F.col("count"), total, decimals).alias("proportion_percent")
    )


def _stats(col: str, decimals: int = 1) -> list:
    q = F.percentile(F.col(col), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))

    def r(c):
        return round_half_even(c.cast("double"), decimals)

    return [
        r(F.count(F.lit(1))).alias(f"{col}__count"),
        r(F.avg(col)).alias(f"{col}__mean"),
        r(F.stddev_samp(col)).alias(f"{col}__std"),
        r(F.min(col)).alias(f"{col}__min"),
        r(q.getItem(0)).alias(f"{col}__q25"),
        r(q.getItem(1)).alias(f"{col}__q50"),
        r(q.getItem(2)).alias(f"{col}__q75"),
        r(F.max(col)).alias(f"{col}__max"),
    ]


def length_summary(lengths: DataFrame, cols: Sequence[str] = ("char_len", "word_count")) -> DataFrame:
    """One row per statistic with a column per length measure, rounded to 1 decimal."""
    agg = lengths.agg(*[s for c in cols for s in _stats(c)])
    rows = F.array(
        *[
            F.struct(F.lit(stat).alias("statistic"), *[F.col(f"{c}__{stat}").alias(c) for c in cols])
            for stat in STATISTICS
        ]
    )
    return agg.select(F.inline(rows))


def length_summary_by_class(lengths: DataFrame, col: str = "word_count") -> DataFrame:
    """``label, count, mean, std, min, q25, q50, q75, max`` of one length per class."""
    agg = lengths.groupBy("label").agg(*_stats(col))
    return agg.select("label", *[F.col(f"{col}__{s}").alias(s) for s in STATISTICS])


def length_histogram(lengths: DataFrame, col: str = "word_count", bins: int = 50, clip: int = 1000) -> DataFrame:
    """``label, bin, bin_start, bin_end, essays``: equal bins over each class's capped range.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum.
    When a class has one value the range is widened by 0.5 on each side.
    """
    capped = lengths.select("label", F.least(F.col(col), F.lit(clip)).cast("double").alias("_x"))
    ranges = capped.groupBy("label").agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0"))
    ranges = ranges.select(
        "label",
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))

    def start(b):
        return F.col("_lo") + (b - 1).cast("double") * F.col("_w")

    x = F.col("_x")
    guess = F.least(F.greatest(F.floor((x - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(1)), F.lit(bins))
    located = capped.join(F.broadcast(ranges), "label").withColumn("_b", guess)
    b = F.col("_b")
    fixed = (
        F.when((b > 1) & (x < start(b)), b - 1)
        .when((b < bins) & (x >= start(b + 1)), b + 1)
        .otherwise(b)
    )
    counts = located.select("label", fixed.alias("bin")).groupBy("label", "bin").agg(F.count(F.lit(1)).alias("essays"))
    frame = ranges.select("label", "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return frame.join(counts, ["label", "bin"], "left").select(
        "label",
        F.col("bin").cast("int"),
        (F.col("_lo") + (F.col("bin") - 1).cast("double") * F.col("_w")).alias("bin_start"),
        (F.col("_lo") + F.col("bin").cast("double") * F.col("_w")).alias("bin_end"),
        F.coalesce(F.col("essays"), F.lit(0)).cast("long").alias("essays"),
    )


def box_stats(lengths: DataFrame, col: str = "word_count") -> DataFrame:
    """Per class quartiles, whisker ends within 1.5 IQR of the box, and outlier counts."""
    q = F.percentile(F.col(col), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    quart = lengths.groupBy("label").agg(q.alias("_q")).select(
        "label", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr)
    v = F.col(col)
    joined = lengths.select("label", col).join(F.broadcast(fences), "label")
    whiskers = joined.groupBy("label", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"),
    )
    return whiskers.select(
        "label", "q1", "median", "q3",
        F.col("lower_whisker").cast("long"), F.col("upper_whisker").cast("long"), F.col("outliers").cast("long"),
    )


def approx_quantiles(lengths: DataFrame, col: str = "word_count",
                     quantiles: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """``label, quantile, <col>`` from a mergeable sketch; each value is an actual length.

    The rank error is at most 1/accuracy of the class size.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = lengths.groupBy("label").agg(F.percentile_approx(col, qs, accuracy).alias("_v"))
    return agg.select(
        "label", F.inline(F.arrays_zip(qs.alias("quantile"), F.col("_v").alias(col)))
    ).select("label", "quantile", F.col(col).cast("long"))


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """``label, rows, distinct_estimate`` from a HyperLogLog++ sketch per class."""
    return df.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(col, rsd).cast("long").alias("distinct_estimate")
    )


def first_examples(df: DataFrame, chars: int = 700) -> DataFrame:
    """``label, essay_id, excerpt``: the lowest-id text of each class, cut and marked."""
    first = df.groupBy("label").agg(F.min(F.struct("essay_id", "text")).alias("_f"))
    return first.select("label", F.col("_f.essay_id").alias("essay_id"), T.excerpt("_f.text", chars).alias("excerpt"))


def vocabulary_stats(counts: DataFrame, min_df: int = 5) -> DataFrame:
    """``term, doc_freq, human, ai`` for terms in at least ``min_df`` documents.

    ``counts`` holds ``essay_id, label, term, tf``; one aggregation by term
    gives the document frequency over both classes and each class's total
    occurrences, with partial sums before the shuffle.
    """
    return (
        counts.groupBy("term")
        .agg(
            F.count(F.lit(1)).alias("doc_freq"),
            F.sum(F.when(F.col("label") == 0, F.col("tf")).otherwise(0)).alias("human"),
            F.sum(F.when(F.col("label") == 1, F.col("tf")).otherwise(0)).alias("ai"),
        )
        .where(F.col("doc_freq") >= min_df)
    )


def vocabulary_report(sample: DataFrame, stats: DataFrame) -> DataFrame:
    """``metric, value``: rows in the sample and words in the vocabulary, as one lazy plan."""
    n = sample.agg(F.count(F.lit(1)).alias("value")).select(F.lit("sample_size").alias("metric"), "value")
    v = stats.agg(F.count(F.lit(1)).alias("value")).select(F.lit("vocabulary_size").alias("metric"), "value")
    return n.unionByName(v).select("metric", F.col("value").cast("long"))


def top_words_by_class(stats: DataFrame, n: int = 20) -> DataFrame:
    """``label, class_name, rank, word, frequency``: most frequent vocabulary words per class.

    Words absent from a class are not ranked in it. The row_number filter lets
    Spark keep only the top n per class in each partition before the shuffle.
    """
    per_class = stats.select(
        "term",
        F.inline(F.array(
            F.struct(F.lit(0).alias("label"), F.col("human").alias("frequency")),
            F.struct(F.lit(1).alias("label"), F.col("ai").alias("frequency")),
        )),
    ).where(F.col("frequency") > 0)
    w = Window.partitionBy("label").orderBy(F.desc("frequency"), "term")
    ranked = per_class.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "label", class_name().alias("class_name"), F.col("rank").cast("int"), F.col("term").alias("word"),
        F.col("frequency").cast("long"),
    )
