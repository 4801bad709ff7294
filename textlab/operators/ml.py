"""The text classifiers as stages of a ``pyspark.ml`` pipeline, with saving and loading."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlab.operators.linear import LEARNERS, FittedTextPipeline, LinearTextModel, TextPipeline


class _Columns(Params):
    """Names of the columns that training and scoring read."""

    idCol = Param(Params._dummy(), "idCol", "column of unique ids", TypeConverters.toString)
    textCol = Param(Params._dummy(), "textCol", "column of raw texts", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "column of 0 and 1 labels, read in training only", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(idCol="essay_id", textCol="text", labelCol="label")


class TextClassifier(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Cleaning, TF-IDF and a linear learner, fitted as one unit.

    Texts that are equal after cleaning count once in training, with the label of the lowest id.
    """

    learner = Param(Params._dummy(), "learner", f"one of {', '.join(LEARNERS)}", TypeConverters.toString)
    stopWords = Param(Params._dummy(), "stopWords", "words that are no terms", TypeConverters.toListString)
    minDF = Param(Params._dummy(), "minDF", "least number of texts that hold a term", TypeConverters.toInt)
    maxFeatures = Param(Params._dummy(), "maxFeatures", "most terms that are kept", TypeConverters.toInt)
    ngramMax = Param(Params._dummy(), "ngramMax", "most words in a term", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, idCol="essay_id", textCol="text", labelCol="label", learner="linear_svm", stopWords=(), minDF=5,
                 maxFeatures=50_000, ngramMax=2):
        super().__init__()
        self._setDefault(learner="linear_svm", stopWords=[], minDF=5, maxFeatures=50_000, ngramMax=2)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "TextClassifierModel":
        value = self.getOrDefault
        pipeline = TextPipeline(value("learner"), tuple(value("stopWords")), value("minDF"), value("maxFeatures"), value("ngramMax"))
        rows = dataset.select(F.col(value("idCol")).alias("id"), F.col(value("textCol")).alias("text"), F.col(value("labelCol")).cast("int").alias("label"))
        return self._copyValues(TextClassifierModel(pipeline.fit(rows, "id").model))


class TextClassifierModel(Model, _Columns, MLReadable, MLWritable):
    """Adds ``margin`` and ``prediction`` to a table with an id and a text; all its other columns stay."""

    def __init__(self, model: LinearTextModel | None = None):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # The given row travels in one column, so its names can't clash with those made on the way.
        rows = dataset.select(F.col(self.getOrDefault("idCol")).alias("id"), F.col(self.getOrDefault("textCol")).alias("text"),
                              F.struct(*[F.col(f"`{c}`") for c in dataset.columns]).alias("row"))
        return FittedTextPipeline(self.model).predict(rows, "id", keep=("row",)).select("row.*", "margin", "prediction")

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, stage: TextClassifierModel):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.model.save(f"{path}/model")


class _ModelReader(MLReader):
    def load(self, path: str) -> TextClassifierModel:
        spark: SparkSession = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        stage = TextClassifierModel(LinearTextModel.load(spark, f"{path}/model"))
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage
