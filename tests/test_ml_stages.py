"""The text classifier as a stage of a saved and reloaded pipeline."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from textlab.operators.linear import TextPipeline
from textlab.operators.ml import TextClassifier


def test_pipeline_scores_the_same_after_reloading(spark, tmp_path):
    # Made-up texts; the column names clash with those that scoring makes itself.
    rows = [(i, f"{'good fine' if i % 2 else 'bad poor'} words number{i}", i % 2, "kept") for i in range(40)]
    table = spark.createDataFrame(rows, "n long, body string, y int, terms string")
    classifier = TextClassifier(idCol="n", textCol="body", labelCol="y", learner="logistic", minDF=2)
    fitted = Pipeline(stages=[SQLTransformer(statement="SELECT *, length(body) AS size FROM __THIS__"), classifier]).fit(table)
    scored = fitted.transform(table)
    assert scored.columns == ["n", "body", "y", "terms", "size", "margin", "prediction"]
    assert scored.where("prediction != y").isEmpty() and scored.where("terms = 'kept'").count() == 40

    fitted.save(str(tmp_path / "fitted"))
    again = PipelineModel.load(str(tmp_path / "fitted")).transform(table.drop("y"))
    assert {r.n: r.margin for r in again.collect()} == {r.n: r.margin for r in scored.collect()}

    classifier.save(str(tmp_path / "classifier"))
    assert TextClassifier.load(str(tmp_path / "classifier")).getOrDefault("learner") == "logistic"

    direct = TextPipeline("logistic", min_df=2).fit(table.selectExpr("n as essay_id", "body as text", "y as label"))
    margins = direct.predict(table.selectExpr("n as essay_id", "body as text")).collect()
    assert {r.essay_id: r.margin for r in margins} == {r.n: r.margin for r in scored.collect()}
