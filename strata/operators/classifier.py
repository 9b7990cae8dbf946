"""Predicting a record's brewery type from its other fields with Spark MLlib.

Labels are brewery_type trimmed and lower-cased. Features are the words of the name (the
strongest signal: 'Brewpub', 'Taproom', 'Contract Brewing' ...) and its last words, hashed into
one sparse vector; a multinomial naive Bayes model is fit in
one distributed aggregation pass (word counts per label), so training costs one scan however
large the history grows. Its smoothing is chosen by cross-validation on the training rows. Ids whose last character is '0' are held out: none of
their rows is used in training, and they are the ones predicted.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.coordinates import strip_space
from strata.functions.text import canonical_type
from strata.operators.history import representative_rows
from strata.schemas import PARTITION_KEY
from strata.tables import latest_run_id, load_table

NUM_FEATURES = 1 << 16


def held_out(id_col: F.Column) -> F.Column:
    return id_col.isNotNull() & id_col.endswith("0")


def feature_text(df: DataFrame) -> DataFrame:
    """One text column holding the words the model sees: the words of the name and, as
    tokens of their own, the name's last two words (the kind of business is usually named
    last)."""
    name = F.lower(strip_space(F.coalesce(F.col("name"), F.lit(""))))
    words = F.split(name, r"[^\p{L}\p{N}]+")
    n = F.size(words)
    tail = F.concat_ws(
        " ",
        F.concat(F.lit("last_"), F.element_at(words, F.greatest(n, F.lit(1)))),
        F.concat(F.lit("prev_"), F.element_at(words, F.greatest(n - 1, F.lit(1)))),
    )
    return df.withColumn("features_text", F.concat_ws(" ", name, tail))


def training_rows(entries: DataFrame) -> DataFrame:
    """Labelled rows of ids not held out, one per (id, label, name, place) combination."""
    labelled = entries.where(~held_out(F.col("id")) & F.col("brewery_type").isNotNull())
    return (
        feature_text(labelled)
        .select(canonical_type(F.col("brewery_type")).alias("label_text"), "features_text")
        .distinct()
    )


def fit_type_model(train: DataFrame, smoothing: tuple[float, ...] = (0.1, 0.3, 1.0)) -> PipelineModel:
    """Fits the pipeline, choosing naive Bayes smoothing by 3-fold cross-validation on the
    training rows (held-out ids are never seen).

    Features are computed once and kept (memory, then disk) for the folds; each fold's fit is
    one aggregation pass over them.
    """
    featurize = Pipeline(
        stages=[
            StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip"),
            RegexTokenizer(inputCol="features_text", outputCol="words", pattern=r"[^\p{L}\p{N}_]+"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES),
        ]
    ).fit(train)
    vectors = featurize.transform(train).select("label", "features").persist()
    try:
        bayes = NaiveBayes(modelType="multinomial")
        search = CrossValidator(
            estimator=bayes,
            estimatorParamMaps=ParamGridBuilder().addGrid(bayes.smoothing, list(smoothing)).build(),
            evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
            numFolds=3,
            seed=7,
            parallelism=len(smoothing),
        )
        best = search.fit(vectors).bestModel
    finally:
        vectors.unpersist()
    return PipelineModel(stages=[*featurize.stages, best])


def predict_types(model: PipelineModel, rows: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(feature_text(rows).withColumn("label_text", F.lit(labels[0])))
    back = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    return back.transform(scored)


def brewery_type_classifier(entries: DataFrame) -> DataFrame:
    """Predicted type for each held-out id present in the latest run."""
    model = fit_type_model(training_rows(entries))
    last = latest_run_id(entries)
    targets = representative_rows(
        entries.where((F.col("run_id") == F.lit(last)) & held_out(F.col("id")))
    ).select("id", "name", "website_url", PARTITION_KEY, "country")
    return predict_types(model, targets).select("id", "predicted_type")


def run_brewery_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brewery types predicted for held-out ids of the latest run."""
    return brewery_type_classifier(load_table(spark, tables_dir, "directory_entries"))
