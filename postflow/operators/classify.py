"""Text classifiers: multinomial Naive Bayes over token counts, built from ``pyspark.ml`` stages.

A fitted model holds its vocabulary and one weight for each token and class, so texts are
scored row by row in the JVM: no shuffle, and a text alone gets the label it gets among others.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.sources.sinks import read_if_exists, save

#: Most frequent tokens that a model keeps; with 48 classes they take 48 MB in every executor.
MAX_VOCABULARY = 1 << 17


def train_classifier(docs: DataFrame, alpha: float = 0.5, max_vocabulary: int = MAX_VOCABULARY) -> PipelineModel:
    """Fit on ``docs(tokens array<string>, label)``; rows without a label are ignored.

    ``alpha`` is added to every count. Tokens beyond the vocabulary count as unknown and have
    no part in a score. Without any labelled token there is nothing to learn: a ValueError.
    """
    labelled = save(docs.select("tokens", F.col("label").cast("string").alias("label")).where("label is not null and size(tokens) > 0"), "labelled_tokens")
    classes = [r.label for r in labelled.groupBy("label").count().orderBy(F.desc("count"), "label").collect()]
    if not classes:
        raise ValueError("no labelled text to learn from")
    places = F.array_position(F.array(*[F.lit(x) for x in classes]), F.col("label")) - 1
    vectors = CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=max_vocabulary).fit(labelled)
    bayes = NaiveBayes(featuresCol="counts", labelCol="known", probabilityCol="chances", predictionCol="place", smoothing=alpha)
    fitted = bayes.fit(vectors.transform(labelled.withColumn("known", places.cast("double"))))
    return PipelineModel([vectors, fitted, IndexToString(inputCol="place", outputCol="label", labels=classes)])


def with_label(docs: DataFrame, model: PipelineModel, tokens: str, out: str) -> DataFrame:
    """Add the likeliest class as text (``out``) and its probability (``out`` with ``_prob`` behind).

    A text without known tokens gets the most common class with its share of the training texts.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    scored = model.transform(docs.select(kept, F.col(tokens).alias("tokens")))
    return scored.select("row.*", F.col("label").alias(out), F.array_max(vector_to_array("chances")).alias(f"{out}_prob"))


def save_classifier(model: PipelineModel, path: str) -> None:
    """Write the model; the note that it is complete comes last."""
    model.write().overwrite().save(f"{path}/model")
    SparkSession.getActiveSession().range(1).write.mode("overwrite").parquet(f"{path}/complete")


def load_classifier(spark: SparkSession, path: str) -> PipelineModel | None:
    """The model that was completely saved in ``path``, or None."""
    return None if read_if_exists(spark, f"{path}/complete") is None else PipelineModel.load(f"{path}/model")
