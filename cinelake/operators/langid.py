"""Learned language identification with Spark ML: character n-grams and multinomial naive Bayes.

Texts are split into characters; 1- to 3-character n-grams are hashed into count vectors and a
multinomial naive Bayes model is trained on language-tagged texts. Training and prediction are
distributed Spark ML stages; no text passes through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pipeline(num_features: int = 1 << 14, smoothing: float = 0.1) -> Pipeline:
    chars = RegexTokenizer(inputCol="text", outputCol="chars", pattern="", gaps=True, toLowercase=True)
    stages = [StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="skip"), chars]
    vecs = []
    for n in (1, 2, 3):
        grams = NGram(n=n, inputCol="chars", outputCol=f"g{n}")
        tf = HashingTF(inputCol=f"g{n}", outputCol=f"tf{n}", numFeatures=num_features)
        stages += [grams, tf]
        vecs.append(f"tf{n}")
    stages.append(VectorAssembler(inputCols=vecs, outputCol="features"))
    stages.append(NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="multinomial", smoothing=smoothing))
    return Pipeline(stages=stages)


def train(labelled: DataFrame) -> PipelineModel:
    """Fit on rows of ``(text, label)``."""
    return pipeline().fit(labelled.select("text", "label"))


def predict(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Adds ``language`` and ``confidence`` (posterior of the chosen language) to rows with ``text``."""
    labels = model.stages[0].labels
    scored = model.transform(texts.withColumn("label", F.lit(labels[0])))
    mapping = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(float(i)), F.lit(lab))])
    return scored.withColumn("language", F.try_element_at(mapping, F.col("prediction"))).withColumn(
        "confidence", F.array_max(vector_to_array("probability"))
    ).drop("chars", "g1", "g2", "g3", "tf1", "tf2", "tf3", "features", "rawPrediction", "probability", "prediction", "label_idx", "label")


def accuracy(model: PipelineModel, labelled: DataFrame) -> float:
    """Share of ``(text, label)`` rows whose predicted language equals the label."""
    pred = predict(model, labelled.withColumnRenamed("label", "truth"))
    return pred.agg(F.avg((F.col("language") == F.col("truth")).cast("double"))).first()[0]
