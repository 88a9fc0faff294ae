"""Classifiers that predict label values, not indexes.

Spark's classifiers expect labels 0..C-1.  Sentiment labels are 0, 2 and 4,
so training maps each label value to its rank among the sorted label values
and a ``LabelDecoder`` stage maps predictions back.  The classifier and its
decoder are saved together as one ``PipelineModel``, so a reloaded model
predicts 0, 2 and 4 again.  Neither stage shuffles: scoring is a narrow map
that works on batch tables and streams.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpml.session import has_at_most

LABEL_INDEX = "label_index"
PREDICTION_INDEX = "prediction_index"

# Classifiers are meant for a handful of classes; more distinct labels than
# this means the label column is not a class column.
MAX_CLASSES = 1000


class LabelDecoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Map a class index column back to the label value it stands for."""

    labels = Param(Params._dummy(), "labels", "label value of each class index", typeConverter=TypeConverters.toListFloat)
    inputCol = Param(Params._dummy(), "inputCol", "class index column", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "label value column", typeConverter=TypeConverters.toString)

    def __init__(self, labels: list[float] | None = None, inputCol: str = PREDICTION_INDEX,
                 outputCol: str = "prediction") -> None:
        super().__init__()
        self._setDefault(labels=[], inputCol=PREDICTION_INDEX, outputCol="prediction")
        self._set(inputCol=inputCol, outputCol=outputCol)
        if labels is not None:
            self._set(labels=labels)

    def getLabels(self) -> list[float]:
        return self.getOrDefault(self.labels)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = F.array(*[F.lit(float(v)) for v in self.getLabels()])
        index = F.col(self.getOrDefault(self.inputCol)).cast("int")
        return dataset.withColumn(self.getOrDefault(self.outputCol), F.element_at(values, index + 1))


def label_values(df: DataFrame, label_col: str = "label") -> list[float]:
    """The sorted distinct non-null label values of ``df`` (a handful)."""
    distinct = df.where(F.col(label_col).isNotNull()).select(F.col(label_col).cast("double").alias("v")).distinct()
    if not has_at_most(distinct, MAX_CLASSES):
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} distinct values")
    return sorted(r["v"] for r in distinct.collect())


def index_labels(df: DataFrame, labels: list[float], label_col: str = "label") -> DataFrame:
    """Add ``label_index``: the position of the label among ``labels``."""
    values = F.array(*[F.lit(float(v)) for v in labels])
    return df.withColumn(LABEL_INDEX, (F.array_position(values, F.col(label_col).cast("double")) - 1).cast("double"))


def naive_bayes(features_col: str = "features") -> NaiveBayes:
    """Multinomial Naive Bayes with add-one smoothing."""
    return NaiveBayes(
        modelType="multinomial", smoothing=1.0, featuresCol=features_col, labelCol=LABEL_INDEX,
        predictionCol=PREDICTION_INDEX,
    )


def logistic_regression(features_col: str = "features", max_iter: int = 100, reg_param: float = 0.0) -> LogisticRegression:
    """Softmax logistic regression with an intercept; unregularized by default."""
    return LogisticRegression(
        family="multinomial", maxIter=max_iter, regParam=reg_param, featuresCol=features_col,
        labelCol=LABEL_INDEX, predictionCol=PREDICTION_INDEX,
    )


def fit_classifier(train: DataFrame, estimator, label_col: str = "label", labels: list[float] | None = None) -> PipelineModel:
    """Fit ``estimator`` on ``train`` and return it with its label decoder.

    ``train`` must already be restricted to valid labels.  Rows count as
    given.  Of ``labels``, only those that occur in ``train`` are indexed, as a
    classifier numbers only the classes it has seen.  The returned model adds ``rawPrediction``, ``probability``,
    ``prediction_index`` and ``prediction`` (a label value).
    """
    present = label_values(train, label_col)
    labels = present if labels is None else [v for v in labels if v in present]
    model = estimator.fit(index_labels(train, labels, label_col))
    return PipelineModel([model, LabelDecoder(labels=labels)])


def classifier_of(model: PipelineModel):
    """The fitted Spark classifier inside a saved classifier pipeline."""
    return model.stages[0]


def labels_of(model: PipelineModel) -> list[float]:
    """Label values a classifier pipeline predicts, in class-index order."""
    return model.stages[-1].getLabels()


def class_probabilities(scored: DataFrame, keep: list[str], model: PipelineModel) -> DataFrame:
    """One row per scored row and class: ``keep``, ``class_label``, ``probability``."""
    labels = F.array(*[F.lit(float(v)) for v in labels_of(model)])
    return scored.select(*keep, F.posexplode(vector_to_array("probability")).alias("i", "probability")).select(
        *keep, F.element_at(labels, F.col("i") + 1).alias("class_label"), "probability"
    )


def predicted_probability() -> Column:
    """The probability of the predicted class."""
    return F.element_at(vector_to_array("probability"), F.col(PREDICTION_INDEX).cast("int") + 1)


def naive_bayes_parameters(model: PipelineModel, feature_names: list[str]) -> DataFrame:
    """One row per label and term: ``prior`` or a feature name, and its log probability.

    The model's tables (C priors and a C x D likelihood matrix) are as large
    as the model, which its vocabulary bound keeps small.
    """
    nb: NaiveBayesModel = classifier_of(model)
    labels = labels_of(model)
    spark = SparkSession.active()
    priors = [(float(labels[c]), "prior", float(p)) for c, p in enumerate(nb.pi.toArray())]
    theta = nb.theta.toArray()
    rows = pd.DataFrame(
        {
            "label": [float(labels[c]) for c in range(theta.shape[0]) for _ in range(theta.shape[1])],
            "term": list(feature_names) * theta.shape[0],
            "log_prob": theta.reshape(-1),
        }
    )
    prior_df = spark.createDataFrame(priors, "label double, term string, log_prob double")
    return prior_df.unionByName(spark.createDataFrame(rows, "label double, term string, log_prob double"))


def lr_intercepts(model: PipelineModel) -> list[tuple[float, float]]:
    """``(label, intercept)`` of a multinomial logistic regression."""
    lr: LogisticRegressionModel = classifier_of(model)
    return [(float(l), float(b)) for l, b in zip(labels_of(model), lr.interceptVector.toArray())]
