"""Training and scoring jobs shared by the batch plans and the streaming scorer.

A trained model set lives in one folder:

* ``features``: the fitted feature chain (a ``PipelineModel``),
* ``nb`` / ``lr``: classifier pipelines that predict label values.

Fitting stores the filtered words of the rows, so that each text is cleaned once,
and then their labels and feature vectors, which both classifiers read; logistic regression makes up to 100 passes over them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpml.operators.features import FEATURES, FILTERED, FeatureSettings, fit_word_stages, text_stages
from chirpml.operators.metrics import latest_run
from chirpml.operators.models import fit_classifier, index_labels, label_values, logistic_regression, naive_bayes
from chirpml.session import stored

CLASSIFIERS = {"nb": naive_bayes, "lr": logistic_regression}

# Class values of each sheet: sentiment (negative, neutral, positive), annotator
# votes (hate speech, offensive, neither) and abuse (not abusive, abusive).
SENTIMENT_LABELS = [0.0, 2.0, 4.0]
VOTE_LABELS = [0.0, 1.0, 2.0]
BINARY_LABELS = [0.0, 1.0]


def id_divisible_by_5(id_col: str = "id") -> Column:
    """True when the id, read as an integer, is divisible by 5 (held-out rows)."""
    as_int = F.col(id_col).cast("string").try_cast("decimal(38,0)")
    return F.coalesce(as_int % 5 == 0, F.lit(False))


def split_column(id_col: str = "id") -> Column:
    """``test`` for held-out rows, else ``train``."""
    return F.when(id_divisible_by_5(id_col), F.lit("test")).otherwise(F.lit("train")).alias("split")


def with_valid_labels(df: DataFrame, labels: list[float], label_col: str = "label") -> DataFrame:
    """Rows whose label is one of ``labels``; rows with a missing or unknown label are set aside."""
    return df.where(F.col(label_col).cast("double").isin([float(v) for v in labels]))


@dataclass
class ModelSet:
    """A feature chain and classifiers, saved under ``folder``."""

    folder: str
    features: PipelineModel
    classifiers: dict[str, PipelineModel]

    def score(self, df: DataFrame, kind: str) -> DataFrame:
        return self.classifiers[kind].transform(self.features.transform(df))


def model_paths(folder: str) -> dict[str, str]:
    """Where a model set lives; the folder must not exist yet (nothing is overwritten)."""
    return {"features": f"{folder}/features", "nb": f"{folder}/nb", "lr": f"{folder}/lr"}


def train_models(
    train: DataFrame,
    folder: str,
    kinds: tuple[str, ...] = ("nb", "lr"),
    settings: FeatureSettings = FeatureSettings(),
    labels: list[float] | None = None,
) -> ModelSet:
    """Fit the feature chain and the classifiers on ``train``; save them to ``folder``."""
    return train_and_vectorize(train, folder, [], kinds, settings, labels)[0]


def train_and_vectorize(
    rows: DataFrame,
    folder: str,
    keep: list[str],
    kinds: tuple[str, ...] = ("nb", "lr"),
    settings: FeatureSettings = FeatureSettings(),
    labels: list[float] | None = None,
    fit_on: Column | None = None,
) -> tuple[ModelSet, DataFrame]:
    """:func:`train_models` on the rows where ``fit_on`` holds (else on all), and the stored vectors of all rows.

    The saved classifiers can score these vectors, so no text is cleaned a second time.
    ``keep`` names the columns that stay beside the label and the vectors.
    """
    paths = model_paths(folder)
    labels = labels if labels is not None else label_values(rows if fit_on is None else rows.where(fit_on))
    chain, vectors = fit_and_vectorize(index_labels(rows, labels), [*keep, "label", "label_index"], settings, fit_on)
    chain.write().save(paths["features"])
    train = vectors if fit_on is None else vectors.where(fit_on)
    return ModelSet(folder, chain, fit_and_save(train, paths, kinds, labels)), vectors


def fit_and_vectorize(rows: DataFrame, keep: list[str], settings: FeatureSettings,
                      fit_on: Column | None = None) -> tuple[PipelineModel, DataFrame]:
    """The feature chain fitted on the rows where ``fit_on`` holds (else on all), and the stored vectors of all rows.

    Cleaning is most of the work on a text, so the words are stored and each text is
    cleaned once for both.  ``keep`` names the columns that stay beside the vectors.
    """
    text = text_stages(settings)
    words = stored(PipelineModel(text).transform(rows).select(*keep, FILTERED), "words")
    rest = fit_word_stages(words if fit_on is None else words.where(fit_on), settings)
    vectors = store_vectors(PipelineModel(rest).transform(words).select(*keep, FEATURES))
    return PipelineModel(text + rest), vectors


def store_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` written once to the shared folder, and read from there, without the names of their slots.

    The feature chain describes every slot in the column's metadata: megabytes that
    would travel with each task of each pass over the rows.
    """
    return stored(vectors.withMetadata(FEATURES, {}), "vectors")


def fit_and_save(vectors: DataFrame, paths: dict[str, str], kinds: tuple[str, ...],
                 labels: list[float]) -> dict[str, PipelineModel]:
    """Fit each classifier on ``vectors`` (label_index, features), save it and return the reloaded models."""
    fitted = {}
    for kind in kinds:
        model = fit_classifier(vectors, CLASSIFIERS[kind](), labels=labels)
        model.write().save(paths[kind])
        fitted[kind] = PipelineModel.load(paths[kind])
    return fitted


def latest_models(spark: SparkSession, folder: str, kinds: tuple[str, ...] = ("nb", "lr")) -> ModelSet:
    """The models of the newest finished training run in ``folder``; a run is finished once it has a report."""
    return load_models(f"{folder}/{latest_run(spark, f'{folder}/report')}", kinds)


def load_models(folder: str, kinds: tuple[str, ...] = ("nb", "lr")) -> ModelSet:
    """Reload a model set saved by :func:`train_models`."""
    paths = model_paths(folder)
    return ModelSet(folder, PipelineModel.load(paths["features"]), {k: PipelineModel.load(paths[k]) for k in kinds})
