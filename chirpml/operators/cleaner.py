"""The text cleaner as a saveable Spark ML stage.

``TextCleaner`` appends the cleaned text of ``inputCol`` as ``outputCol`` and
keeps every input column.  Without a lexicon it is one column expression, so
it runs unchanged on batch and streaming DataFrames.  With a lexicon it also
replaces each word by its lemma (a join and a regroup, batch only).  Saving
the stage copies the lexicon next to its settings, so a saved pipeline needs
nothing else to be reloaded.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReader,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from chirpml.functions.text import DEFAULT_NULL_TEXT, clean_text
from chirpml.operators.lemmas import lemma_map, lemmatize_column


class TextCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Clean ``inputCol`` into ``outputCol`` (optionally lemmatized)."""

    minWordLength = Param(
        Params._dummy(),
        "minWordLength",
        "words whose squeezed form is shorter are dropped (1 keeps every word)",
        typeConverter=TypeConverters.toInt,
    )
    nullText = Param(
        Params._dummy(), "nullText", "text that stands in for a missing text", typeConverter=TypeConverters.toString
    )
    lexiconPath = Param(
        Params._dummy(),
        "lexiconPath",
        "Parquet lexicon (form, lemma, pos); empty for no lemmas",
        typeConverter=TypeConverters.toString,
    )

    def __init__(self, inputCol: str = "tweet", outputCol: str = "cleanedTweet", minWordLength: int = 1,
                 nullText: str = DEFAULT_NULL_TEXT, lexiconPath: str = "") -> None:
        super().__init__()
        self._setDefault(inputCol="tweet", outputCol="cleanedTweet", minWordLength=1,
                         nullText=DEFAULT_NULL_TEXT, lexiconPath="")
        self._set(inputCol=inputCol, outputCol=outputCol, minWordLength=minWordLength,
                  nullText=nullText, lexiconPath=lexiconPath)

    def setInputCol(self, value: str) -> "TextCleaner":
        return self._set(inputCol=value)

    def setOutputCol(self, value: str) -> "TextCleaner":
        return self._set(outputCol=value)

    def setLexiconPath(self, value: str) -> "TextCleaner":
        return self._set(lexiconPath=value)

    def getLexiconPath(self) -> str:
        return self.getOrDefault(self.lexiconPath)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = self.getOutputCol()
        cleaned = dataset.withColumn(
            out,
            clean_text(self.getInputCol(), self.getOrDefault(self.minWordLength), self.getOrDefault(self.nullText)),
        )
        lexicon = self.getLexiconPath()
        if not lexicon:
            return cleaned
        lemmas = lemma_map(dataset.sparkSession.read.parquet(lexicon))
        return lemmatize_column(cleaned, out, out, lemmas)

    def write(self) -> MLWriter:
        return _CleanerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _CleanerReader(cls)


class _CleanerWriter(DefaultParamsWriter):
    """Saves the settings and, when there is one, a copy of the lexicon."""

    def saveImpl(self, path: str) -> None:
        stage: TextCleaner = self.instance
        spark: SparkSession = self.sparkSession
        lexicon = stage.getLexiconPath()
        params = {p.name: v for p, v in stage._paramMap.items()}
        if lexicon:
            spark.read.parquet(lexicon).select("form", "lemma", "pos").write.parquet(
                f"{path}/lexicon"
            )
            params["lexiconPath"] = ""
        DefaultParamsWriter.saveMetadata(
            stage, path, spark, extraMetadata={"storedLexicon": bool(lexicon)}, paramMap=params
        )


class _CleanerReader(DefaultParamsReader):
    def load(self, path: str) -> TextCleaner:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = TextCleaner()
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        if metadata.get("storedLexicon"):
            stage.setLexiconPath(f"{path}/lexicon")
        return stage

