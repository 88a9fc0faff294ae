"""Queries over the binary abuse sheets: features, models and evaluation.

Each function takes a session and the folder holding the tables and returns
a DataFrame.  Model-building queries save their models below the session's
shared folder (``spark.checkpoint.dir``).

Rows: ``hate_train`` rows with equal ids are copies, so per-post outputs keep
one row per distinct id, while fitting counts every row as given.  Training
rows have label 0 or 1; a row is held out when its id is divisible by 5.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, HashingTF, NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpml.functions.vectors import vector_entries
from chirpml.operators import features as feat
from chirpml.operators.features import FeatureSettings, feature_names, long_features
from chirpml.operators.metrics import accuracy_report, confusion_matrix, per_class_summary, r2_score, store_report
from chirpml.operators.models import (
    class_probabilities,
    fit_classifier,
    labels_of,
    lr_intercepts,
    naive_bayes as naive_bayes_estimator,
    naive_bayes_parameters as nb_parameter_rows,
    predicted_probability,
)
from chirpml.operators.vocabulary import DEFAULT_VOCAB_SIZE, RankedVocabulary, ranked_vocabulary
from chirpml.plans import sql_features as f
from chirpml.plans import sql_text as q
from chirpml.plans.scoring import join_answers
from chirpml.plans.training import (
    BINARY_LABELS,
    ModelSet,
    id_divisible_by_5,
    load_models,
    split_column,
    train_and_vectorize,
    train_models,
    with_valid_labels,
)
from chirpml.session import broadcast_if_small, new_work_folder, table
from chirpml.sources.csv import read_multiline_csv, write_csv
from chirpml.sources.schemas import UNLABELLED

SETTINGS = FeatureSettings()


def hate_train(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "hate_train")


def posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct ``hate_train`` id.

    Rows with equal ids are exact copies, so whole-row ``distinct`` gives one
    row per id; it runs as a hash aggregation with map-side combining.
    """
    return hate_train(spark, folder).distinct()


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows (label 0 or 1) that are not held out, repeats kept."""
    return with_valid_labels(hate_train(spark, folder), BINARY_LABELS).where(~id_divisible_by_5())


def labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All labelled rows (label 0 or 1), repeats kept."""
    return with_valid_labels(hate_train(spark, folder), BINARY_LABELS)


def _text_chain() -> PipelineModel:
    return PipelineModel(feat.text_stages(SETTINGS))


# --- token and feature views -------------------------------------------------


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's ordered word tokens after cleaning."""
    return _text_chain().transform(posts(spark, folder)).select("id", F.col(feat.WORDS).alias("tokens"))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's tokens without English stop words, order and repeats kept."""
    return _text_chain().transform(posts(spark, folder)).select("id", F.col(feat.FILTERED).alias("words"))


def _hashing() -> HashingTF:
    return HashingTF(numFeatures=SETTINGS.buckets, inputCol=feat.FILTERED, outputCol=feat.HASHED)


def hashed_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Per post and used bucket: the number of filtered words hashed into it."""
    hashed = _hashing().transform(_text_chain().transform(posts(spark, folder)))
    return vector_entries(hashed, feat.HASHED, ["id"]).select(
        "id", F.col("index").alias("bucket"), F.col("value").alias("tf")
    )


def _fit_idf(rows: DataFrame):
    hashed = _hashing().transform(_text_chain().transform(rows))
    return IDF(minDocFreq=0, inputCol=feat.HASHED, outputCol=feat.TFIDF).fit(hashed)


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and inverse document frequency of all 20 buckets over the sheet."""
    model = _fit_idf(hate_train(spark, folder))
    rows = [(b, int(d), float(w)) for b, (d, w) in enumerate(zip(model.docFreq, model.idf.toArray()))]
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, idf double")


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Per post and used bucket: the bucket count weighted by the fitted IDF."""
    model = _fit_idf(hate_train(spark, folder))
    weighted = model.transform(_hashing().transform(_text_chain().transform(posts(spark, folder))))
    return vector_entries(weighted, feat.TFIDF, ["id"], keep_zeros=True).select(
        "id", F.col("index").alias("bucket"), F.col("value").alias("tfidf")
    )


def _ngram() -> NGram:
    return NGram(n=SETTINGS.ngram, inputCol=feat.FILTERED, outputCol=feat.NGRAMS)


def bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's ordered word pairs."""
    return _ngram().transform(_text_chain().transform(posts(spark, folder))).select(
        "id", F.col(feat.NGRAMS).alias("bigrams")
    )


def bigram_vocabulary(spark: SparkSession, folder: str, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Every bigram of the sheet with its totals and whether it made the vocabulary."""
    grams = _ngram().transform(_text_chain().transform(hate_train(spark, folder)))
    return ranked_vocabulary(grams, feat.NGRAMS, vocab_size).withColumnRenamed("term", "bigram")


def bigram_counts(spark: SparkSession, folder: str, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Per post: the count of each vocabulary bigram it holds."""
    grams = _ngram().transform(_text_chain().transform(hate_train(spark, folder)))
    vocab = RankedVocabulary(inputCol=feat.NGRAMS, outputCol=feat.NGRAM_COUNTS, vocabSize=vocab_size).fit(grams)
    counted = vocab.transform(_ngram().transform(_text_chain().transform(posts(spark, folder))))
    names = spark.createDataFrame(list(enumerate(vocab.vocabulary)), "index int, bigram string")
    return (
        vector_entries(counted, feat.NGRAM_COUNTS, ["id"])
        .join(broadcast_if_small(names), "index")
        .select("id", "bigram", F.col("value").alias("count"))
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's assembled feature vector (bigram counts, then TF-IDF), by feature name."""
    chain = feat.fit_feature_chain(hate_train(spark, folder), SETTINGS)
    return long_features(chain.transform(posts(spark, folder)), ["id"], chain)


def feature_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the chain on training rows, save and reload it, and vectorize every post."""
    path = new_work_folder(spark, "feature_chain")
    feat.fit_feature_chain(training_rows(spark, folder), SETTINGS).write().save(path)
    chain = PipelineModel.load(path)
    vectors = chain.transform(posts(spark, folder)).select("id", split_column(), feat.FEATURES)
    return long_features(vectors, ["id", "split"], chain)


# --- models --------------------------------------------------------------------


def _train_split_models(spark: SparkSession, folder: str, kinds: tuple[str, ...]):
    return train_models(training_rows(spark, folder), new_work_folder(spark, "abuse_models"), kinds, SETTINGS,
                        BINARY_LABELS)


def _scored_train_posts(spark: SparkSession, folder: str, kind: str) -> tuple[ModelSet, DataFrame]:
    """The saved models and their predictions for all training rows, repeats included."""
    models, vectors = train_and_vectorize(
        training_rows(spark, folder), new_work_folder(spark, "abuse_models"), ["id"], (kind,), SETTINGS, BINARY_LABELS
    )
    return models, models.classifiers[kind].transform(vectors)


def naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload Naive Bayes; its predictions for the training posts."""
    _, scored = _scored_train_posts(spark, folder, "nb")
    return scored.select("id", "label", "prediction").distinct()


def naive_bayes_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Every label's log prior and log likelihood of each feature, by feature name."""
    models = _train_split_models(spark, folder, ("nb",))
    return nb_parameter_rows(models.classifiers["nb"], feature_names(models.features))


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload logistic regression; predictions and their probability."""
    _, scored = _scored_train_posts(spark, folder, "lr")
    return scored.select("id", "label", "prediction", predicted_probability().alias("probability")).dropDuplicates(["id"])


def lr_class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every class for each held-out post, from the reloaded model."""
    models = load_models(_train_split_models(spark, folder, ("lr",)).folder, ("lr",))
    held_out = posts(spark, folder).where(id_divisible_by_5())
    scored = models.score(held_out, "lr")
    return class_probabilities(scored, ["id"], models.classifiers["lr"])


def lr_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Intercepts and per-class precision, recall, F-measure and false-positive rate."""
    models, scored = _scored_train_posts(spark, folder, "lr")
    model = models.classifiers["lr"]
    intercepts = spark.createDataFrame(lr_intercepts(model), "label double, intercept double")
    summary = per_class_summary(scored.select("label", "prediction"), labels_of(model))
    return intercepts.join(summary, "label").select(
        "label", "intercept", "precision", "recall", "f_measure", "false_positive_rate"
    )


def r2_score_of_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """R-squared of Naive Bayes predictions against labels, as numbers."""
    return r2_score(naive_bayes(spark, folder))


# --- held-out sheets -------------------------------------------------------------


def hate_test(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "hate_test")


def _full_models(spark: SparkSession, folder: str, kind: str):
    """Chain and classifier fitted on every labelled row, saved and reloaded."""
    saved = train_models(labelled_rows(spark, folder), new_work_folder(spark, "abuse_models"), (kind,), SETTINGS,
                         BINARY_LABELS)
    return load_models(saved.folder, (kind,))


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes predictions for every post of the unlabelled sheet."""
    models = _full_models(spark, folder, "nb")
    return models.score(hate_test(spark, folder), "nb").select("id", "prediction")


def _report_against_answers(spark: SparkSession, folder: str, kind: str, name: str) -> DataFrame:
    models = _full_models(spark, folder, kind)
    predictions = models.score(hate_test(spark, folder), kind)
    joined = join_answers(table(spark, folder, "hate_truth"), predictions)
    return store_report(accuracy_report(joined), f"{models.folder}/{name}")


def evaluate_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Reloaded logistic regression on the test sheet against the answer sheet."""
    return _report_against_answers(spark, folder, "lr", "report")


def report_against_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes on the test sheet against the answer sheet, stored as the report."""
    return _report_against_answers(spark, folder, "nb", "report")


def retrain_with_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the abuse sheet, then again once the test sheet has answers; the report that is current then."""
    from chirpml.plans.sentiment import answered_posts, train_abuse_model

    models = new_work_folder(spark, "retrained")
    train_abuse_model(hate_train(spark, folder), models)
    answered = answered_posts(hate_test(spark, folder), table(spark, folder, "hate_truth"))
    return train_abuse_model(hate_train(spark, folder), models, answered).drop("model")


def score_test_sheet_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write every test post with its prediction as a headerless CSV folder; read it back."""
    models = _full_models(spark, folder, "lr")
    out = f"{models.folder}/predictions_csv"
    scored = models.score(hate_test(spark, folder), "lr").select("id", "tweet", "prediction")
    write_csv(scored, out, header=False, mode="errorifexists")
    schema = T.StructType(UNLABELLED.fields + [T.StructField("prediction", T.DoubleType())])
    return read_multiline_csv(spark, out, schema, header=False)


def nb_holdout_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion of unigram-count Naive Bayes on held-out labelled posts."""
    rows = labelled_rows(spark, folder)
    train, held_out = rows.where(~id_divisible_by_5()), rows.where(id_divisible_by_5())
    counts = feat.fit_word_counts(train, SETTINGS)
    model = fit_classifier(counts.transform(train), naive_bayes_estimator(), labels=BINARY_LABELS)
    scored = model.transform(counts.transform(held_out))
    return confusion_matrix(scored)


# --- class balancing -------------------------------------------------------------


def kmeans_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with label-0 rows replaced by k-means centres (k = label-1 rows)."""
    from chirpml.plans.sentiment import balanced_training_rows

    return balanced_training_rows(spark, hate_train(spark, folder))


def train_balanced_abuse_model(spark: SparkSession, folder: str) -> DataFrame:
    """LR on TF-IDF buckets after balancing; report per split over the original rows."""
    from chirpml.plans.sentiment import train_balanced_abuse_model as job

    return job(spark, hate_train(spark, folder), new_work_folder(spark, "balanced_abuse_model"))


# --- the same queries in DuckDB SQL, over the tables as views ----------------------


TOKENIZE_SQL = f"SELECT DISTINCT id, string_split({q.clean('tweet')}, ' ') AS tokens FROM hate_train"
REMOVE_STOP_WORDS_SQL = f"SELECT DISTINCT id, {f.WORDS} AS words FROM hate_train"
BIGRAMS_SQL = f"SELECT DISTINCT id, {q.bigrams('words')} AS bigrams FROM (SELECT id, {f.WORDS} AS words FROM hate_train)"
_ROW_BIGRAMS = f"""
rows AS (SELECT row_number() OVER () AS rid, id, {q.bigrams('words')} AS g
         FROM (SELECT id, {f.WORDS} AS words FROM hate_train)),
grams AS (SELECT rid, id, unnest(g) AS bigram FROM rows),
totals AS (SELECT bigram, count(*) AS total_count, count(DISTINCT rid) AS doc_count FROM grams GROUP BY bigram),
ranked AS (SELECT *, row_number() OVER (ORDER BY total_count DESC, bigram) <= {DEFAULT_VOCAB_SIZE} AS in_vocabulary
           FROM totals)
"""
BIGRAM_VOCABULARY_SQL = f"WITH {_ROW_BIGRAMS} SELECT bigram, total_count, doc_count, in_vocabulary FROM ranked"
BIGRAM_COUNTS_SQL = f"""
WITH {_ROW_BIGRAMS},
one_row AS (SELECT id, min(rid) AS rid FROM rows GROUP BY id)
SELECT g.id, g.bigram, CAST(count(*) AS DOUBLE) AS count
FROM grams g JOIN one_row o ON g.rid = o.rid JOIN ranked r ON r.bigram = g.bigram AND r.in_vocabulary
GROUP BY g.id, g.bigram
"""
NB_HOLDOUT_CONFUSION_SQL = f"""
WITH rows AS (
  SELECT row_number() OVER () AS rid, label, {f.WORDS} AS words, {f.HELD_OUT} AS held
  FROM hate_train WHERE label IN (0, 1)),
tok AS (SELECT rid, label, held, unnest(words) AS w FROM rows),
vocab AS (SELECT w FROM (SELECT w, count(*) AS n FROM tok WHERE NOT held GROUP BY w)
          QUALIFY row_number() OVER (ORDER BY n DESC, w) <= {DEFAULT_VOCAB_SIZE}),
dims AS (SELECT count(*) AS d FROM vocab),
classes AS (SELECT * FROM (VALUES (0.0), (1.0)) AS t(label)),
n_c AS (SELECT c.label, count(r.rid) AS n FROM classes c LEFT JOIN rows r ON r.label = c.label AND NOT r.held
        GROUP BY c.label),
prior AS (SELECT label, ln((n + 1.0) / ((SELECT sum(n) FROM n_c) + 2.0)) AS lp FROM n_c),
x_cj AS (SELECT label, w, count(*) AS x FROM tok JOIN vocab USING (w) WHERE NOT held GROUP BY label, w),
x_c AS (SELECT c.label, coalesce(sum(x.x), 0) AS total FROM classes c LEFT JOIN x_cj x USING (label) GROUP BY c.label),
theta AS (SELECT c.label, v.w, ln((coalesce(x.x, 0) + 1.0) / (c.total + (SELECT d FROM dims))) AS lt
          FROM x_c c CROSS JOIN vocab v LEFT JOIN x_cj x ON x.label = c.label AND x.w = v.w),
held_counts AS (SELECT rid, w, count(*) AS k FROM tok JOIN vocab USING (w) WHERE held GROUP BY rid, w),
scores AS (
  SELECT r.rid, r.label AS truth, p.label AS cls,
         p.lp + coalesce((SELECT sum(h.k * t.lt) FROM held_counts h JOIN theta t ON t.w = h.w AND t.label = p.label
                          WHERE h.rid = r.rid), 0) AS score
  FROM rows r CROSS JOIN prior p WHERE r.held),
predicted AS (SELECT rid, truth, cls AS prediction FROM scores
              QUALIFY row_number() OVER (PARTITION BY rid ORDER BY score DESC, cls) = 1)
SELECT truth AS label, prediction, count(*) AS count FROM predicted GROUP BY truth, prediction
"""


# --- held-out evaluation of both classifiers -----------------------------------------


def _held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out labelled rows scored by NB and LR fitted on the training split."""
    models, vectors = train_and_vectorize(
        labelled_rows(spark, folder).withColumn("split", split_column()), new_work_folder(spark, "abuse_models"),
        ["split"], ("nb", "lr"), SETTINGS, BINARY_LABELS, F.col("split") == "train",
    )
    held_out = vectors.where(F.col("split") == "test")
    scored = [
        models.classifiers[kind].transform(held_out).select(F.lit(kind).alias("model"), "label", "prediction")
        for kind in ("nb", "lr")
    ]
    return scored[0].unionByName(scored[1])


def held_out_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Per classifier, counts of held-out labelled rows by label and prediction."""
    return confusion_matrix(_held_out_scores(spark, folder), ["model"])


def held_out_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per classifier, the share of held-out labelled rows predicted right."""
    hit = F.coalesce(F.col("label") == F.col("prediction"), F.lit(False)).cast("double")
    return _held_out_scores(spark, folder).groupBy("model").agg(F.avg(hit).alias("accuracy"))


def label_join(spark: SparkSession, folder: str) -> DataFrame:
    """Answer labels joined to Naive Bayes predictions for the test sheet, one row per match."""
    models = _full_models(spark, folder, "nb")
    predictions = models.score(hate_test(spark, folder), "nb")
    return join_answers(table(spark, folder, "hate_truth"), predictions).select("id", "label", "prediction")

# Hashed TF-IDF and Naive Bayes steps, stated with the helpers of sql_features.
_ALL = f.rows_of("hate_train")
_LABELLED = f.rows_of("hate_train", "label IN (0, 1)")
_TRAIN = f.rows_of("hate_train", f"label IN (0, 1) AND NOT {f.HELD_OUT}")
_TEST_SHEET = f.rows_of("hate_test", label="CAST(NULL AS DOUBLE)")

HASHED_TF_SQL = f"""
WITH {f.feature_ctes(_ALL, _ALL)},
one_row AS (SELECT id, min(rid) AS rid FROM score GROUP BY id)
SELECT o.id, b.bucket, count(*)::DOUBLE AS tf
FROM score_tok t JOIN one_row o ON o.rid = t.rid JOIN buckets b USING (w) GROUP BY o.id, b.bucket
"""
IDF_WEIGHTS_SQL = f"WITH {f.feature_ctes(_ALL, _ALL)} SELECT bucket, doc_freq, idf FROM idf"
TF_IDF_SQL = f"""
WITH {f.feature_ctes(_ALL, _ALL)},
one_row AS (SELECT id, min(rid) AS rid FROM score GROUP BY id)
SELECT o.id, b.bucket, count(*) * min(i.idf) AS tfidf
FROM score_tok t JOIN one_row o ON o.rid = t.rid JOIN buckets b USING (w) JOIN idf i ON i.bucket = b.bucket
GROUP BY o.id, b.bucket
"""
ASSEMBLE_FEATURES_SQL = f"""
WITH {f.feature_ctes(_ALL, _ALL)},
one_row AS (SELECT id, min(rid) AS rid FROM score GROUP BY id)
SELECT o.id, x.feature, x.value, (SELECT d FROM dims)::INTEGER AS size
FROM score_features x JOIN one_row o ON o.rid = x.rid
"""
NAIVE_BAYES_SQL = f"""
WITH {f.feature_ctes(_TRAIN, _TRAIN)}, {f.naive_bayes_ctes(BINARY_LABELS)}
SELECT DISTINCT s.id, s.label, p.prediction FROM score s JOIN predicted p USING (rid)
"""
NAIVE_BAYES_PARAMETERS_SQL = f"""
WITH {f.feature_ctes(_TRAIN, _TRAIN)}, {f.naive_bayes_ctes(BINARY_LABELS)},
names AS (SELECT 'bigram:' || g AS feature FROM vocab UNION ALL SELECT 'bucket:' || range FROM range(20))
SELECT label, 'prior' AS term, lp AS log_prob FROM prior
UNION ALL
SELECT c.label, n.feature, ln((coalesce(x.x, 0) + 1.0) / (c.total + (SELECT d FROM dims)))
FROM x_c c CROSS JOIN names n LEFT JOIN x_cf x ON x.label = c.label AND x.feature = n.feature
"""
R2_SCORE_SQL = f"""
WITH pairs AS ({NAIVE_BAYES_SQL})
SELECT CASE WHEN sum((label - (SELECT avg(label) FROM pairs)) ^ 2) = 0 THEN NULL
            ELSE 1 - sum((label - prediction) ^ 2) / sum((label - (SELECT avg(label) FROM pairs)) ^ 2) END AS r2
FROM pairs
"""
BATCH_SCORE_SQL = f"""
WITH {f.feature_ctes(_LABELLED, _TEST_SHEET)}, {f.naive_bayes_ctes(BINARY_LABELS)}
SELECT s.id, p.prediction FROM score s JOIN predicted p USING (rid)
"""
REPORT_AGAINST_ANSWERS_SQL = f"""
WITH scored AS ({BATCH_SCORE_SQL}),
joined AS (SELECT a.label, s.prediction FROM hate_truth a JOIN scored s ON s.id = a.id),
cells AS (SELECT label, prediction, count(*) AS count FROM joined GROUP BY label, prediction)
SELECT label, prediction, count,
       (SELECT sum(count) FILTER (WHERE label = prediction) FROM cells) / (SELECT sum(count) FROM cells) AS accuracy
FROM cells
"""
FEATURE_CHAIN_SQL = f"""
WITH {f.feature_ctes(_TRAIN, _ALL)},
one_row AS (SELECT id, min(rid) AS rid FROM score GROUP BY id)
SELECT o.id, CASE WHEN {f.HELD_OUT} THEN 'test' ELSE 'train' END AS split, x.feature, x.value,
       (SELECT d FROM dims)::INTEGER AS size
FROM score_features x JOIN one_row o ON o.rid = x.rid
"""
LABEL_JOIN_SQL = f"""
WITH scored AS ({BATCH_SCORE_SQL})
SELECT a.id, a.label, s.prediction FROM hate_truth a JOIN scored s ON s.id = a.id
"""
