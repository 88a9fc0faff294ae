"""DuckDB statements of the hashed TF-IDF, bigram-count and Naive Bayes steps.

They state, in SQL over the tables as views, what the Spark ML stages
compute, so that queries built on them can be checked row for row:

* a word's bucket is MurmurHash3 (x86, 32-bit, seed 42) of its bytes, read as
  a signed integer, modulo 20 and made non-negative; cleaned words are ASCII,
  so a character's code is its byte;
* IDF is ``ln((N + 1) / (df + 1))`` over the fitting rows;
* the vocabulary is the top 262,144 bigrams by count, ties by bigram;
* Naive Bayes scores a row for class c as
  ``ln((n_c + 1) / (N + C)) + sum_f v_f ln(x_cf + 1) - (sum_f v_f) ln(X_c + D)``.
"""

from __future__ import annotations

from chirpml.operators.vocabulary import DEFAULT_VOCAB_SIZE
from chirpml.plans import sql_text as q

M32 = 4294967296
WORDS = q.remove_stop_words(f"string_split({q.clean('tweet')}, ' ')")
HELD_OUT = "coalesce(TRY_CAST(id AS DECIMAL(38,0)) % 5 = 0, false)"


def _byte(w: str, i: str) -> str:
    return f"ascii(substr({w}, ({i}) + 1, 1))::UBIGINT"


def _mix(k: str) -> str:
    k1 = f"(({k}) * 3432918353) % {M32}"
    k2 = f"((({k1}) << 15) % {M32} | (({k1}) >> 17))"
    return f"(({k2}) * 461845907) % {M32}"


def bucket_ctes(words_cte: str, out: str = "buckets", n: int = 20) -> str:
    """CTEs turning ``words_cte(w)`` into ``out(w, bucket)``."""
    block = (f"({_byte('w', '4*i')} | ({_byte('w', '4*i+1')} << 8) | ({_byte('w', '4*i+2')} << 16)"
             f" | ({_byte('w', '4*i+3')} << 24))")
    step = f"((((xor(h, k)) << 13) % {M32} | (xor(h, k) >> 19)) * 5 + 3864292196) % {M32}"
    tail = (f"(CASE WHEN n % 4 >= 1 THEN {_byte('w', 'n // 4 * 4')} ELSE 0::UBIGINT END"
            f" | CASE WHEN n % 4 >= 2 THEN {_byte('w', 'n // 4 * 4 + 1')} << 8 ELSE 0::UBIGINT END"
            f" | CASE WHEN n % 4 >= 3 THEN {_byte('w', 'n // 4 * 4 + 2')} << 16 ELSE 0::UBIGINT END)")
    return f"""
{out}_1 AS (SELECT w, length(w) AS n,
    list_reduce(list_transform(range(0, length(w) // 4), lambda i: {_mix(block)}),
                lambda h, k: {step}, 42::UBIGINT) AS h FROM {words_cte}),
{out}_2 AS (SELECT w, xor(CASE WHEN n % 4 = 0 THEN h ELSE xor(h, {_mix(tail)}) END, n::UBIGINT) AS h
            FROM {out}_1),
{out}_3 AS (SELECT w, ((xor(h, h >> 16)) * 2246822507) % {M32} AS h FROM {out}_2),
{out}_4 AS (SELECT w, ((xor(h, h >> 13)) * 3266489909) % {M32} AS h FROM {out}_3),
{out}_5 AS (SELECT w, xor(h, h >> 16) AS h FROM {out}_4),
{out} AS (SELECT w, CAST(((CASE WHEN h >= 2147483648 THEN h::BIGINT - {M32} ELSE h::BIGINT END) % {n} + {n}) % {n}
                 AS INTEGER) AS bucket FROM {out}_5)"""


def feature_ctes(fit_rows: str, score_rows: str) -> str:
    """CTEs fitting IDF and the vocabulary on ``fit_rows`` and vectorizing ``score_rows``.

    Both arguments are SELECTs giving ``rid, id, label, words``.  Defines
    ``fit``, ``score``, ``vocab``, ``dims(v, d)``, ``idf(bucket, doc_freq, idf)``,
    ``fit_features`` and ``score_features`` (``rid, feature, value``, non-zero).
    """
    return f"""
fit AS ({fit_rows}),
score AS ({score_rows}),
fit_tok AS (SELECT rid, unnest(words) AS w FROM fit),
score_tok AS (SELECT rid, unnest(words) AS w FROM score),
fit_grams AS (SELECT rid, unnest({q.bigrams('words')}) AS g FROM fit),
score_grams AS (SELECT rid, unnest({q.bigrams('words')}) AS g FROM score),
vocab AS (SELECT g FROM (SELECT g, count(*) AS n FROM fit_grams GROUP BY g)
          QUALIFY row_number() OVER (ORDER BY n DESC, g) <= {DEFAULT_VOCAB_SIZE}),
dims AS (SELECT count(*) AS v, count(*) + 20 AS d FROM vocab),
all_words AS (SELECT w FROM fit_tok UNION SELECT w FROM score_tok),
{bucket_ctes('all_words')},
fit_docs AS (SELECT bucket, count(DISTINCT rid) AS doc_freq FROM fit_tok JOIN buckets USING (w) GROUP BY bucket),
idf AS (SELECT CAST(b.range AS INTEGER) AS bucket, coalesce(d.doc_freq, 0) AS doc_freq,
               ln(((SELECT count(*) FROM fit) + 1.0) / (coalesce(d.doc_freq, 0) + 1.0)) AS idf
        FROM range(20) AS b LEFT JOIN fit_docs d ON d.bucket = b.range),
fit_features AS (
  SELECT rid, 'bigram:' || g AS feature, count(*)::DOUBLE AS value FROM fit_grams JOIN vocab USING (g) GROUP BY rid, g
  UNION ALL
  SELECT t.rid, 'bucket:' || t.bucket, t.tf * i.idf
  FROM (SELECT rid, bucket, count(*)::DOUBLE AS tf FROM fit_tok JOIN buckets USING (w) GROUP BY rid, bucket) t
  JOIN idf i USING (bucket) WHERE i.idf <> 0),
score_features AS (
  SELECT rid, 'bigram:' || g AS feature, count(*)::DOUBLE AS value FROM score_grams JOIN vocab USING (g) GROUP BY rid, g
  UNION ALL
  SELECT t.rid, 'bucket:' || t.bucket, t.tf * i.idf
  FROM (SELECT rid, bucket, count(*)::DOUBLE AS tf FROM score_tok JOIN buckets USING (w) GROUP BY rid, bucket) t
  JOIN idf i USING (bucket) WHERE i.idf <> 0)"""


def naive_bayes_ctes(labels: list[float]) -> str:
    """CTEs fitting Naive Bayes on ``fit``/``fit_features``: ``classes``, ``prior``, ``x_cf``, ``x_c``,
    and scoring ``score``/``score_features`` into ``predicted(rid, prediction)``."""
    values = ", ".join(f"({v})" for v in labels)
    return f"""
classes AS (SELECT * FROM (VALUES {values}) AS t(label)),
prior AS (SELECT c.label, ln((count(f.rid) + 1.0) / ((SELECT count(*) FROM fit) + {len(labels)}.0)) AS lp
          FROM classes c LEFT JOIN fit f ON f.label = c.label GROUP BY c.label),
x_cf AS (SELECT f.label, x.feature, sum(x.value) AS x FROM fit_features x JOIN fit f USING (rid)
         GROUP BY f.label, x.feature),
x_c AS (SELECT c.label, coalesce(sum(x.x), 0) AS total FROM classes c LEFT JOIN x_cf x USING (label) GROUP BY c.label),
row_sums AS (SELECT rid, sum(value) AS s FROM score_features GROUP BY rid),
row_logs AS (SELECT sf.rid, x.label, sum(sf.value * ln(x.x + 1.0)) AS t
             FROM score_features sf JOIN x_cf x ON x.feature = sf.feature GROUP BY sf.rid, x.label),
scores AS (
  SELECT s.rid, c.label AS cls,
         p.lp + coalesce(l.t, 0) - coalesce(r.s, 0) * ln(xc.total + (SELECT d FROM dims)) AS score
  FROM score s CROSS JOIN classes c JOIN prior p ON p.label = c.label JOIN x_c xc ON xc.label = c.label
  LEFT JOIN row_sums r ON r.rid = s.rid LEFT JOIN row_logs l ON l.rid = s.rid AND l.label = c.label),
predicted AS (SELECT rid, cls AS prediction FROM scores
              QUALIFY row_number() OVER (PARTITION BY rid ORDER BY score DESC, cls) = 1)"""


def rows_of(table: str, where: str = "true", label: str = "label") -> str:
    """A SELECT of ``rid, id, label, words`` over ``table``."""
    return (f"SELECT row_number() OVER () AS rid, id, {label} AS label, {WORDS} AS words "
            f"FROM {table} WHERE {where}")
