"""Quality rules as a ledger of failure bits, so that policies and ablations need no second look at the texts.

``ledger`` measures every text once and evaluates every rule once.  A policy is
a set of rule names with a version; applying one, or asking what each of its
rules costs, only reads the stored bits.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpml.llm.common import flat_map

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

#: Rule name: condition under which a text fails. The position is the rule's bit; append only.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

#: Versions of the rule set that documents are held against.
POLICIES = {
    "base": ("too_few_words", "repeated_words"),
    "2": tuple(RULES),
}

MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_lines": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; a missing text measures like an empty one."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def rule_bits(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in names)


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measures and ``failures``, with bit k set if rule k fails.

    Words are separated by ASCII white space.  Null and empty texts have no
    words, so they fail ``too_few_words`` alone.  Repeated rows give repeated rows.
    """
    measured = flat_map(
        docs.select(F.col(id_column).cast("long"), F.col(text_column)),
        {"doc_id": "long"} | MEASURES,
        lambda doc_id, text: [(doc_id, *measure(text))],
    )
    failures = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failures", failures)


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(rule_bits(POLICIES[policy])).cast("long")) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those that only it fails.

    The ledger is first summed by failure pattern, of which there are at most two to the number of rules.
    """
    mask = rule_bits(POLICIES[policy])
    patterns = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("failures")).count()
    bits = [F.struct(F.lit(name).alias("rule"), F.lit(rule_bits((name,))).cast("long").alias("bit")) for name in POLICIES[policy]]
    return (
        patterns.select("failures", "count", F.inline(F.array(*bits)))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("failures").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failures") == F.col("bit"), F.col("count")).otherwise(0)).alias("failed_alone"),
        )
    )
