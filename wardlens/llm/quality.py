"""Quality rules kept in a ledger of failure bits.

``measure`` takes every measurement of a text once.  ``ledger`` evaluates
every rule once and sets one bit per failed rule in ``fail_bits``, beside
the measurements.  A policy is a named, versioned selection of rules, that
is, a bit mask: applying another policy, or asking what a rule contributes,
reads the ledger and never the texts.

A word is a run of characters other than ASCII white space.  Shares are
compared as whole numbers, so no rule depends on rounding.

Defined cases: a null or empty text has zero of everything and fails
``too_few_words``; rules about shares never fail on a zero total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.batches import distinct_words, text_slices

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_letters", "n_upper", "n_distinct_words", "n_end_marks",
]

#: Rule name and the condition under which a text fails it.  The place in this list is the rule's bit: only append.
RULES = [
    ("too_few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("too_many_words", "n_words > 1000000"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 14 * n_words"),
    ("symbols", "100 * n_symbols > 5 * word_chars"),
    ("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    ("few_letters", "100 * n_letters < 60 * word_chars"),
    ("capitals", "100 * n_upper > 50 * n_letters"),
    ("few_distinct_words", "100 * n_distinct_words < 10 * least(n_words, 1000)"),
    ("no_sentences", "n_words >= 50 AND n_end_marks = 0"),
]

#: Rules that each policy version applies.
POLICIES = {
    "base@1": ["too_few_words", "repeated_words"],
    "web@1": [name for name, _ in RULES],
}


def measure(docs: DataFrame) -> DataFrame:
    """The measurements of every text as (doc_id, ``MEASURES``...), in one pass without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            _, codes, bounds = distinct_words(part.column("text"))
            rows = [
                text_measures(text or "", codes[a:b])
                for text, a, b in zip(part.column("text").to_pylist(), bounds[:-1], bounds[1:], strict=True)
            ]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *MEASURES])

    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{c} bigint" for c in ["doc_id", *MEASURES]))


def text_measures(text: str, words: np.ndarray) -> tuple[int, ...]:
    """``MEASURES`` of one text, whose words are given as numbers."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    letters = "".join(filter(str.isalpha, text)) if not text.isascii() else None
    if letters is None:
        raw = np.frombuffer(text.encode("ascii"), dtype=np.uint8)
        upper = int(np.count_nonzero((raw >= 65) & (raw <= 90)))
        n_letters = upper + int(np.count_nonzero((raw >= 97) & (raw <= 122)))
    else:
        n_letters, upper = len(letters), sum(map(str.isupper, letters))
    return (
        len(words),
        len(text) - sum(text.count(c) for c in WHITE_SPACE),
        sum(text.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        n_letters,
        upper,
        len(np.unique(words)),
        sum(text.count(c) for c in ".!?。！？"),
    )


def repeated_words(words: np.ndarray, window: int = 3) -> int:
    """Words inside windows that the text holds twice or more, the first place included."""
    if len(words) <= window:
        return 0
    keys = words.astype(np.int64)
    top = int(keys.max()) + 1
    windows = keys[: 1 - window]
    for i in range(1, window):
        windows = windows * top + keys[i : len(keys) - window + 1 + i]
        if i < window - 1:
            windows = np.unique(windows, return_inverse=True)[1]  # keeps the next product small
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    covered = np.zeros(len(keys), dtype=bool)
    for i in range(window):
        covered[order[twice] + i] = True
    return int(covered.sum())


def ledger(measures: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """``measures`` with ``fail_bits``, one bit for each failed rule."""
    bits = [F.when(F.expr(failed), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, (_, failed) in enumerate(rules)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measures.withColumn("fail_bits", total)


def mask(rule_names: list[str], rules: list[tuple[str, str]] = RULES) -> int:
    """The bits of the named rules."""
    places = {name: i for i, (name, _) in enumerate(rules)}
    return sum(1 << places[name] for name in set(rule_names))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("fail_bits").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: texts that fail it, texts that only it rejects, and texts kept without it.

    Rows with equal bits are counted together first, so what is shuffled grows with the combinations that occur.
    """
    names, chosen = POLICIES[policy], mask(POLICIES[policy])
    counts = rows.groupBy(F.col("fail_bits").bitwiseAND(F.lit(chosen)).alias("bits")).agg(F.count("*").alias("n"))
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(mask([n])).cast("long").alias("bit")) for n in names]))
    count_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return (
        counts.select("bits", "n", each.alias("r"))
        .groupBy("r.rule")
        .agg(
            count_if(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("failed"),
            count_if(F.col("bits") == F.col("r.bit")).alias("failed_alone"),
            count_if((F.col("bits") == 0) | (F.col("bits") == F.col("r.bit"))).alias("kept_without"),
        )
    )
