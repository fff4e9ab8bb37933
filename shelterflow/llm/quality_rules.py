"""Quality rules as a ledger of failure bits.

Every text is measured once and every rule is evaluated once. The ledger keeps
the measurements and one bit for each rule that the text fails. A policy is a
named set of rules; applying another policy, or asking what one rule rejects on
its own, reads only the bits.

Null and empty texts have no words and fail ``too_few_words``. Rows that repeat
are measured each on its own, and an empty table gives an empty ledger. Other
columns of the documents are carried in one struct, so their names cannot clash
with the measurements.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterflow.llm.words import (NOT_SPACE, find_runs, hash_spans, mix, per_text, split_words,
                                   text_batches, text_bytes, whole_windows, window_hashes)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines",
            "n_dup_lines", "n_repeat_words")

#: Rule name -> condition under which a text fails. Bit k belongs to the k-th rule;
#: append new rules, so that stored ledgers keep their meaning.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "2 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}

#: Versions of the policy: the rules that reject a document.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": tuple(RULES),
}

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
REPEAT_WINDOW = 3


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether another entry equals it, and whether an earlier one does."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    any_other, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return any_other, earlier


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text of a column."""
    data, offsets = text_bytes(column)
    size = int(offsets[-1])
    words = split_words(data, offsets, NOT_SPACE)
    salt = mix(np.arange(1, len(offsets), dtype=np.uint64))
    own = data[:size]
    in_word = NOT_SPACE[own]

    lines, line_lengths = find_runs(own != 10, offsets)
    line_bounds = np.searchsorted(lines, offsets)
    filled = np.zeros(size + 1, np.int64)
    np.cumsum(in_word, out=filled[1:])
    has_word = filled[lines + line_lengths] > filled[lines]
    line_text = np.repeat(np.arange(len(offsets) - 1), np.diff(line_bounds))[has_word]
    _, seen = _repeated(hash_spans(data, lines[has_word], line_lengths[has_word]) ^ salt[line_text])

    at = whole_windows(words, REPEAT_WINDOW)
    windows = window_hashes(hash_spans(data, words.starts, words.lengths), REPEAT_WINDOW)
    found = at[_repeated(windows[at] ^ salt[words.texts[at]])[0]]
    covered = np.zeros(len(words.starts), bool)
    for k in range(REPEAT_WINDOW):
        covered[found + k] = True

    count = len(offsets) - 1
    return {
        "n_words": words.counts,
        "word_chars": per_text(in_word & ((own & 0xC0) != 0x80), offsets),
        "n_symbols": per_text(SYMBOLS[own], offsets),
        "n_capitals": per_text((own >= 65) & (own <= 90), offsets),
        "n_lines": np.bincount(line_text, minlength=count),
        "n_dup_lines": np.bincount(line_text[seen], minlength=count),
        "n_repeat_words": per_text(covered, words.bounds),
    }


def ledger(docs: DataFrame, columns: list[str] | None = None, text: str = "text",
           rules: dict[str, str] = RULES) -> DataFrame:
    """(document, measurements, failed): ``document`` holds the named columns, or all.

    ``failed`` has bit k set where the text fails the k-th rule.
    """
    columns = docs.columns if columns is None else columns
    carried = T.StructType([docs.schema[c] for c in columns])
    schema = T.StructType([T.StructField("document", carried)]
                          + [T.StructField(m, T.LongType()) for m in MEASURES])

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, text):
            found = measure(batch.column(text))
            kept = pa.StructArray.from_arrays([batch.column(c) for c in columns],
                                              fields=[batch.schema.field(c) for c in columns])
            yield pa.RecordBatch.from_arrays(
                [kept] + [pa.array(found[m], pa.int64()) for m in MEASURES],
                ["document", *MEASURES])

    bits = [F.when(F.expr(fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
            for k, fails in enumerate(rules.values())]
    needed = list(dict.fromkeys([*columns, text]))
    return (docs.select(*needed).mapInArrow(measured, schema)
            .withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits)))


def policy_bits(policy: str, rules: dict[str, str] = RULES) -> int:
    names = list(rules)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def rejected(policy: str) -> F.Column:
    """Whether a row of the ledger fails any rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_bits(policy))) != 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects."""
    patterns = rows.groupBy("failed").agg(F.count(F.lit(1)).alias("documents"))
    mask = policy_bits(policy)
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit"))
                      for r in POLICIES[policy]])
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    alone = F.col("failed").bitwiseAND(F.lit(mask)) == F.col("r.bit")
    return (patterns.withColumn("r", F.explode(rules)).groupBy("r.rule")
            .agg(F.coalesce(F.sum(F.when(hit, F.col("documents"))), F.lit(0)).alias("failing"),
                 F.coalesce(F.sum(F.when(alone, F.col("documents"))), F.lit(0))
                 .alias("rejected_alone")))


def passing(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The documents that the policy keeps, with all their columns."""
    return ledger(docs, text=text).where(~rejected(policy)).select("document.*")
