"""Quality rules as a ledger: every rule is checked once, its verdict is a bit.

The ledger keeps the measurements of each document and one number whose bits
say which rules it fails.  A policy is a set of rules with a version, thus a
mask of bits: applying another one, or asking what each of its rules alone
removes, reads the ledger and never the texts again.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.runs import LETTER, blocks, character_classes, code_points, mixed, spaced_words, span_hashes

#: Rules in the order of their bits, each as the condition under which a
#: document fails it.  New rules go to the end, so that old ledgers stay valid.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "capitals": "100 * n_capitals > 50 * n_letters",
    "long_words": "word_chars > 25 * n_words AND 100 * n_wide < 30 * n_letters",
}

#: Policies by version: the rules that a document must pass.
POLICIES = {
    "base-1": ("few_words", "repeated_phrases"),
    "web-1": ("few_words", "repeated_phrases", "many_symbols", "repeated_lines"),
    "web-2": tuple(RULES),
}

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals",
            "n_wide"]


@functools.cache
def _capitals() -> np.ndarray:
    return np.fromiter((chr(c).isupper() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _repeats(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur more than once in their text, and which of those
    are not the first."""
    keys = mixed(hashes + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated | later, later


def measure(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """The measurements of each text.

    ``n_lines`` are lines with a word, ``n_dup_lines`` those equal to an
    earlier one, ``n_repeat_words`` the words inside three-word phrases that
    the text holds more than once, ``n_wide`` letters of scripts without
    capitals and spaces (code points from U+0E00 on)."""
    points, starts = code_points(texts)
    n = len(texts)

    def per_text(marks: np.ndarray) -> np.ndarray:
        """How many places that are marked lie in each text."""
        return np.diff(np.searchsorted(marks, starts))

    begins, ends = spaced_words(points, starts)
    owner = np.searchsorted(starts, begins, "right") - 1
    words = span_hashes(points, begins, ends)
    phrases = np.flatnonzero(owner[2:] == owner[:-2])
    joined = words[phrases] + words[phrases + 1] * np.uint64(3) + words[phrases + 2] * np.uint64(5)
    repeated = phrases[_repeats(joined, owner[phrases])[0]]
    covered = np.zeros(len(begins), bool)
    for shift in range(3):
        covered[repeated + shift] = True

    line_starts = np.union1d(starts[:-1], np.flatnonzero(points == 10) + 1)
    line_starts = line_starts[line_starts < len(points)]
    line_ends = np.append(line_starts[1:], len(points))
    line_ends -= points[line_ends - 1] == 10
    filled = np.searchsorted(begins, line_ends) > np.searchsorted(begins, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = np.searchsorted(starts, line_starts, "right") - 1
    again = line_starts[_repeats(span_hashes(points, line_starts, line_ends), line_owner)[1]]

    letters = character_classes()[points] == LETTER
    return {
        "n_words": per_text(begins), "word_chars": np.bincount(owner, ends - begins, n).astype(np.int64),
        "n_symbols": per_text(np.flatnonzero(np.isin(points, [ord(c) for c in SYMBOLS]))),
        "n_lines": per_text(line_starts), "n_dup_lines": per_text(again),
        "n_repeat_words": per_text(begins[covered]), "n_letters": per_text(np.flatnonzero(letters)),
        "n_capitals": per_text(np.flatnonzero(_capitals()[points])),
        "n_wide": per_text(np.flatnonzero(letters & (points >= 0xE00))),
    }


def mask_of(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, its measurements (:data:`MEASURES`) and
    ``failed``, whose bits say which of :data:`RULES` it fails.

    Words stand between ASCII white space.  A null text has no words; repeated
    rows and null ids are kept; other columns are not read."""
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column(1)):
                found = measure(batch.column(1).slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), *(pa.array(found[name], pa.int64()) for name in MEASURES)],
                    ["id", *MEASURES])

    id_type = source.schema["id"].dataType.simpleString()
    measured = source.mapInArrow(evaluate, f"id {id_type}, " + ", ".join(f"{name} bigint" for name in MEASURES))
    bits = [F.when(F.expr(rule), 1 << bit).otherwise(0).cast("long") for bit, rule in enumerate(RULES.values())]
    return measured.select(F.col("id").alias(id_col), *MEASURES,
                           functools.reduce(Column.bitwiseOR, bits).alias("failed"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger meets every rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0


def rule_ablation(ledger: DataFrame, policies: dict[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """What each rule of each policy does: (policy, rule, n_docs, n_failed,
    n_only, words_only).

    ``n_failed`` documents fail the rule, ``n_only`` of them no other rule of
    the policy, so they and their words would stay without it.  Documents are
    first counted by their bits, of which there are few combinations.  An empty
    ledger gives no rows."""
    patterns = ledger.groupBy("failed").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_words").alias("words"))
    listed = F.array(*[F.struct(F.lit(name).alias("policy"), F.lit(rule).alias("rule"), F.lit(mask_of(rules)).alias("mask"),
                                F.lit(mask_of((rule,))).alias("bit")) for name, rules in policies.items() for rule in rules])
    each = patterns.select("failed", "docs", "words", F.inline(listed))
    bit, failed = F.col("bit"), F.col("failed").bitwiseAND(F.col("mask"))
    return each.groupBy("policy", "rule").agg(
        F.sum("docs").alias("n_docs"), F.sum(F.when(failed.bitwiseAND(bit) != 0, F.col("docs")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(failed == bit, F.col("docs")).otherwise(0)).alias("n_only"),
        F.sum(F.when(failed == bit, F.col("words")).otherwise(0)).alias("words_only"))
