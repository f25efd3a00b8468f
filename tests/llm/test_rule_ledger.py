"""Measurements, rule bits and ablations against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from hirelens.llm.queries import quality_rules
from hirelens.llm.rule_ledger import MEASURES, POLICIES, RULES, rule_ablation, rule_ledger


def measured(text: str) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    phrases = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, phrase in enumerate(zip(words, words[1:], words[2:])) if phrases[phrase] > 1 for k in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside)}


def texts() -> list[str | None]:
    draw = random.Random(2)
    pieces = ["a", "b", "c", " ", " ", "\n", "\n\n", "\t", "#", "&", "É", "漢", "\x1c", "\xa0", "😀", "\x0b", "ab c d\n"]
    made = ["".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(400)]
    return [*made, None, "", "\n", "word", "the same line\n" * 5000, " ".join(map(str, range(30000)))]


def test_measurements_equal_plain_python(spark):
    rows = [(i, text, 1, "x") for i, text in enumerate(texts())] + [(3, texts()[3], 1, "x"), (None, "no id", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, failed int, id string").repartition(3)
    got = sorted(repr((r.doc_id, *[r[m] for m in MEASURES[:6]])) for r in rule_ledger(docs).collect())
    want = sorted(repr((i, *measured(text or "").values())) for i, text, *_ in rows)
    assert got == want


def test_bits_follow_the_rules_and_ablations_count_them(spark):
    prose = [" ".join(f"running{i * j % 997}" for i in range(60)) for j in range(1, 9)]
    docs = [*prose, "too short", " ".join(["&&&"] + prose[0].split()).replace(" ", " % "), prose[1].upper(), "again and " * 40, None]
    ledger = rule_ledger(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"))
    names = {r.doc_id: {rule for bit, rule in enumerate(RULES) if r.failed >> bit & 1} for r in ledger.collect()}
    assert all(not names[i] for i in range(len(prose)))
    assert [names[i] for i in range(8, 13)] == [
        {"few_words"}, {"many_symbols"}, {"capitals"}, {"repeated_phrases"}, {"few_words"}]
    for row in rule_ablation(ledger).collect():
        failing = [i for i, failed in names.items() if row.rule in failed]
        alone = [i for i in failing if names[i] & set(POLICIES[row.policy]) == {row.rule}]
        words = sum(measured(docs[i] or "")["n_words"] for i in alone)
        assert (row.n_docs, row.n_failed, row.n_only, row.words_only) == (len(docs), len(failing), len(alone), words)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert rule_ledger(docs).collect() == [] and rule_ablation(rule_ledger(docs)).collect() == []
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert quality_rules(spark, str(tmp_path)).collect() == []


def test_documents_of_high_quality_stay(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = quality_rules(spark, f"{data_root}/sf0.01").join(labels, "doc_id").where("NOT base_failed").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) > 0.99 * len(rows)
    assert all(r.kept for r in rows if r.quality)
