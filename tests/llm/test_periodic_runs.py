"""Periodic runs against a search that tries every period of every text."""

from __future__ import annotations

import random
import re

import pytest

from hirelens.llm.periodic_runs import periodic_runs


def by_trying_all(text: str) -> tuple[list[tuple[int, int, int]], str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        first = 0
        while first + period < n:
            end = first + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - first >= max(6, 4 * period):
                found.setdefault((first, end), period)
            first = end - period + 1
    dropped = {i for (first, end), period in found.items() for i in range(first + period, end)}
    runs = sorted((first, period, end - first) for (first, end), period in found.items())
    return [(first, length, period) for first, period, length in runs], " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_texts() -> list[str | None]:
    """Made-up words with repetitions of many periods, next to and inside each other."""
    draw = random.Random(4)
    texts = []
    for _ in range(300):
        words = []
        while len(words) < draw.choice([5, 40, 300]):
            unit = draw.choices(["a", "b", "漢", "dd"], k=draw.choice([1, 2, 3, 5, 8, 13, 30]))
            words += unit * draw.randint(1, 6) + unit[:draw.randint(0, len(unit))]
        texts.append(draw.choice([" ", "\n", "  \t"]).join(words))
    return [*texts, None, "", " ", "a " * 5, "a " * 6, "one two\xa0two", "x " * 3000, " ".join(map(str, range(3000)))]


@pytest.mark.parametrize("tile", [1 << 14, 64])
def test_runs_equal_those_of_all_periods(spark, tile):
    rows = [(i, text, 1, "x") for i, text in enumerate(made_texts())] + [(3, made_texts()[3], 1, "x"), (None, "a " * 9, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, runs string").repartition(3)
    got = sorted(repr((r.doc_id, [tuple(run) for run in r.runs], r.collapsed)) for r in periodic_runs(docs, tile_words=tile).collect())
    want = sorted(repr((i, *by_trying_all(text or ""))) for i, text, *_ in rows)
    assert got == want


def test_no_documents_have_no_runs(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
