"""Token counts and files against the tokenizers library; mixing budgets."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirelens.llm.mixing import mix_sources
from hirelens.llm.token_counts import count_tokens, default_tokenizer
from hirelens.llm.token_files import Codebook, code_lengths, decode_texts, read_token_files, write_token_files

PARTS = ["'s", "'re", "'", "ll", "'ll", " ", "  ", "\n", "\t", "a", "B", "é", "12", "²", "<|endoftext|>", "!", "漢字", "́",
         "\xa0", "\x1c", "\x85", "😀", "aaaaaaa", " the", "　", "'t", " 's"]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(400)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (None, "no id"), (500, None), (501, ""), (502, "x y " * 30000)]
    return spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, id int, n int").repartition(3)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def test_counts_equal_the_library(docs, library):
    counted = sorted(map(str, count_tokens(docs, default_tokenizer()).collect()))
    want = []
    for row in docs.collect():
        text = row.text or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        want.append(f"Row(doc_id={row.doc_id}, n_bytes={len(text.encode())}, n_tokens={n}, over_limit={n > 1024})")
    assert counted == sorted(want)


def test_files_hold_the_library_ids_in_order(spark, docs, library, tmp_path):
    folder = str(tmp_path / "tokens")
    write_token_files(docs, folder, default_tokenizer(), end_id=2)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    ids = [library.encode(r.text or "", add_special_tokens=False).ids + [2] for r in rows]
    starts = np.cumsum([0, *map(len, ids)])
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [tuple(r) for r in got] == [
        (r.doc_id, s, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for r, s, i in zip(rows, starts, ids)]
    assert {r.id: r.ids for r in decode_texts(spark, folder).collect()} == {r.doc_id: i for r, i in zip(rows, ids)}


def test_characters_of_any_age_split_as_in_the_library(spark, library):
    """All code points next to a letter and a digit, in texts of 300 characters."""
    points = [c for c in range(0x3400) if not c % 7 or 0x500 < c < 0x600] + [*range(0xA6F0, 0xAB70, 3), *range(0x10500, 0x10600)]
    texts = ["".join(f"a{chr(c)}1{chr(c)} " for c in points[i:i + 60]) for i in range(0, len(points), 60)]
    counted = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), default_tokenizer())
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {
        i: len(library.encode(text, add_special_tokens=False).ids) for i, text in enumerate(texts)}


def test_texts_keep_a_given_order(spark, library, tmp_path, monkeypatch):
    monkeypatch.setattr("hirelens.llm.token_files.SHARD_IDS", 50)
    rows = [(f"id{i}", f"text number {i}", i * 37 % 100) for i in range(100)]
    docs = spark.createDataFrame(rows, "name string, text string, place int")
    write_token_files(docs, str(tmp_path / "tokens"), default_tokenizer(), end_id=2, id_col="name", order_by=["place"])
    got = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [name for name, _, _ in sorted(rows, key=lambda r: r[2])]


def test_no_documents_give_no_tokens(spark, docs, tmp_path):
    write_token_files(docs.limit(0), str(tmp_path / "none"), default_tokenizer(), end_id=2)
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
    assert count_tokens(docs.limit(0), default_tokenizer()).count() == 0


def test_code_lengths_are_a_full_code_within_the_limit():
    counts = np.array([2 ** i for i in range(20)] + [1] * 5)
    for limit in (5, 8, 24):
        lengths = code_lengths(counts, limit)
        assert lengths.max() <= limit and sum(2.0 ** -lengths) == 1
    heap, bits = sorted(map(int, counts)), 0
    while len(heap) > 1:
        bits += heap[0] + heap[1]
        heap = sorted([heap[0] + heap[1], *heap[2:]])
    assert (code_lengths(counts, 24) * counts).sum() == bits


def test_codes_round_trip():
    draws = np.random.default_rng(2)
    ids = np.minimum(draws.geometric(0.02, 5000), 900).astype(np.int64)
    symbols, counts = np.unique(ids, return_counts=True)
    book = Codebook(symbols, code_lengths(counts, 12))
    starts = np.array([0, 1, 1000, 5000])
    data, byte_starts, _ = book.encode(ids, starts)
    assert (book.decode(data, byte_starts[:-1] * 8, np.diff(starts)) == ids).all()


@pytest.fixture(scope="module")
def sources(spark):
    rows = [(i, "w " * (5 + i % 7), s) for s, n in (("a", 3000), ("b", 700), (None, 300)) for i in range(n)]
    return spark.createDataFrame([(k, t, s) for k, (_, t, s) in enumerate(rows)] + [(-1, None, "empty")], "doc_id long, text string, source string")


def test_mix_meets_weights_and_repetition(sources):
    rows = mix_sources(sources, repeat_limit=2.0).collect()
    tokens, weight, uses = Counter(), {}, Counter()
    for r in rows:
        tokens[r.source] += r.mix_tokens
        weight[r.source] = r.mix_weight
        uses[r.doc_id] += 1
        assert 0 <= r.mix_position <= 1
    total = sum(tokens.values())
    assert sum(weight.values()) == pytest.approx(1)
    assert all(abs(tokens[s] - weight[s] * total) <= 24 for s in tokens)
    assert len(uses) == 4001 and max(uses.values()) == 2 and all(uses[i] == 1 for i in range(3000))
    early = Counter()
    for r in rows:
        if r.mix_position < 0.5:
            early[r.source] += r.mix_tokens
    assert all(abs(early[s] / sum(early.values()) - weight[s]) < 0.05 for s in tokens)


def test_mix_meets_entropy_and_budget(sources):
    rows = mix_sources(sources, entropy=0.9, budget=9000).collect()
    weights = {r.source: r.mix_weight for r in rows if r.mix_weight}
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(0.9, abs=1e-3)
    assert abs(sum(r.mix_tokens for r in rows) - 9000) <= 36
    assert mix_sources(sources.limit(0)).count() == 0


def test_mix_weighs_scripts_without_spaces_by_their_tokens(spark, library):
    texts = {"spaced": "one two three four " * 20, "unspaced": "漢字仮名交じり文は空白なしで書かれる" * 20}
    docs = spark.createDataFrame([(i, texts[s], s) for i, s in enumerate(["spaced", "unspaced"] * 50)], "doc_id long, text string, source string")
    sizes = {s: len(library.encode(t, add_special_tokens=False).ids) for s, t in texts.items()}
    rows = mix_sources(docs, repeat_limit=1e9, entropy=0.0).collect()
    assert {(r.source, r.mix_tokens) for r in rows} == set(sizes.items())
    assert {r.source: r.mix_weight for r in rows} == pytest.approx({s: n / sum(sizes.values()) for s, n in sizes.items()})
