"""Exact groups, near-duplicate classes and benchmark leaks against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from hirelens.llm.components import connected_components
from hirelens.llm.decontamination import MASKS, best_stretch, benchmark_leaks, drop_leaks
from hirelens.llm.exact_dedup import exact_duplicates
from hirelens.llm.near_duplicates import keep_one_per_class, linked_texts, matched_depth, near_duplicates
from hirelens.llm.runs import hashed_words, shingles

SCHEMA = "doc_id long, text string, id long, key string, name string, row int, words string"


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words)]


def changed(words: list[str], places: list[int]) -> list[str]:
    return [f"new{i}" if i in places else w for i, w in enumerate(words)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, near copies in a chain, odd and empty rows."""
    base, other = prose(1, 200), prose(2, 150)
    return [(5, " ".join(base)), (3, "\t".join(base)), (3, "\t".join(base)), (9, " ".join(changed(base, [20]))),
            (8, " ".join(changed(base, [20, 90]))), (7, " ".join(changed(base, [20, 90, 150, 180]))),
            (11, " ".join(other)), (12, " ".join(other[:75] + prose(3, 75))), (13, None), (14, ""), (None, ""),
            (15, "!!!"), (16, "???"), (17, "two words"), (None, " ".join(prose(4, 60))), (18, " ".join(prose(5, 6000))),
            (19, "漢字仮名交じり文は空白なしで書かれる"), (20, "Two  words.")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "k", "n", 2, "w") for i, t in texts], SCHEMA)


def test_exact_groups_equal_a_plain_grouping(docs, texts):
    def digest(text):
        return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()

    groups = {}
    for i, text in texts:
        groups.setdefault(digest(text), []).append(i)
    rows = exact_duplicates(docs).collect()
    first = {k: min((i for i in v if i is not None), default=None) for k, v in groups.items()}
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows), key=key) == sorted(
        ((i, first[digest(t)], len(groups[digest(t)]), digest(t)) for i, t in texts), key=key)
    assert sum(r.kept for r in rows) == len(groups)


def word_ngrams(text: str | None) -> frozenset:
    words = tuple(re.findall(r"[^\W_]", text) if re.search("[一-龯]", text or "") else re.findall(r"\w+", (text or "").lower()))
    if not words:
        return frozenset([text or ""])
    return frozenset(words[i:i + 5] for i in range(max(1, len(words) - 4)))


def test_near_duplicates_equal_all_pairs(docs, texts):
    distinct = list(dict.fromkeys(word_ngrams(t) for _, t in texts))
    linked = {s: {o for o in distinct if o != s and len(s & o) >= 0.8 * len(s | o)} for s in distinct}
    label = {s: n for n, s in enumerate(distinct)}
    for _ in distinct:
        label = {s: min([label[s], *(label[o] for o in linked[s])]) for s in distinct}
    ids = {}
    for i, text in texts:
        ids.setdefault(label[word_ngrams(text)], []).append(i)
    want = [(i, min((x for x in ids[label[s]] if x is not None), default=None), len(linked[s]),
             sum(word_ngrams(t) == s for _, t in texts)) for i, text in texts for s in [word_ngrams(text)]]
    got = [tuple(r) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id) for r in kept.collect())) == sorted(
        str(min((x for x in v if x is not None), default=None)) for v in ids.values())


def test_blocks_of_a_group_count_every_link_once():
    draws = np.random.default_rng(1)
    sets = [np.unique(np.concatenate((np.arange(90), draws.integers(100, 130, 12)))).astype(np.uint64) for _ in range(12)]
    prefixes = draws.integers(0, 2, (12, 3)).astype(np.int64)
    want = sum(len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)) and (prefixes[i] == prefixes[j]).any()
               for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j)
    found = 0
    for tree in range(3):
        for value in (0, 1):
            rows = np.flatnonzero(prefixes[:, tree] == value)
            for low, high in ((0, 0), (0, 1), (1, 1)):
                own = rows[np.isin(rows % 2, (low, high))]
                if len(own) and (low == high or len(set(own % 2)) == 2):
                    counts, _ = linked_texts([b"%d" % r for r in own], own % 2, tree, prefixes[own], [sets[r] for r in own], 0.8)
                    found += counts.sum()
    assert found == want


def test_depth_keeps_the_target_recall():
    depth = matched_depth(0.8, trees=16, target=0.998)
    assert 1 - (1 - 0.8 ** depth) ** 16 >= 0.998 > 1 - (1 - 0.8 ** (depth + 1)) ** 16


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_leaks_survive_substitutions_and_spare_the_rest(spark):
    items = [prose(20 + i, n) for i, n in enumerate((30, 80, 9, 3))]
    around = prose(40, 100)
    cases = {1: items[0], 2: changed(items[0], [5, 17]), 3: items[0][:8], 4: items[1][20:65], 5: items[1][:20],
             6: items[2], 7: items[3], 8: changed(items[0], list(range(0, 30, 2)))}
    rows = [(i, " ".join(around[:50] + w + around[50:]).upper()) for i, w in cases.items()] + [(9, None), (None, ""), (1, " ".join(items[0]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(7, " ".join(items[0])), (8, None)],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(1, 0), (2, 0), (4, 1), (5, 1), (6, 2)}
    assert sorted(str(r.doc_id) for r in drop_leaks(docs, benchmark).collect()) == ["3", "7", "8", "9", "None"]
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_a_mask_fits_however_words_are_replaced():
    """Longer passages have a half of 13 to 25 words that agrees as well."""
    fits = re.compile("|".join(m.replace("0", ".") for m in MASKS))
    for length in range(5, 26):
        for places in itertools.combinations(range(length), min(length // 5, length - 5)):
            assert fits.search("".join("0" if i in places else "1" for i in range(length))), (length, places)


def test_leaks_with_a_fifth_of_the_words_replaced(spark):
    items = [prose(60, 16), prose(61, 20), prose(62, 18)]
    texts = [changed(items[0], [4, 8, 12]), changed(items[1], [3, 7, 11, 15]), changed(items[2], [4, 8, 13])]
    docs, benchmark = (spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], f"{name} long, text string")
                       for rows, name in ((texts, "doc_id"), (items, "item_id")))
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()} == {(0, 0), (1, 1), (2, 2)}


def test_leaks_of_a_part_and_with_words_added_or_missing(spark):
    item, around = prose(70, 60), prose(71, 40)
    cases = [item[:29], item[40:53], item[40:50], [w for i, w in enumerate(item) for w in ([w, "more"] if i % 9 == 8 else [w])],
             [w for i, w in enumerate(item) if i % 9 < 8], [w for i, w in enumerate(item) for w in ([w, "and", "some", "more"] if i % 5 == 4 else [w])]]
    docs = spark.createDataFrame([(i, " ".join(around[:20] + w + around[20:])) for i, w in enumerate(cases)], "doc_id long, text string")
    found = benchmark_leaks(docs, spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_equal) for r in found} == {0: (29, 29), 1: (13, 13), 3: (66, 60), 4: (60, 54)}


def test_best_stretch_is_the_longest():
    draws = np.random.default_rng(3)
    for _ in range(50):
        equal = draws.random(24) < 0.6
        a, b = best_stretch(equal)
        longest = max((y - x for x in range(24) for y in range(x + 1, 25) if equal[x:y].mean() >= 0.8), default=0)
        assert longest - 2 * 24 // 5 <= b - a <= longest and (b == a or equal[a] and equal[b - 1])


def test_shingles_match_word_tuples():
    texts = ["One two three four five six", "one TWO three, four five", "", "a b", "É è a b c d"]
    hashes, offsets = shingles(hashed_words(pa.array(texts)), 5)
    assert np.diff(offsets).tolist() == [2, 1, 0, 1, 2]
    assert hashes[0] == hashes[2] and len(set(hashes.tolist())) == 5


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    assert exact_duplicates(empty).count() == near_duplicates(empty).count() == keep_one_per_class(empty).count() == 0
