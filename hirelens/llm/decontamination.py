"""Benchmark passages inside training documents, found by spaced seeds.

A seed mask lays over neighbouring words and ignores some of them, so that its
hash survives a replaced word at an ignored position.  Hashes of the documents
are thinned by a fixed-size filter of the benchmark's hashes and then joined
with them.  Around each hit the words of document and benchmark item are laid
side by side, and the longest stretch that agrees but for a few replaced, added
or missing words decides.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.sizing import small_side
from hirelens.llm.columns import on_numbered_columns
from hirelens.llm.bloom import bloom_filter, may_contain
from hirelens.llm.runs import Words, blocks, hashed_words, mixed
from hirelens.session import materialise

#: 1 marks a compared word, 0 an ignored one.  Wherever four fifths of the words
#: agree, and five at least, one of these masks fits; chance hits are left to
#: the comparison of all words.
MASKS = ("11111", "101111", "110111", "111011", "111101", "1100111")

_SPAN = max(map(len, MASKS))

#: A passage leaks if this share of its words agrees ...
AGREEMENT = 0.8

#: ... over this many words, or over all of a shorter item.
LEAST_WORDS = 13

#: Words that one leak can have added or missing in one place: with more, the
#: parts on both sides are leaks by themselves or none.
_SLIP = 5

#: Shifts between document and item that are joined at once.
_BAND = 64

#: Words compared on both sides of a seed.
_MARGIN = 100

_FACTOR = 0x9E3779B97F4A7C15


def seed_hashes(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Places where the mask fits inside a text, and its hash there."""
    n = len(words.hashes) - len(mask) + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.full(n, int(mask, 2), np.uint64)
    for k in (k for k, bit in enumerate(mask) if bit == "1"):
        total += words.hashes[k:k + n] * np.uint64(pow(_FACTOR, k + 1, 1 << 64))
    left = np.repeat(words.offsets[1:], np.diff(words.offsets))[:n] - np.arange(n)
    places = np.flatnonzero(left >= len(mask))
    return places, mixed(total[places])


def is_leak(length: int, stretch: int, equal: int) -> bool:
    """Whether a stretch with so many equal words gives away an item of this length."""
    return stretch >= LEAST_WORDS or equal >= AGREEMENT * length


def agreeing_words(item: np.ndarray, text: np.ndarray, low: int, high: int) -> np.ndarray:
    """Whether item and text agree, word by word, where the text may lag behind
    the item's places by ``low`` to ``high`` words.  Added words count as words
    that differ.  Of all ways to lay them side by side, the one with the most
    equal and fewest differing words is taken."""
    places = np.arange(len(item))
    if low == high:
        inside = places[max(0, -low):max(0, min(len(item), len(text) - low))]
        return text[inside + low] == item[inside]
    shifts = np.arange(low, high + 1)
    at = places[:, None] + shifts
    equal = (text[np.clip(at, 0, len(text) - 1)] == item[:, None]) & (at >= 0) & (at < len(text))
    scores = np.zeros((len(item) + 1, len(shifts)), np.int64)
    for i in places:
        best = scores[i] + np.where(equal[i], 1, -4)
        best[:-1] = np.maximum(best[:-1], scores[i, 1:] - 4)
        scores[i + 1] = np.maximum.accumulate(best + 4 * shifts) - 4 * shifts
    found, i, k = [], len(item), int(scores[-1].argmax())
    while i:
        score = scores[i, k]
        same = bool(equal[i - 1, k])
        if score == scores[i - 1, k] + (1 if same else -4):
            found.append(same)
            i -= 1
        elif k + 1 < len(shifts) and score == scores[i - 1, k + 1] - 4:
            found.append(False)
            i, k = i - 1, k + 1
        else:
            found.append(False)
            k -= 1
    return np.array(found[::-1])


def best_stretch(equal: np.ndarray, agreement: float = AGREEMENT) -> tuple[int, int]:
    """Begin and end of the longest stretch of which ``agreement`` is true and
    which begins and ends with a true value."""
    score = np.concatenate(([0.0], np.cumsum(equal - agreement)))
    lowest = np.minimum.accumulate(score)
    begins = np.searchsorted(-lowest, -(score + 1e-9), "left")
    lengths = np.arange(len(score)) - begins
    end = int(lengths.argmax())
    true = np.flatnonzero(equal[begins[end]:end]) + begins[end]
    return (int(true[0]), int(true[-1]) + 1) if len(true) else (0, 0)


def _benchmark_seeds(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, words, place, seed): one row per item and distinct seed."""
    source = benchmark.select(F.col(id_col).alias("item"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hashed_words(batch.column(1))
            found = [[] for _ in range(len(batch))]
            for mask in MASKS:
                places, hashes = seed_hashes(words, mask)
                rows = np.searchsorted(words.offsets, places, "right") - 1
                for row, place, seed in zip(rows, places - words.offsets[rows], hashes.view(np.int64)):
                    found[row].append({"place": int(place), "seed": int(seed)})
            texts = [words.hashes[a:b].tobytes() for a, b in zip(words.offsets[:-1], words.offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()),
                 pa.array(found, pa.list_(pa.struct([("place", pa.int32()), ("seed", pa.int64())])))],
                ["item", "words", "seeds"])

    kind = source.schema["item"].dataType.simpleString()
    items = source.mapInArrow(seeds, f"item {kind}, words binary, seeds array<struct<place:int,seed:bigint>>")
    return (items.groupBy("words").agg(F.min("item").alias("item"), F.first("seeds").alias("seeds"))
            .select("item", "words", "seeds"))


def _regions(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(id, words, seeds): stretches of documents around seeds that the
    filter lets through, with enough words on both sides to verify a leak."""
    table = docs.sparkSession.sparkContext.broadcast(wanted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column(1)):
                words = hashed_words(batch.column(1).slice(a, b - a))
                found = []
                for mask in MASKS:
                    places, hashes = seed_hashes(words, mask)
                    hits = may_contain(table.value, hashes)
                    found.append((places[hits], hashes[hits]))
                places = np.concatenate([p for p, _ in found])
                order = np.argsort(places, kind="stable")
                places, hashes = places[order], np.concatenate([h for _, h in found])[order]
                if not len(places):
                    continue
                rows = np.searchsorted(words.offsets, places, "right") - 1
                cuts = np.flatnonzero((np.diff(places) > _MARGIN) | (np.diff(rows) > 0)) + 1
                firsts, lasts = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(places)]))
                owner = rows[firsts]
                begins = np.maximum(words.offsets[owner], places[firsts] - _MARGIN)
                ends = np.minimum(words.offsets[owner + 1], places[lasts - 1] + _SPAN + _MARGIN)
                inner = places - np.repeat(begins, lasts - firsts)
                seeds = pa.StructArray.from_arrays([pa.array(inner, pa.int32()), pa.array(hashes.view(np.int64))],
                                                   ["place", "seed"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a).take(pa.array(owner)),
                     pa.array([words.hashes[x:y].tobytes() for x, y in zip(begins, ends)], pa.binary()),
                     pa.ListArray.from_arrays(np.concatenate((firsts, lasts[-1:])).astype(np.int32), seeds)],
                    ["id", "words", "seeds"])

    return docs.mapInArrow(search, f"id {docs.schema['id'].dataType.simpleString()}, "
                           "words binary, seeds array<struct<place:int,seed:bigint>>")


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, lengths, agreeing = [], [], []
        columns = [batch.column(i) for i in range(1, 4)]
        for row, (text, item, shifts) in enumerate(zip(*columns)):
            text, item = np.frombuffer(text.as_py(), np.uint64), np.frombuffer(item.as_py(), np.uint64)
            shifts = np.sort(shifts.values.to_numpy())
            near = np.split(shifts, np.flatnonzero(np.diff(shifts) > _SLIP) + 1)
            bands = {(low, min(low + _BAND, group[-1])) for group in near for low in range(group[0], group[-1] + 1, _BAND - _SLIP)}
            best = (0, 0)
            for low, high in {(s, s) for s in shifts} | bands:
                equal = agreeing_words(item, text, low, high)
                a, b = best_stretch(equal)
                best = max(best, (int(equal[a:b].sum()), b - a))
            if is_leak(len(item), best[1], best[0]):
                rows.append(row)
                lengths.append(best[1])
                agreeing.append(best[0])
        taken = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [taken.column(0), taken.column(4), pa.array(lengths, pa.int64()), pa.array(agreeing, pa.int64())],
            ["id", "item", "n_words", "n_equal"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: their ids, the
    words of the longest agreeing stretch and how many of them are equal.

    Words are compared in lower case without punctuation.  Documents without
    a leak have no row, nor have null and empty texts.  Items with the same
    words are searched once, under the smallest id; items of fewer than five
    words can't be told from chance and aren't searched.  Repeated document
    rows give one row; null ids are kept.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    items = materialise(_benchmark_seeds(benchmark, item_id_col, item_text_col), "benchmark-seeds")
    seeds = (items.select("item", F.explode("seeds").alias("s")).groupBy("item", F.col("s.seed").alias("seed"))
             .agg(F.min("s.place").alias("item_place")))
    regions = materialise(_regions(source, bloom_filter(seeds.select("seed").distinct()))
                          .withColumn("region", F.monotonically_increasing_id()), "seed-regions")
    hits = (regions.select("region", F.explode("seeds").alias("s"))
            .select("region", F.col("s.place").alias("place"), F.col("s.seed").alias("seed")).join(seeds, "seed")
            .groupBy("region", "item").agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts")))
    aligned = (hits.join(regions.select("region", "id", F.col("words").alias("text")), "region")
               .join(items.select("item", "words"), "item")
               .select("id", "text", "words", "shifts", "item"))
    kinds = {c: aligned.schema[c].dataType.simpleString() for c in ("id", "item")}
    verified = aligned.mapInArrow(
        _verify, f"id {kinds['id']}, item {kinds['item']}, n_words bigint, n_equal bigint")
    return (verified.groupBy("id", "item").agg(F.max(F.struct("n_equal", "n_words")).alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), F.col("best.n_words").alias("n_words"),
                    F.col("best.n_equal").alias("n_equal")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **columns: str) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, as they are.
    Rows with equal ids are judged each by its own text."""
    return on_numbered_columns(docs, functools.partial(_drop_leaks, benchmark=benchmark, **columns), id_col=id_col, text_col=text_col)


def _drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, **columns: str) -> DataFrame:
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    leaks = benchmark_leaks(docs.select(row.alias("_row"), text_col), benchmark, "_row", text_col, **columns)
    found = materialise(leaks.select("_row").distinct(), "leaks")
    return (docs.withColumn("_row", row).join(small_side(found, 100_000), "_row", "left_anti")).select(*docs.columns)
