"""Periodic stretches of texts: words that repeat with a period, four times or more.

Periods are searched by octave: all from A to 2A - 1 at once.  Texts are cut
into blocks of A words.  At the boundary of a block, the Z-function of a text
tells for each period how far the words from there on equal those a period
later.  A run of four periods holds a whole block and its repetition, so only
boundaries where that block comes again need their Z-values, forwards and
backwards; these give both ends of the run.

Texts that fit one tile are solved where they are read.  Longer ones are cut
into overlapping tiles, longer ones for longer periods, which many tasks solve
independently.  The parts of runs are then stitched by text and period.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.runs import blocks, code_points, powers_of_base, spaced_words, span_hashes
from hirelens.session import materialise

#: Words of the smallest tile.  A tile of 32 blocks overlaps the next by 8, so
#: that it holds four whole periods wherever a run crosses.
TILE_WORDS = 1 << 14

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

RUN_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Runs(NamedTuple):
    """Stretches of texts that lie in a row: the text, the period, and the
    first word and the end within the text."""

    text: np.ndarray
    period: np.ndarray
    first: np.ndarray
    end: np.ndarray


class Repeats:
    """Equality of stretches of words by hash."""

    def __init__(self, words: np.ndarray):
        self.powers, self.inverses = powers_of_base(len(words) + 1)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.powers[:len(words)], out=self.sums[1:])

    def equal(self, one: np.ndarray, other: np.ndarray, size: int) -> np.ndarray:
        """Whether ``size`` words from one place equal those from another."""
        ahead = (self.sums[one + size] - self.sums[one]) * self.inverses[one]
        return ahead == (self.sums[other + size] - self.sums[other]) * self.inverses[other]

    def reach(self, places: np.ndarray, period: np.ndarray, limit: np.ndarray, backwards: bool = False) -> np.ndarray:
        """Z-values: how many words from each place on (or just before it)
        equal those a period later, up to ``limit``."""
        found = np.zeros(len(places), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            size = 1 << bit
            open_ = np.flatnonzero(found + size <= limit)
            at = places[open_] - found[open_] - size if backwards else places[open_] + found[open_]
            open_ = open_[self.equal(at, at + period[open_], size)]
            found[open_] += size
        return found


def octave_runs(words: np.ndarray, starts: np.ndarray, block: int) -> Runs:
    """Stretches with a period from ``block`` to twice that, of texts whose
    word hashes lie in a row (``starts`` with the total).  All with three
    periods or more are found; shorter ones may be among them."""
    sizes = np.diff(starts)
    kept = np.flatnonzero(sizes >= 3 * block)
    if not len(kept):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none)
    repeats = Repeats(words)
    text = np.repeat(kept, sizes[kept] - block + 1)
    begin = np.cumsum(sizes[kept] - block + 1) - (sizes[kept] - block + 1)
    place = np.arange(len(text)) - np.repeat(begin - starts[kept], sizes[kept] - block + 1)
    before = (place // block - 1) * block
    inside = before >= starts[text]
    text, place, before = text[inside], place[inside], before[inside]
    again = repeats.equal(before, place, block)
    text, place, before = text[again], place[again], before[again]
    period = place - before
    ahead = repeats.reach(before, period, starts[text + 1] - place)
    behind = repeats.reach(before, period, before - starts[text], backwards=True)
    rows = np.unique(np.stack((text, period, before - behind - starts[text], place + ahead - starts[text])), axis=1)
    return Runs(*rows)


def _whole(runs: Runs) -> Runs:
    """Runs that are long enough, each with its smallest period, by text,
    first word and period."""
    length = runs.end - runs.first
    enough = (length >= LEAST_WORDS) & (length >= LEAST_PERIODS * runs.period)
    text, period, first, end = (values[enough] for values in runs)
    order = np.lexsort((period, end, first, text))
    text, period, first, end = (values[order] for values in (text, period, first, end))
    fresh = np.ones(len(text), bool)
    fresh[1:] = (np.diff(text) != 0) | (np.diff(first) != 0) | (np.diff(end) != 0)
    text, period, first, end = (values[fresh] for values in (text, period, first, end))
    order = np.lexsort((period, first, text))
    return Runs(*(values[order] for values in (text, period, first, end)))


def _joined(parts: list[Runs]) -> Runs:
    return Runs(*(np.concatenate(values) for values in zip(*parts)))


def _octaves(words: int) -> Iterator[int]:
    """Shortest periods of the octaves that a text of so many words can have."""
    block = 1
    while LEAST_PERIODS * block <= words:
        yield block
        block *= 2


def text_runs(texts: pa.StringArray) -> Runs:
    """All runs of whole texts."""
    points, starts = code_points(texts)
    begins, ends = spaced_words(points, starts)
    words, starts = span_hashes(points, begins, ends), np.searchsorted(begins, starts)
    parts, text = [], np.arange(len(texts))
    for block in _octaves(int(np.diff(starts).max(initial=0))):
        sizes = np.diff(starts)
        fits = sizes >= LEAST_PERIODS * block
        if not fits.all():
            words, text = words[np.repeat(fits, sizes)], text[fits]
            starts = np.concatenate(([0], np.cumsum(sizes[fits])))
        found = octave_runs(words, starts, block)
        parts.append(found._replace(text=text[found.text]))
    return _whole(_joined(parts)) if parts else Runs(*np.zeros((4, 0), np.int64))


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text joined by one space, of each run (first, end,
    period) the first period alone."""
    words = text.split()
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for first, end, period in runs:
            change[first + period] += 1
            change[end] -= 1
        words = [word for word, dropped in zip(words, np.cumsum(change)) if not dropped]
    return b" ".join(words)


def _solved(ids: pa.Array, texts: pa.StringArray) -> pa.RecordBatch:
    """Runs and collapsed words of whole texts."""
    runs = text_runs(texts)
    offsets = np.searchsorted(runs.text, np.arange(len(texts) + 1))
    listed = list(zip(runs.first.tolist(), runs.end.tolist(), runs.period.tolist()))
    collapsed = [_collapsed(text, listed[a:b])
                 for text, a, b in zip(texts.cast(pa.binary()).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist())]
    found = pa.StructArray.from_arrays([pa.array(runs.first), pa.array(runs.end - runs.first), pa.array(runs.period)],
                                       fields=list(_RUNS.value_type))
    return pa.RecordBatch.from_arrays(
        [ids, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found).cast(_RUNS),
         pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])


def _tiles(words: int, tile: int) -> Iterator[tuple[int, int, int, int]]:
    """(shortest period, number of octaves, first word, end) of the tiles of a
    text.  The octaves up to a 32nd of the smallest tile share their tiles."""
    blocks_ = list(_octaves(words))
    shared = [b for b in blocks_ if 32 * b <= tile]
    for block, octaves, size in [(1, len(shared), tile), *((b, 1, 32 * b) for b in blocks_[len(shared):])]:
        first = 0
        while octaves:
            yield block, octaves, first, min(first + size, words)
            if first + size >= words:
                break
            first += size - size // 4


def _long_runs(texts: DataFrame, tile: int) -> DataFrame:
    """(key, runs) of long texts (key, text), solved by tile."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                points, starts = code_points(batch.column(1).slice(row, 1))
                words = span_hashes(points, *spaced_words(points, starts))
                for block, octaves, first, end in _tiles(len(words), tile):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(row, 1), pa.array([block]), pa.array([octaves]), pa.array([first]),
                         pa.array([words[first:end].tobytes()], pa.binary())],
                        ["key", "block", "octaves", "first", "words"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, block, octaves, first, raw in zip(*(column.to_pylist() for column in batch.columns)):
                words = np.frombuffer(raw, np.uint64)
                found = _joined([octave_runs(words, np.array([0, len(words)]), block << k) for k in range(octaves)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found.text), key)), pa.array(found.period), pa.array(found.first + first),
                     pa.array(found.end + first)], ["key", "period", "first", "end"])

    tiles = texts.mapInArrow(cut, "key bigint, block bigint, octaves bigint, first bigint, words binary")
    parts = tiles.repartition("key", "block", "first").mapInArrow(
        solve, "key bigint, period bigint, first bigint, end bigint").distinct()
    # Parts of one run share a whole period or more, different runs do not.
    order = Window.partitionBy("key", "period").orderBy("first", "end")
    earlier = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col("first") <= earlier - F.col("period"), 0).otherwise(1)
    runs = (parts.withColumn("fresh", fresh).withColumn("run", F.sum("fresh").over(order))
            .groupBy("key", "period", "run").agg(F.min("first").alias("start"), F.max("end").alias("end"))
            .select("key", "period", "start", (F.col("end") - F.col("start")).alias("length"))
            .where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_PERIODS * F.col("period")))
            .groupBy("key", "start", "length").agg(F.min("period").alias("period")))
    return runs.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("found")).select(
        "key", F.transform("found", lambda r: F.struct(r["start"], r["length"], r["period"])).cast(RUN_TYPE).alias("runs"))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tile_words: int = TILE_WORDS) -> DataFrame:
    """One row per input row: its id, its ``runs`` and the ``collapsed`` text.

    A run is a stretch of words, of at least six words and four periods, in
    which words a period apart are equal, with its smallest period, and which
    no neighbouring word continues.  Runs are ordered by their first word
    (``start``, from 0), then by period.  ``collapsed`` holds the words, joined
    by one space, that no run repeats from its own first period.

    Words stand between ASCII white space.  A null text has no words; repeated
    rows and null ids are kept; other columns are not read.  Texts that may
    have more than ``tile_words`` words are written once to the shared folder
    and searched by many tasks; a text itself has to fit a row.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    result = f"id {id_type}, runs {RUN_TYPE}, collapsed string"
    is_long = F.char_length("text") > 2 * tile_words

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column(1)):
                yield _solved(batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [[(r["start"], r["start"] + r["length"], r["period"]) for r in row] for row in batch.column(2).to_pylist()]
            texts = [_collapsed(text.encode(), own) for text, own in zip(batch.column(1).to_pylist(), runs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(texts, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    long = materialise(source.where(is_long).withColumn("key", F.monotonically_increasing_id()), "long-texts")
    found = long.join(_long_runs(long.select("key", "text"), tile_words), "key", "left").select(
        "id", "text", F.coalesce("runs", F.array().cast(RUN_TYPE)).alias("runs"))
    return (source.where(~is_long).mapInArrow(whole, result).unionByName(found.mapInArrow(collapse, result))
            .withColumnRenamed("id", id_col))
