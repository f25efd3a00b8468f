"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find assignments to names like "password", access key ids and
long hexadecimal strings.  The field tags every word as begin of a secret,
inside one or outside.  It looks at the word's shape, the words beside it, the
signs between them and at the file as a whole, and learns from passages around
pattern matches.  In half of them the neighbouring words are hidden, so that
it also finds secrets that stand behind other names.

Nearly all words are so clearly outside that no better path can pass them as
anything else.  They part the text into short islands, and Viterbi decoding of
the islands gives the same tags as decoding the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.runs import Pretokens, blocks, mixed, split_texts
from hirelens.session import materialise

#: Kinds of spans in order: the patterns, then what only the field finds.
KINDS = ("assign", "access", "hex", "learned")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST = {"assign": 6, "access": 20, "hex": 24}

_SUSPECT = r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"

OUTSIDE, BEGIN, INSIDE = range(3)

#: Documents that the field learns from, at most: as many with pattern matches
#: as without.  Words on each side of a passage.
SAMPLE_ROWS, MARGIN = 1500, 12

#: Buckets for neighbouring words, and the other features.
WORD_BUCKETS = 512
SHAPE_FEATURES, GAP_FEATURES, FILE_FEATURES = 24, 6, 4

#: A learned secret has at least this many characters.
LEAST_LEARNED = 8


#: Powers that mix the letters of a word into its bucket.
_POWERS = np.multiply.accumulate(np.full(32, 0x9E3779B97F4A7C15, np.uint64))


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start, then kind."""
    found = [Span(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    found += [Span(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    found += [Span(*m.span(), "hex") for m in HEX.finditer(text) if len(m[0]) >= LEAST["hex"]]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def _secret_character(points: np.ndarray) -> np.ndarray:
    table = np.zeros(128, bool)
    table[[*range(48, 58), *range(65, 91), *range(97, 123), *map(ord, "+/_=-.")]] = True
    return (points > 127) | table[np.minimum(points, 127)]


def _word_begins(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where runs of characters that secrets are made of begin and end.
    Characters beyond ASCII count as part of ordinary words."""
    inside = _secret_character(points)
    begins = np.ones(len(points), bool)
    begins[1:] = inside[1:] != inside[:-1]
    begins[text_starts[:-1][text_starts[:-1] < len(points)]] = True
    return begins


def _features(parts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct part: 0/1 shape features of it as a word, 0/1 features
    of it as a gap, and its bucket as a neighbour."""
    n = len(parts)
    ends = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset:parts.offset + n + 1]
    data = np.frombuffer(parts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    starts = (ends[:-1] - ends[0]).astype(np.int64)
    kind = np.full(256, 4, np.uint8)
    kind[48:58], kind[65:91], kind[97:123], kind[128:] = 0, 1, 2, 3
    kinds = kind[data]
    total = np.diff(ends)
    counts = np.stack([np.add.reduceat((kinds == k).astype(np.int32), starts) for k in range(5)], 1)
    hexes = np.zeros(256, bool)
    hexes[[*range(48, 58), *range(97, 103)]] = True
    hex_only = np.add.reduceat(hexes[data].astype(np.int32), starts) == total
    change = np.concatenate(([0], kinds[1:] != kinds[:-1])).astype(np.int32)
    change[starts] = 0
    changes = np.add.reduceat(change, starts)
    digit, upper, lower, wide, sign = (counts[:, k] for k in range(5))
    shape = np.zeros((n, SHAPE_FEATURES), np.float32)
    for k, least in enumerate((4, 8, 12, 16, 20, 28, 36, 48)):
        shape[:, k] = total >= least
    for k, value in enumerate((digit > 0, upper > 0, lower > 0, wide > 0, sign > 0, digit == total, upper + lower == total,
                               hex_only, (digit > 0) & (upper + lower > 0), (upper > 0) & (lower > 0) & (digit > 0),
                               changes >= 3, changes >= 6, changes * 4 >= total, digit * 4 >= total, (upper > 1) & (lower > 0)), 8):
        shape[:, k] = value
    shape[:, 23] = 1
    gap = np.zeros((n, GAP_FEATURES), np.float32)
    for k, signs in enumerate(("=", ":", "\"'", "\n", "@")):
        found = np.isin(data, np.frombuffer(signs.encode(), np.uint8)).astype(np.int32)
        gap[:, k] = np.add.reduceat(found, starts) > 0
    gap[:, 5] = gap[:, :3].sum(1) == 0
    place = np.arange(len(data)) - np.repeat(starts, total)
    small = np.where(kinds == 1, data + 32, data).astype(np.uint64)
    bucket = mixed(np.add.reduceat(small * _POWERS[place & 31], starts)) % np.uint64(WORD_BUCKETS)
    return shape, gap, bucket.astype(np.int64)


def _file_features(texts: pa.StringArray, split: Pretokens) -> np.ndarray:
    """Of each text: many lines, many equals signs, and neither."""
    sizes = np.maximum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1)
    lines = pc.count_substring(texts, "\n").to_numpy(zero_copy_only=False) * 60 > sizes
    equals = pc.count_substring(texts, "=").to_numpy(zero_copy_only=False) * 100 > sizes
    short = sizes < 200
    return np.column_stack((lines, equals, short, ~(lines | equals | short))).astype(np.float32)


class Field(NamedTuple):
    """Weights of the tags (columns) for each group of features, and of tag
    pairs."""

    shape: np.ndarray
    gap: np.ndarray
    before: np.ndarray
    after: np.ndarray
    file: np.ndarray
    pairs: np.ndarray

    def tag_scores(self, texts: pa.StringArray, split: Pretokens) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words among the parts, and the scores of their tags."""
        shape, gap, bucket = _features(split.distinct)
        own, between = (shape @ self.shape).astype(np.float32), (gap @ self.gap).astype(np.float32)
        left, right = self.before[bucket], self.after[bucket]
        is_word = _is_word(split.distinct)
        words = np.flatnonzero(is_word[split.codes])
        codes = split.codes[words]
        rows = np.repeat(np.arange(len(texts)), np.diff(split.offsets))[words]
        scores = own[codes] + (_file_features(texts, split) @ self.file)[rows]
        follows = np.flatnonzero(rows[1:] == rows[:-1]) + 1
        scores[follows] += left[codes[follows - 1]] + between[split.codes[words[follows] - 1]]
        scores[follows - 1] += right[codes[follows]]
        return words, scores


def _is_word(parts: pa.StringArray) -> np.ndarray:
    return pc.match_substring_regex(parts, r"^[A-Za-z0-9+/_=.\-]|^[^\x00-\x7F]").to_numpy(zero_copy_only=False)


def viterbi(scores: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Best tags of a sequence that stands between outside words."""
    best, back = scores[0] + pairs[OUTSIDE], []
    for row in scores[1:]:
        paths = best[:, None] + pairs
        back.append(paths.argmax(0))
        best = paths.max(0) + row
    tags = [int((best + pairs[:, OUTSIDE]).argmax())]
    for came in reversed(back):
        tags.append(int(came[tags[-1]]))
    return np.array(tags[::-1])


def decoded_islands(scores: np.ndarray, rows: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """First word and tags of every stretch of words that may be secrets.

    A word whose outside score leads by more than two changes of the pair
    weights can matter is outside on every best path."""
    lead = scores[:, OUTSIDE] - scores[:, 1:].max(1)
    open_words = np.flatnonzero(lead <= 2 * (pairs.max() - pairs.min()))
    if len(open_words):
        cuts = np.flatnonzero((np.diff(open_words) > 1) | (np.diff(rows[open_words]) > 0)) + 1
        for island in np.split(open_words, cuts):
            yield int(island[0]), viterbi(scores[island], pairs)


def secret_spans(texts: pa.StringArray, field: Field) -> dict[int, list[Span]]:
    """All spans of each text that has any, by its place in the batch.  What
    the field finds is added where no pattern match overlaps it."""
    suspects = np.flatnonzero(pc.match_substring_regex(texts, _SUSPECT).to_numpy(zero_copy_only=False))
    found = {int(i): spans for i in suspects if (spans := pattern_spans(texts[int(i)].as_py()))}
    for a, b in blocks(texts):
        part = texts.slice(a, b - a)
        split = split_texts(part, _word_begins)
        if not len(split.codes):
            continue
        words, scores = field.tag_scores(part, split)
        sizes = pc.utf8_length(split.distinct).to_numpy(zero_copy_only=False)[split.codes]
        ends = np.cumsum(sizes)
        rows = np.searchsorted(split.offsets, words, "right") - 1
        for first, tags in decoded_islands(scores, rows, field.pairs):
            row = int(rows[first])
            base = ends[split.offsets[row] - 1] if split.offsets[row] else 0
            for x, y in _tagged(tags):
                start, end = words[first + x], words[first + y - 1]
                span = Span(int(ends[start] - sizes[start] - base), int(ends[end] - base), "learned")
                known = found.get(a + row, [])
                if span.end - span.start >= LEAST_LEARNED and all(s.end <= span.start or s.start >= span.end for s in known):
                    found[a + row] = sorted([*known, span], key=lambda s: (s.start, KINDS.index(s.kind)))
    return found


def _tagged(tags: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches that begin with a begin tag, or an inside tag after an
    outside one, and go on with inside tags."""
    start = None
    for place, tag in enumerate([*tags, OUTSIDE]):
        if start is not None and tag != INSIDE:
            yield start, place
            start = None
        if tag != OUTSIDE and start is None:
            start = place


def _passages(texts: pa.StringArray) -> Iterator[dict]:
    """Training passages: the words around pattern matches, or around the
    middle of a text without any, as features and tags."""
    split = split_texts(texts, _word_begins)
    if not len(split.codes):
        return
    shape, gap, bucket = _features(split.distinct)
    files, is_word = _file_features(texts, split), _is_word(split.distinct)
    sizes = pc.utf8_length(split.distinct).to_numpy(zero_copy_only=False)[split.codes]
    for row in range(len(texts)):
        parts = np.arange(split.offsets[row], split.offsets[row + 1])
        words = parts[is_word[split.codes[parts]]]
        if not len(words):
            continue
        ends = np.cumsum(sizes[parts])[words - parts[0]]
        starts = ends - sizes[words]
        tags = np.zeros(len(words), np.int64)
        spans = pattern_spans(texts[row].as_py())
        for span in spans:
            inner = np.flatnonzero((starts < span.end) & (ends > span.start))
            inner = inner[-1:] if span.kind == "assign" else inner
            tags[inner], tags[inner[:1]] = INSIDE, BEGIN
        middles = np.flatnonzero(tags == BEGIN)[:3] if spans else [len(words) // 2]
        for middle in middles:
            own = np.arange(max(0, middle - MARGIN), min(len(words), middle + MARGIN + 1))
            codes = split.codes[words[own]]
            gaps = np.where((own > 0)[:, None], gap[split.codes[np.maximum(words[own] - 1, 0)]], 0)
            yield {"dense": np.column_stack((shape[codes], gaps, np.repeat(files[row:row + 1], len(own), 0))).astype(np.float32).tobytes(),
                   "buckets": bucket[codes].tolist(), "tags": tags[own].tolist()}


def _fit(passages: list, steps: int = 100, rate: float = 0.1, penalty: float = 1e-3) -> Field:
    """Maximise the likelihood of the tags by Adam over all passages at once."""
    dense_size = SHAPE_FEATURES + GAP_FEATURES + FILE_FEATURES
    length, n = 2 * MARGIN + 1, len(passages)
    dense, used = np.zeros((2 * n, length, dense_size), np.float32), np.zeros((2 * n, length), bool)
    near, tags = np.full((2 * n, length), -1), np.zeros((2 * n, length), np.int64)
    for i, p in enumerate(passages):
        size = len(p["tags"])
        for k in (i, n + i):
            dense[k, :size] = np.frombuffer(p["dense"], np.float32).reshape(size, dense_size)
            tags[k, :size], used[k, :size] = p["tags"], True
        near[i, :size] = p["buckets"]
    before = np.concatenate((np.full((2 * n, 1), -1), near[:, :-1]), 1)
    after = np.concatenate((near[:, 1:], np.full((2 * n, 1), -1)), 1)
    sizes = (dense_size * 3, (WORD_BUCKETS + 1) * 3, (WORD_BUCKETS + 1) * 3, 9)
    cuts = np.cumsum(sizes)[:-1]
    weights, mean, spread = np.zeros(sum(sizes)), np.zeros(sum(sizes)), np.zeros(sum(sizes))
    truth = np.eye(3)[tags] * used[..., None]
    flat = dense.reshape(-1, dense_size)
    places = [(place.ravel() % (WORD_BUCKETS + 1)) for place in (before, after)]
    true_pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    for step in range(1, steps + 1):
        w, left, right, pairs = (x.reshape(-1, 3) for x in np.split(weights, cuts))
        scores = (flat @ w.astype(np.float32)).reshape(2 * n, length, 3) + left[before] + right[after]
        expected, expected_pairs = _marginals(scores, pairs, used)
        error = (expected - truth) * used[..., None]
        slopes = [flat.T @ error.reshape(-1, 3).astype(np.float32)]
        for place in places:
            slopes.append(np.stack([np.bincount(place, error[..., k].ravel(), WORD_BUCKETS + 1) for k in range(3)], 1))
        slopes[1][-1] = slopes[2][-1] = 0
        slopes.append(expected_pairs - true_pairs)
        slope = np.concatenate([s.ravel() for s in slopes]) / n + penalty * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    w, left, right, pairs = (x.reshape(-1, 3).astype(np.float32) for x in np.split(weights, cuts))
    shape, gap, file = np.split(w, (SHAPE_FEATURES, SHAPE_FEATURES + GAP_FEATURES))
    return Field(shape, gap, left, right, file, pairs)


def _marginals(scores: np.ndarray, pairs: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each tag and expected number of each tag pair, by the
    forward-backward recursion over all sequences together."""
    n, length, _ = scores.shape
    forward, backward = np.zeros_like(scores, float), np.zeros_like(scores, float)

    def total(x: np.ndarray, axis: int) -> np.ndarray:
        a, b, c = (x.take(k, axis) for k in range(3))
        top = np.maximum(np.maximum(a, b), c)
        return top + np.log(np.exp(a - top) + np.exp(b - top) + np.exp(c - top))

    forward[:, 0] = scores[:, 0]
    for t in range(1, length):
        moved = total(forward[:, t - 1, :, None] + pairs, 1) + scores[:, t]
        forward[:, t] = np.where(used[:, t, None], moved, forward[:, t - 1])
    for t in range(length - 2, -1, -1):
        moved = total((scores[:, t + 1] + backward[:, t + 1])[:, None, :] + pairs, 2)
        backward[:, t] = np.where(used[:, t + 1, None], moved, 0)
    whole = total(forward[:, -1], 1)
    tags = np.exp(forward + backward - whole[:, None, None])
    joint = np.exp(forward[:, :-1, :, None] + pairs + (scores + backward)[:, 1:, None, :] - whole[:, None, None, None])
    return tags, (joint * used[:, 1:, None, None]).sum((0, 1))


def learn_field(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text") -> Field:
    """Learn the field from at most ``sample_rows`` documents with pattern
    matches and as many without, the same in every run.  Without documents all
    weights are 0 and every word is outside."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    suspect, order = text.rlike(_SUSPECT), F.xxhash64(id_col, text)
    known = materialise(docs.select(order.alias("order"), suspect.alias("suspect")), "secret-suspects")
    last = {s: known.where(F.col("suspect") == s).orderBy("order").limit(sample_rows).agg(F.max("order")).first()[0]
            for s in (True, False)}
    edge = {s: F.lit(last[s]).cast("long") for s in last}
    chosen = docs.where((order <= F.greatest(*edge.values())) & (order <= F.when(suspect, edge[True]).otherwise(edge[False])))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("dense", pa.binary()), ("buckets", pa.list_(pa.int32())), ("tags", pa.list_(pa.int32()))])
        for batch in batches:
            yield pa.RecordBatch.from_pylist(list(_passages(batch.column(0))), schema)

    single = chosen.select(order.alias("order"), text.alias("text")).groupBy("order").agg(F.min("text").alias("text"))
    rows = single.select("text").mapInArrow(learn, "dense binary, buckets array<int>, tags array<int>").collect()
    if not rows:
        zero = lambda n: np.zeros((n, 3), np.float32)
        return Field(*map(zero, (SHAPE_FEATURES, GAP_FEATURES, WORD_BUCKETS + 1, WORD_BUCKETS + 1, FILE_FEATURES, 3)))
    return _fit(rows)


def find_secrets(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and ``secrets``, an array of (start, end,
    kind) by start, then kind; code points, end exclusive.  Null and empty
    texts have none; repeated rows are kept; other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = secret_spans(batch.column(1), shared.value)
            spans = [[s._asdict() for s in found.get(i, ())] for i in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "secrets"])

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (source.mapInArrow(scan, f"id {source.schema['id'].dataType.simpleString()}, "
                              "secrets array<struct<start:bigint,end:bigint,kind:string>>").withColumnRenamed("id", id_col))
