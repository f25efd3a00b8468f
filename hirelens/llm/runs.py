"""Words and pre-tokens of whole Arrow batches, found with array operations.

The texts of a batch lie one after another in a single buffer.  The functions
here classify its characters by table and mark where words begin, so that no
Python code runs per word.  Work goes in blocks of whole texts, which keeps
memory near the size of the block however many texts a batch has.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

OTHER, LETTER, NUMBER, SPACE, MARK = range(5)

#: Characters handled at once; a longer text is a block of its own.
BLOCK_CHARS = 1 << 20

#: Scripts written without spaces: each character counts as a word.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"

_BASE = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def _all_characters() -> str:
    return "".join(" " if 0xD800 <= c < 0xE000 else chr(c) for c in range(sys.maxunicode + 1))


def _mark(table: np.ndarray, pattern: str, value: int) -> None:
    for match in regex.finditer(f"(?:{pattern})+", _all_characters()):
        table[match.start():match.end()] = value


@functools.cache
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space, mark or other."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for pattern, value in ((r"\p{White_Space}", SPACE), (r"\p{L}", LETTER),
                           (r"\p{N}", NUMBER), (r"\p{M}", MARK)):
        _mark(table, pattern, value)
    return table


@functools.cache
def unspaced_characters() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, bool)
    _mark(table, UNSPACED, True)
    return table


def blocks(texts: pa.StringArray, limit: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; one long text is its own range."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        used = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, used + limit, "right")))
        yield first, last
        first = last


def code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the texts in a row, and where each text begins (with
    the total at the end)."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), out=starts[1:])
    if not starts[-1]:
        return np.zeros(0, np.uint32), starts
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = memoryview(texts.buffers()[2])[ends[0]:ends[-1]]
    return np.frombuffer(str(raw, "utf-8").encode("utf-32-le"), np.uint32), starts


def powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    base = int(_BASE)
    inverse = pow(base, -1, 1 << 64)
    size = 1 << max(10, int(n - 1).bit_length())
    return _power_row(base, size), _power_row(inverse, size)


@functools.lru_cache(4)
def _power_row(base: int, n: int) -> np.ndarray:
    row = np.full(n, base, np.uint64)
    row[0] = 1
    return np.multiply.accumulate(row)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


class Words(NamedTuple):
    """Words of several texts: a 64-bit hash each, where they begin and end
    among the characters, and the first word of each text (with the total)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def word_bounds(points: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of letters, numbers and marks.  Runs stop at
    the end of a text; characters of unspaced scripts stand alone."""
    inside = np.zeros(len(points) + 1, bool)
    kinds = character_classes()[points]
    np.logical_and(kinds != OTHER, kinds != SPACE, out=inside[:-1])
    cut = np.zeros(len(points) + 1, bool)
    cut[text_starts] = True
    alone = np.flatnonzero(unspaced_characters()[points]) if points.max(initial=0) > 0xDFF else ()
    if len(alone):
        cut[alone] = cut[alone + 1] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return starts, ends


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of the values, equal for equal stretches."""
    powers, inverses = powers_of_base(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def spaced_words(points: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of characters between ASCII white space.
    Runs stop at the end of a text."""
    inside = np.zeros(len(points) + 2, bool)
    inside[1:-1] = (points != 32) & ((points < 9) | (points > 13))
    cut = np.zeros(len(points) + 1, bool)
    cut[text_starts] = True
    before, after = inside[:-1], inside[1:]
    return np.flatnonzero(after & (~before | cut)), np.flatnonzero(before & (~after | cut))


def hashed_words(texts: pa.StringArray) -> Words:
    """Hashes of the lower-cased words of each text, in order."""
    points, text_starts = code_points(pc.utf8_lower(texts))
    if not len(points):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(texts) + 1, np.int64))
    starts, ends = word_bounds(points, text_starts)
    return Words(span_hashes(points, starts, ends), starts, ends, np.searchsorted(starts, text_starts))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` neighbouring words of each text, and the first
    shingle of each text (with the total).  A text with fewer words has one
    shingle of all its words, a text without words has none."""
    counts = np.diff(words.offsets)
    n = len(words.hashes)
    joined = np.zeros(n, np.uint64)
    factor = int(_BASE)
    for k in range(size):
        joined[:max(0, n - k)] += words.hashes[k:] * np.uint64(pow(factor, k, 1 << 64))
    usable = np.where(counts >= size, counts - size + 1, 0)
    keep = np.arange(n) - np.repeat(words.offsets[:-1], counts) < np.repeat(usable, counts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    for row in short:
        own = words.hashes[words.offsets[row]:words.offsets[row + 1]]
        joined[words.offsets[row]] = sum(int(h) * pow(factor, k, 1 << 64) for k, h in enumerate(own)) % (1 << 64)
    keep[words.offsets[short]] = True
    usable[short] = 1
    return mixed(joined[keep]), np.concatenate(([0], np.cumsum(usable)))


class Pretokens(NamedTuple):
    """Pre-tokens of several texts: the distinct ones, each occurrence's place
    among them, and the first occurrence of each text (with the total)."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


def _pretoken_begins(points: np.ndarray, text_starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where byte-level BPE vocabularies of the common kind split a text:
    before each change between letters, numbers, spaces and other characters;
    one blank joins what follows; English contractions stand alone."""
    kinds = classes[points]
    n = len(points)
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    begins = first.copy()
    begins[1:n] |= kinds[1:] != kinds[:-1]
    space = kinds == SPACE
    last_space = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:n])
    begins[last_space] = True
    begins[last_space[points[last_space] == 32] + 1] = False
    marks = np.flatnonzero((points == 39) & begins[:n])
    if len(marks):
        padded = np.concatenate((points, np.zeros(2, np.uint32)))
        one, two = padded[marks + 1], padded[marks + 2]
        single = np.isin(one, [ord(c) for c in "stmd"])
        double = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        inner = first[marks + 1]
        single &= ~inner
        double &= ~inner & ~first[np.minimum(marks + 2, n)]
        short = marks[single | double]
        after = short + np.where(single, 2, 3)[single | double]
        begins[short + 1] = False
        begins[after] = True
    return begins[:n]


def _piece_begins(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where words and what stands between them begin."""
    begins = np.zeros(len(points) + 1, bool)
    begins[text_starts] = True
    for edges in word_bounds(points, text_starts):
        begins[edges] = True
    return begins[:-1]


def pretokens(texts: pa.StringArray, classes: np.ndarray) -> Pretokens:
    """Split every text into pre-tokens and number the distinct ones.
    ``classes`` says which characters are letters, numbers and spaces."""
    return split_texts(texts, functools.partial(_pretoken_begins, classes=classes))


def pieces(texts: pa.StringArray) -> Pretokens:
    """Split every text into words and gaps and number the distinct ones."""
    return split_texts(texts, _piece_begins)


def split_texts(texts: pa.StringArray, begins_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Pretokens:
    """Cut texts without gaps where ``begins_of`` (characters, begins of the
    texts) is true, and number the distinct parts."""
    bounds, offsets = [], np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    for a, b in blocks(texts):
        points, starts = code_points(texts.slice(a, b - a))
        if len(points):
            begins = np.flatnonzero(begins_of(points, starts))
            widths = 1 + (points > 0x7F) + (points > 0x7FF).astype(np.int32) + (points > 0xFFFF)
            places = np.cumsum(widths, dtype=np.int32) - widths + ends[a]
            offsets[a + 1:b + 1] = offsets[a] + np.searchsorted(begins, starts[1:])
            bounds.append(places[begins].astype(np.int32))
        else:
            offsets[a + 1:b + 1] = offsets[a]
    if not bounds:
        return Pretokens(pa.array([], pa.string()), np.zeros(0, np.int64), offsets)
    bounds.append(ends[-1:])
    cuts = np.concatenate(bounds)
    tokens = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), texts.buffers()[2]).dictionary_encode()
    return Pretokens(tokens.dictionary, tokens.indices.to_numpy(), offsets)
