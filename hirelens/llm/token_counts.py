"""Token counts of whole texts under a byte-level BPE vocabulary.

The distinct pre-tokens of a batch lie as ragged symbol arrays side by side.
In each step every sequence finds its pair of lowest rank and merges it, all
sequences at once; sequences without a mergeable pair leave the arrays.  What
is left of a sequence is its number of tokens.  A merged symbol only occurs in
pairs of higher rank than its own, so merging all places of the lowest pair
together gives what merging them one by one gives.
"""

from __future__ import annotations

import functools
import json
import os
import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hirelens.llm.runs import LETTER, NUMBER, SPACE, pretokens

_NEVER = np.int32(2**31 - 1)

#: Letters, numbers and white space lie below this code point.
LAST_PLAIN = 0x40000


class Vocabulary(NamedTuple):
    """Merge table of a byte-level BPE: first symbols, sorted pair keys with
    their ranks and merged symbols, ids of strings that are tokens by
    themselves, the class of each character, and the number of ids."""

    first: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]
    classes: np.ndarray
    size: int


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in such vocabularies:
    itself where printable, else the next free one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


@functools.cache
def library_classes() -> np.ndarray:
    """Class of every code point as the tokenizers library sees it, whose
    tables may be older or newer than those of Python's modules.  Its own
    splitter cuts a text of all characters; none from ``LAST_PLAIN`` on is a
    letter, number or white space in any version."""
    from tokenizers import Regex, pre_tokenizers

    text = "".join(" " if 0xD800 <= c < 0xE000 else chr(c) for c in range(LAST_PLAIN))
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for pattern, value in ((r"\s+", SPACE), (r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        inside = np.ones(len(text), bool)
        for _, (first, end) in pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(text):
            inside[first:end] = False
        table[:LAST_PLAIN][inside] = value
    return table


@functools.cache
def load_vocabulary(path: str) -> Vocabulary:
    """Merge table from a tokenizer JSON file."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    ids = model["model"]["vocab"]
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
    keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    order = np.argsort(keys)
    return Vocabulary(
        np.array([ids[c] for c in byte_letters()], np.int64), keys[order],
        order.astype(np.int32), np.array([ids[a + b] for a, b in merges], np.int64)[order],
        {t["content"]: t["id"] for t in model.get("added_tokens", [])}, library_classes(),
        1 + max([*ids.values(), *(t["id"] for t in model.get("added_tokens", []))]))


def _alternate(hit: np.ndarray) -> np.ndarray:
    """Of neighbouring places keep the first, third and so on."""
    places = np.flatnonzero(hit)
    fresh = np.concatenate(([True], np.diff(places) > 1)) if len(places) else np.zeros(0, bool)
    run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))
    return places[(np.arange(len(places)) - run_start) % 2 == 0]


def merged_symbols(tokens: pa.StringArray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Symbols that survive all merges, those of each pre-token after those of
    the one before, and how many there are for each."""
    sizes = pc.binary_length(tokens).to_numpy(zero_copy_only=False).astype(np.int64)
    counts = np.zeros(len(tokens), np.int64)
    if not sizes.sum():
        return np.zeros(0, np.int32), counts
    ends = np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset:tokens.offset + len(tokens) + 1]
    symbols = vocabulary.first[np.frombuffer(tokens.buffers()[2], np.uint8)[ends[0]:ends[-1]]]
    active = np.flatnonzero(sizes)
    sizes = sizes[active]
    done = []
    while len(active):
        starts = np.cumsum(sizes) - sizes
        keys = np.empty(len(symbols), np.int64)
        keys[:-1] = symbols[:-1] << 32 | symbols[1:]
        keys[starts + sizes - 1] = -1
        found = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
        ranks = np.where(vocabulary.pairs[found] == keys, vocabulary.ranks[found], _NEVER)
        lowest = np.minimum.reduceat(ranks, starts)
        going = lowest < _NEVER
        keep = np.repeat(going, sizes)
        counts[active[~going]] = sizes[~going]
        done.append((active[~going], symbols[~keep].astype(np.int32)))
        places = _alternate((ranks == np.repeat(lowest, sizes)) & (ranks < _NEVER))
        symbols[places] = vocabulary.merged[found[places]]
        keep[places + 1] = False
        owner = np.repeat(np.arange(len(active)), sizes)[places]
        sizes = (sizes - np.bincount(owner, minlength=len(active)))[going]
        symbols, active = symbols[keep], active[going]
    result, starts = np.empty(counts.sum(), np.int32), np.cumsum(counts) - counts
    for rows, own in done:
        result[stretches(starts[rows], counts[rows])] = own
    return result, counts


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1``, ... of each stretch, in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def has_special(texts: pa.StringArray, vocabulary: Vocabulary) -> np.ndarray:
    """Which texts hold a string that is a token by itself."""
    found = np.zeros(len(texts), bool)
    for special in vocabulary.special:
        found |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
    return found


def special_pattern(vocabulary: Vocabulary) -> re.Pattern:
    return re.compile("|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))))


def text_token_counts(texts: pa.StringArray, vocabulary: Vocabulary) -> np.ndarray:
    """Tokens of each text.  Strings of added tokens inside a text count as
    one token and part what stands around them."""
    special = has_special(texts, vocabulary)
    if special.any():
        return _counts_around_special(texts, special, vocabulary)
    split = pretokens(texts, vocabulary.classes)
    lengths = merged_symbols(split.distinct, vocabulary)[1]
    sums = np.concatenate(([0], np.cumsum(lengths[split.codes])))
    return sums[split.offsets[1:]] - sums[split.offsets[:-1]]


def _counts_around_special(texts: pa.StringArray, special: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    pattern, rows = special_pattern(vocabulary), np.flatnonzero(special)
    pieces = [pattern.split(texts[int(i)].as_py()) for i in rows]
    counts = np.zeros(len(texts), np.int64)
    plain = texts.filter(pa.array(~special))
    counts[~special] = text_token_counts(plain, vocabulary) if len(plain) else 0
    inner = text_token_counts(pa.array([p for parts in pieces for p in parts], pa.string()), vocabulary)
    counts[rows] = np.add.reduceat(inner, np.cumsum([0, *map(len, pieces[:-1])])) + [len(p) - 1 for p in pieces]
    return counts


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, UTF-8 bytes, tokens, and whether it has
    more than ``limit`` tokens.

    Equal to the vocabulary's own library without begin, end or padding tokens.
    A null or empty text has 0 bytes and 0 tokens; repeated rows and null ids
    are kept; other columns are not read.  Only the distinct pre-tokens of an
    Arrow batch are merged, so memory follows the batch, not the table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            texts = batch.column(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()),
                 pa.array(text_token_counts(texts, vocabulary), pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    counted = source.mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def with_token_counts(docs: DataFrame, tokenizer_file: str, name: str, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with their tokens in a further column ``name``."""
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer_file))
    place = docs.columns.index(text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            counts = text_token_counts(pc.fill_null(batch.column(place), ""), vocabulary)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], [*batch.schema.names, name])

    return docs.mapInArrow(count, StructType([*docs.schema.fields, StructField(name, LongType())]))
