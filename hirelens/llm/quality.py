"""Quality scores by nearest-neighbour voting among labelled documents.

A document is described by its words, by the shapes of its characters, three at
a time, and by how often its words repeat, weighted like terms of an index.  A truncated
singular value decomposition of the labelled sample gives a latent space.  The
labelled vectors are broadcast; every document is compared with all of them,
block by block, and its most similar neighbours vote by similarity.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.runs import LETTER, MARK, NUMBER, SPACE, Words, blocks, character_classes, code_points, hashed_words
from hirelens.llm.samples import labelled_sample

#: Labelled documents that vote, at most.
SAMPLE_ROWS = 3000

#: Latent dimensions, and neighbours that vote.
DIMENSIONS, NEIGHBOURS = 48, 25

SHAPES = 16
REPEATS = 8

#: Columns that the words are dealt to by their hashes.
WORDS = 4096
FEATURES = SHAPES ** 3 + REPEATS + WORDS


@functools.cache
def _shape_table() -> np.ndarray:
    """Shape of each character: small or capital letter, number, blank, line
    end or other white space, or one of ten groups of signs."""
    kinds = character_classes()
    table = (np.arange(sys.maxunicode + 1) * 7 % 10 + 6).astype(np.uint8)
    table[(kinds == LETTER) | (kinds == MARK)] = 0
    capital = [c for c in range(0x250) if chr(c).isupper()] + [c for c in range(0x370, 0x530) if chr(c).isupper()]
    table[capital] = 1
    table[kinds == NUMBER] = 2
    table[kinds == SPACE] = 5
    table[32], table[10] = 3, 4
    return table


def _word_counts(words: Words) -> np.ndarray:
    """For each text, how many of its words fall to each column."""
    n = len(words.offsets) - 1
    rows = np.repeat(np.arange(n), np.diff(words.offsets))
    columns = (words.hashes % np.uint64(WORDS)).astype(np.int64)
    return np.bincount(rows * WORDS + columns, minlength=n * WORDS).reshape(n, WORDS)


def _repeat_counts(words: Words) -> np.ndarray:
    """For each text, in how many places a word equals the one 1, 2, 3 ...
    words before it, and last how many words it repeats at all."""
    n = len(words.offsets) - 1
    counts = np.zeros((n, REPEATS), np.float32)
    rows = np.repeat(np.arange(n), np.diff(words.offsets))
    for k in range(1, REPEATS):
        same = (words.hashes[k:] == words.hashes[:-k]) & (rows[k:] == rows[:-k])
        counts[:, k - 1] = np.bincount(rows[k:][same], minlength=n)
    order = np.lexsort((words.hashes, rows))
    hashes, rows = words.hashes[order], rows[order]
    again = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    counts[:, -1] = np.bincount(rows[1:][again], minlength=n)
    return counts


def term_vectors(texts: pa.StringArray) -> np.ndarray:
    """Logarithmic frequencies for each thousand characters, a row per text."""
    points, starts = code_points(texts)
    shapes = _shape_table()[points].astype(np.int64)
    counts = np.zeros((len(texts), FEATURES), np.float32)
    if len(points) > 2:
        grams = (shapes[:-2] * SHAPES + shapes[1:-1]) * SHAPES + shapes[2:]
        rows = np.repeat(np.arange(len(texts)), np.diff(starts))
        inside = rows[2:] == rows[:-2]
        found = np.bincount(rows[2:][inside] * SHAPES ** 3 + grams[inside], minlength=len(texts) * SHAPES ** 3)
        counts[:, :SHAPES ** 3] = found.reshape(len(texts), -1)
    words = hashed_words(texts)
    counts[:, SHAPES ** 3:-WORDS] = _repeat_counts(words)
    counts[:, -WORDS:] = _word_counts(words)
    return np.log1p(counts * (1000 / np.maximum(np.diff(starts), 50))[:, None].astype(np.float32))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class QualityModel(NamedTuple):
    """Projection into the latent space, labelled vectors and labels there,
    and the share of good documents, which texts without neighbours get."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float

    def scores(self, texts: pa.StringArray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        result = np.full(len(texts), self.share)
        if not len(self.vectors):
            return result
        for a, b in blocks(texts):
            for first in range(a, b, 512):
                last = min(first + 512, b)
                own = _unit(term_vectors(texts.slice(first, last - first)) @ self.projection)
                near = own @ self.vectors.T
                k = min(neighbours, near.shape[1])
                top = np.argpartition(-near, k - 1, axis=1)[:, :k]
                votes = np.maximum(np.take_along_axis(near, top, 1), 0).astype(float) ** 4
                weight = votes.sum(1)
                known = weight > 1e-6
                result[first:last][known] = (votes * self.labels[top]).sum(1)[known] / weight[known]
        return np.clip(result, 0, 1)


def latent_space(terms: np.ndarray, dimensions: int = DIMENSIONS, rounds: int = 6) -> np.ndarray:
    """Inverse document frequencies times the leading right singular vectors
    of the weighted terms, by subspace iteration from a fixed start."""
    weights = np.log((1 + len(terms)) / (1 + (terms > 0).sum(0))) + 1
    rows = _unit(terms * weights)
    basis = np.random.default_rng(0).standard_normal((terms.shape[1], min(dimensions + 8, len(terms)))).astype(np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    _, _, turned = np.linalg.svd(rows @ basis, full_matrices=False)
    return (weights[:, None] * (basis @ turned.T)[:, :dimensions]).astype(np.float32)


def learn_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample_rows: int = SAMPLE_ROWS,
                  id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Place at most ``sample_rows`` labelled documents in a latent space."""
    sample = labelled_sample(docs, labels, label_col, sample_rows, id_col, text_col)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column(0)):
                terms = term_vectors(batch.column(0).slice(a, b - a)).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(a, b - a), pa.array([t.tobytes() for t in terms], pa.binary())], ["label", "terms"])

    rows = sample.mapInArrow(measure, "label int, terms binary").toPandas()
    if not len(rows):
        return QualityModel(np.zeros((FEATURES, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), 0.5)
    terms = np.frombuffer(b"".join(rows["terms"]), np.float16).reshape(len(rows), FEATURES).astype(np.float32)
    projection = latent_space(terms)
    good = rows["label"].to_numpy(float)
    return QualityModel(projection, _unit(terms @ projection), good, float(good.mean()))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``score`` (0 to 1, higher is better) and
    ``predicted`` (1 from ``threshold`` on).  Null and empty texts get the
    share of good documents in the sample; repeated rows are kept; other
    columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)))], ["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    scored = source.mapInArrow(score, f"id {source.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
