"""N-gram Jaccard self-join of documents through bands of MinHash values.

Every text gets a signature of MinHash values in ``trees`` rows.  Texts that
agree on a prefix of one row are candidates.  All prefixes have one length, the
longest with which a pair at the similarity threshold itself meets in some row
with the target recall.
Candidates are then compared exactly, by their sets of word n-grams.

Texts with the same words are joined once and counted as copies.  A trie node
with many texts is cut into blocks, and each pair of blocks is a group of its
own.  Groups return, for each text, how many links it has and one neighbour to
which it is connected, never the pairs.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hirelens.llm.columns import on_numbered_columns
from hirelens.llm.bloom import bloom_filter, may_contain
from hirelens.llm.components import connected_components
from hirelens.llm.runs import blocks, hashed_words, mixed, shingles
from hirelens.session import materialise

TREES = 16

#: MinHash values in a tree's row of the signature, the longest prefix.
DEPTH = 10

#: Chance that a pair just at the threshold becomes a candidate, at least.
TARGET_RECALL = 0.998

#: Texts of one trie node compared in one group.
NODE_BLOCK = 256


def matched_depth(threshold: float, trees: int = TREES, depth: int = DEPTH,
                  target: float = TARGET_RECALL) -> int:
    """Longest prefix for which a pair at ``threshold`` agrees in at least one
    tree with the target probability."""
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < target:
        depth -= 1
    return depth


@functools.cache
def _hash_factors(n: int) -> tuple[np.ndarray, np.ndarray]:
    draws = mixed(np.arange(1, 2 * n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32)
    return draws[:n] | np.uint32(1), draws[n:]


def trie_prefixes(hashes: np.ndarray, offsets: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """For each text with shingles, a 64-bit name of its prefix in each tree."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    starts = offsets[:-1][np.diff(offsets) > 0]
    factors, shifts = _hash_factors(trees * depth)
    names = np.zeros((len(starts), trees), np.uint64)
    for k in range(trees * depth if len(starts) else 0):
        lowest = np.minimum.reduceat(values * factors[k] + shifts[k], starts)
        names[:, k // depth] = mixed(names[:, k // depth] + lowest + np.uint64(k))
    return names


def _text_keys(texts: pa.StringArray, words) -> list[bytes]:
    """128-bit name of each text's words, or of a text without words itself."""
    view = memoryview(np.ascontiguousarray(words.hashes)).cast("B")
    ends = words.offsets * 8
    return [hashlib.blake2b(view[a:b] if b > a else b"-" + texts[i].as_py().encode(), digest_size=16).digest()
            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:]))]


def _row_names(keys: list[bytes], ids: pa.Array) -> np.ndarray:
    """64-bit name of (text, id); an id is named by its text form."""
    parts = (hashlib.blake2b(k + str(i).encode(), digest_size=8).digest() for k, i in zip(keys, ids.to_pylist()))
    return np.frombuffer(b"".join(parts), np.uint64)


def _signatures(source: DataFrame, ngram: int, trees: int, depth: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column(1)):
                ids, texts = batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a)
                words = hashed_words(texts)
                hashes, offsets = shingles(words, ngram)
                filled = np.diff(offsets) > 0
                names = trie_prefixes(hashes, offsets, trees, depth)
                ends = np.concatenate(([0], np.cumsum(filled * trees))).astype(np.int32)
                keys = _text_keys(texts, words)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(keys, pa.binary()), pa.array(_row_names(keys, ids).view(np.int64)),
                     pa.ListArray.from_arrays(ends, pa.array(names.ravel().view(np.int64)))],
                    ["id", "key", "name", "prefixes"])

    return source.mapInArrow(sign, f"id {source.schema['id'].dataType.simpleString()}, "
                             "key binary, name bigint, prefixes array<bigint>")


def _shingle_sets(source: DataFrame, wanted: np.ndarray, ngram: int) -> DataFrame:
    """(key, shingles) of the rows whose names pass the filter."""
    table = source.sparkSession.sparkContext.broadcast(wanted)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column(1)):
                ids, texts = batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a)
                words = hashed_words(texts)
                keys = _text_keys(texts, words)
                names = _row_names(keys, ids)
                rows = may_contain(table.value, names)
                if len(rows):
                    hashes, offsets = shingles(words, ngram)
                    sets = [np.unique(hashes[offsets[i]:offsets[i + 1]]).tobytes() for i in rows]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([keys[i] for i in rows], pa.binary()), pa.array(names[rows].view(np.int64)),
                         pa.array(sets, pa.binary())], ["key", "name", "shingles"])

    return source.mapInArrow(gather, "key binary, name bigint, shingles binary")


def overlaps(sets: list[np.ndarray], most: int = 1 << 22) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    sizes = np.array([len(s) for s in sets])
    distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(places, kind="stable")
    places, owner = places[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, most // len(sets))
    for first in range(0, len(distinct), width):
        a, b = np.searchsorted(places, (first, first + width))
        block = np.zeros((len(sets), min(width, len(distinct) - first)), np.float32)
        block[owner[a:b], places[a:b] - first] = 1
        common += block @ block.T
    return common


def _nearest_root(linked: np.ndarray) -> np.ndarray:
    """First member of each row's connected component."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], len(label)).min(1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def linked_texts(keys: list[bytes], sides: np.ndarray, tree: int, prefixes: np.ndarray,
                 sets: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of links of each text of a group and a text it's connected to.

    A pair counts in the first tree in which it meets, so that no other group
    counts it again; between two blocks only pairs across count."""
    common = overlaps(sets).astype(np.float64)
    sizes = np.array([len(s) for s in sets], np.float64)
    similar = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(similar, False)
    if sides.min() != sides.max():
        similar &= sides[:, None] != sides[None, :]
    for earlier in range(tree):
        similar &= prefixes[:, None, earlier] != prefixes[None, :, earlier]
    return similar.sum(1), _nearest_root(similar)


def _classify(docs: DataFrame, threshold: float, ngram: int, trees: int,
              id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows (id, key, name), and (key, component, first, n_links, n_copies) of
    their texts; ``first`` orders rows by id and names the text's first."""

    depth = matched_depth(threshold, trees)
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = materialise(_signatures(source, ngram, trees, depth), "signatures")
    texts = materialise(
        signed.groupBy("key").agg(F.count("*").alias("n_copies"),
                                  F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "name")).alias("first"),
                                  F.first("prefixes").alias("prefixes"))
        .select("key", "first", "n_copies", F.col("first.name").alias("name"), "prefixes"), "texts")

    places = texts.select("key", "name", F.posexplode("prefixes").alias("tree", "prefix"))
    nodes = (places.groupBy("tree", "prefix").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("members"))
             .where("n > 1").groupBy("members", "n").agg(F.min(F.struct("tree", "prefix")).alias("node"))
             .select("node.tree", "node.prefix", F.ceil(F.col("n") / NODE_BLOCK).cast("int").alias("cuts")))
    members = materialise(places.join(nodes, ["tree", "prefix"]), "trie-nodes")

    wanted = bloom_filter(members.select("name").distinct())
    sets = _shingle_sets(source, wanted, ngram).dropDuplicates(["key", "name"])
    named = (members.select("key", "name").distinct().join(sets, ["key", "name"])
             .join(texts.select("key", "prefixes"), "key").select("key", "prefixes", "shingles"))
    own = F.pmod(F.xxhash64("key"), F.col("cuts")).cast("int")
    spread = (members.withColumn("side", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
              .select("key", "tree", "prefix", "side", F.least("side", "other").alias("low"),
                      F.greatest("side", "other").alias("high")))

    def compare(table: pa.Table) -> pa.Table:
        keys = table["key"].to_pylist()
        prefixes = table["prefixes"].combine_chunks().flatten().to_numpy().reshape(len(keys), -1)
        found = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        links, roots = linked_texts(keys, table["side"].to_numpy(), table["tree"][0].as_py(), prefixes, found, threshold)
        rows = np.flatnonzero(links)
        return pa.table({"u": pa.array([keys[i] for i in rows], pa.binary()),
                         "v": pa.array([keys[roots[i]] for i in rows], pa.binary()),
                         "links": pa.array(links[rows], pa.int64())})

    links = materialise(spread.join(named, "key").groupBy("tree", "prefix", "low", "high")
                        .applyInArrow(compare, "u binary, v binary, links bigint"), "links")
    components = connected_components(links.select("u", "v"))
    classes = (texts.select("key", "first", "n_copies")
               .join(links.groupBy(F.col("u").alias("key")).agg(F.sum("links").alias("n_links")), "key", "left")
               .join(components.withColumnRenamed("node", "key"), "key", "left")
               .select("key", "first", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                       F.coalesce("component", "key").alias("component")))
    return signed.select("id", "key", "name"), materialise(classes, "text-classes")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, ngram: int = 5, trees: int = TREES,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``class_id``, ``n_links`` and ``n_copies``.

    Two texts are linked if the Jaccard similarity of their sets of ``ngram``
    neighbouring words is at least ``threshold``.  A class holds everything
    connected by links; its id is its smallest document id.  ``n_links``
    counts the different texts linked to this one, ``n_copies`` the rows with
    the same words, this one included.

    Words are compared in lower case without punctuation.  A text of fewer
    words than ``ngram`` is one n-gram; a text without words equals only the
    same text; null counts as empty.  Repeated rows and ids are copies like
    any others; a class without ids has a null id.
    """
    rows, classes = _classify(docs, threshold, ngram, trees, id_col, text_col)
    smallest = classes.groupBy("component").agg(F.min("first").alias("first")).select("component", F.col("first.id").alias("class_id"))
    named = classes.join(smallest, "component").select("key", "class_id", "n_links", "n_copies")
    return rows.join(named, "key").select(F.col("id").alias(id_col), "class_id", "n_links", "n_copies")


def keep_one_per_class(docs: DataFrame, threshold: float = 0.8, ngram: int = 5, trees: int = TREES,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each class the one with
    the smallest id stays, one without an id only if the class has no other,
    and of repeated rows one."""
    return on_numbered_columns(docs, functools.partial(_keep_one_per_class, threshold=threshold, ngram=ngram, trees=trees),
                               id_col=id_col, text_col=text_col)


def _keep_one_per_class(docs: DataFrame, threshold: float, ngram: int, trees: int, id_col: str, text_col: str) -> DataFrame:
    _, classes = _classify(docs, threshold, ngram, trees, id_col, text_col)
    first = classes.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.name").alias("_name"))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = []
            for a, b in blocks(batch.column(1)):
                texts = batch.column(1).slice(a, b - a)
                names.append(_row_names(_text_keys(texts, hashed_words(texts)), batch.column(0).slice(a, b - a)))
            names = np.concatenate(names) if names else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(names.view(np.int64))], [*batch.schema.names[2:], "_name"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    tagged = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), *docs.columns)
    schema = StructType([*docs.schema.fields, StructField("_name", LongType())])
    return tagged.mapInArrow(tag, schema).join(first, "_name").dropDuplicates(["_name"]).select(*docs.columns)
