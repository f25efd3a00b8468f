"""Token-id files: whole texts as Huffman-coded vocabulary ids.

Layout of a folder:

* ``codebook``: Parquet rows (id, length), the code length of every id that
  occurs, limited to ``MAX_BITS``.  Codes are canonical: in order of length,
  then id, each the next free number.
* ``texts``: Parquet rows in ascending order of ``shard``, then ``before``, the
  number of ids of the same shard before the row.  A row is an independent
  block: the id of its document, the number of ids, the codes as one bit string
  padded to a byte, and the bit offset of every ``STEP``-th id.

The offsets let a reader decode all stretches of all blocks of a batch at the
same time, one table lookup for each id, or start inside a long text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from hirelens.llm.runs import blocks, pretokens
from hirelens.llm.token_counts import (Vocabulary, has_special, load_vocabulary, merged_symbols, special_pattern,
                                       stretches)
from hirelens.session import materialise

MAX_BITS = 20
STEP = 256

#: Ids in one shard, about.
SHARD_IDS = 8_000_000


def encode_texts(texts: pa.StringArray, vocabulary: Vocabulary, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of all texts in blocks: the ids in a row, ``end_id`` after each
    text, and where each text begins (with the total).

    Each distinct pre-token of the texts is merged once; nothing is kept from
    one call to the next.  Strings that are tokens by themselves part what
    stands around them."""
    split = pretokens(texts, vocabulary.classes)
    flat, sizes = merged_symbols(split.distinct, vocabulary)
    starts = np.cumsum(sizes) - sizes
    special = has_special(texts, vocabulary)
    for a, b in blocks(texts):
        codes = split.codes[split.offsets[a]:split.offsets[b]]
        before = np.concatenate(([0], np.cumsum(sizes[codes])))
        lengths = np.diff(before[split.offsets[a:b + 1] - split.offsets[a]])
        ids = flat[stretches(starts[codes], sizes[codes])]
        if special[a:b].any():
            parts = np.split(ids, np.cumsum(lengths)[:-1])
            for row in np.flatnonzero(special[a:b]):
                parts[row] = _around_special(texts[int(a + row)].as_py(), vocabulary)
            lengths = np.array([len(p) for p in parts])
            ids = np.concatenate(parts)
        yield np.insert(ids, np.cumsum(lengths), end_id), np.concatenate(([0], np.cumsum(lengths + 1)))


def _around_special(text: str, vocabulary: Vocabulary) -> np.ndarray:
    """Ids of a text that holds strings of special tokens."""
    pattern = special_pattern(vocabulary)
    pieces, found = pa.array(pattern.split(text), pa.string()), [vocabulary.special[s] for s in pattern.findall(text)]
    blocks_ = [(ids, starts) for ids, starts in encode_texts(pieces, vocabulary, end_id=-1)]
    ids = np.concatenate([ids for ids, _ in blocks_])
    ids[np.flatnonzero(ids == -1)[:-1]] = found
    return ids[:-1]


def _binary(values: np.ndarray, byte_starts: np.ndarray) -> pa.BinaryArray:
    return pa.BinaryArray.from_buffers(pa.binary(), len(byte_starts) - 1,
                                       [None, pa.py_buffer(byte_starts.astype(np.int32)), pa.py_buffer(values)])


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Code length of each symbol that gives the fewest bits in all without a
    code over ``limit`` bits (package-merge).  ``counts`` are positive."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols don't fit codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    levels, items = [np.ones(n, bool)], leaves
    for _ in range(limit - 1):
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate((leaves, pairs))
        place = np.argsort(both, kind="stable")
        items = both[place]
        levels.append(place < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        used = int(is_leaf[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    result = np.empty(n, np.int64)
    result[order] = lengths
    return result


class Codebook:
    """Canonical codes of ids, and the table that decodes them."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.width = int(lengths.max(initial=1))
        room = np.int64(1) << (self.width - lengths)
        ends = np.cumsum(room)
        size = int(ids.max(initial=0)) + 1
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[ids] = (ends - room) >> (self.width - lengths)
        self.length[ids] = lengths
        self.symbol = np.repeat(ids, room).astype(np.uint32)
        self.bits = np.repeat(lengths, room).astype(np.uint8)

    def encode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bit strings of texts whose ids lie in a row: the bytes, where each
        text begins among them, and the bit offset of each id in its text."""
        lengths = self.length[ids]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        byte_starts = np.concatenate(([0], np.cumsum((np.diff(ends[starts]) + 7) // 8)))
        inside = ends[:-1] - np.repeat(ends[starts[:-1]], np.diff(starts))
        place = inside + np.repeat(byte_starts[:-1] * 8, np.diff(starts))
        word, over = place >> 6, (place & 63) + lengths - 64
        codes = self.code[ids]
        head = np.where(over > 0, codes >> np.maximum(over, 0).astype(np.uint64),
                        codes << np.maximum(-over, 0).astype(np.uint64))
        words = np.zeros(int(byte_starts[-1]) // 8 + 2, np.uint64)
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[firsts]] = np.bitwise_or.reduceat(head, firsts)
        split = np.flatnonzero(over > 0)
        words[word[split] + 1] |= codes[split] << (64 - over[split]).astype(np.uint64)
        return words.byteswap().view(np.uint8)[:int(byte_starts[-1])], byte_starts, inside

    def decode(self, data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ids of stretches that begin at the given bits and have the given
        numbers of ids, in a row.  All stretches advance together."""
        padded = np.concatenate((data, np.zeros(4, np.uint8))).astype(np.uint32)
        window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        order = np.argsort(-sizes, kind="stable")
        at, left = begins[order].astype(np.int64), sizes[order]
        target = (np.cumsum(sizes) - sizes)[order]
        result = np.empty(int(sizes.sum()), np.uint32)
        drop, mask = np.uint32(32 - self.width), np.uint32(7)
        going = np.searchsorted(-left, -np.arange(int(left.max(initial=0))), "left")
        for step, n in enumerate(going):
            now = at[:n]
            look = (window[now >> 3] << (now.astype(np.uint32) & mask)) >> drop
            result[target[:n] + step] = self.symbol[look]
            at[:n] += self.bits[look]
        return result


def _token_table(docs: DataFrame, vocabulary: Vocabulary, end_id: int, id_col: str, text_col: str,
                 order_by: list[str]) -> DataFrame:
    """(id, order0, ..., n, ids): each text's ids as little-endian unsigned
    integers of two bytes, or four where the vocabulary needs them."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = id_type(vocabulary.size, end_id)
    source = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(id_col).alias("id"),
                         *[F.col(name).alias(f"order{i}") for i, name in enumerate(order_by)])

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, kept = 0, batch.drop_columns(["text"])
            for ids, starts in encode_texts(batch.column(0), shared.value, end_id):
                n = len(starts) - 1
                yield pa.RecordBatch.from_arrays(
                    [*kept.slice(row, n).columns, pa.array(np.diff(starts), pa.int64()),
                     _binary(ids.astype(kind), starts * kind.itemsize)], [*kept.schema.names, "n", "ids"])
                row += n

    return source.mapInArrow(tokenise, StructType([*source.schema.fields[1:], StructField("n", LongType()),
                                                   StructField("ids", BinaryType())]))


def id_type(vocabulary_size: int, end_id: int) -> np.dtype:
    return np.dtype("<u2" if max(vocabulary_size, end_id + 1) <= 1 << 16 else "<u4")


def _id_counts(tokens: DataFrame, kind: np.dtype) -> DataFrame:
    """How often each id occurs; a task adds up its batches first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            column = batch.column(0)
            ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
            if len(column):
                found = np.bincount(np.frombuffer(memoryview(column.buffers()[2])[ends[0]:ends[-1]], kind))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[:len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", order_by: list[str] | None = None) -> None:
    """Write the ids of every text, ``end_id`` after each, under ``folder``.

    Texts lie in ascending order of their ids, or of the columns ``order_by``,
    nulls first.  Null texts count as empty and hold the end id alone.  Rows
    with equal ids all stay, next to each other, in order of their content.  An
    empty table gives an empty codebook and no texts.  The ids are written once
    before they are counted and coded, so that a lost executor costs no second
    pass over the texts.  The driver holds one count for each id of the
    vocabulary, nothing per document.
    """
    spark = docs.sparkSession
    vocabulary = load_vocabulary(tokenizer_file)
    kind = id_type(vocabulary.size, end_id)
    order_by = order_by or [id_col]
    tokens = materialise(_token_table(docs, vocabulary, end_id, id_col, text_col, order_by), "token-ids", compression="zstd")
    counts = _id_counts(tokens, kind).toPandas().sort_values("id")
    ids, n = counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    lengths = code_lengths(n)
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id bigint, length bigint").coalesce(1).write.parquet(
        f"{folder}/codebook")
    book = spark.sparkContext.broadcast((ids, lengths))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, shard, before = Codebook(*book.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in _row_blocks(batch.column(2)):
                column = batch.column(2).slice(a, b - a)
                ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
                flat = np.frombuffer(memoryview(column.buffers()[2])[ends[0]:ends[-1]], kind)
                starts = (ends - ends[0]).astype(np.int64) // kind.itemsize
                data, byte_starts, inside = codes.encode(flat, starts)
                marks = (np.diff(starts) - 1) // STEP
                first = np.cumsum(marks) - marks
                nth = np.arange(marks.sum()) - np.repeat(first, marks) + 1
                offsets = inside[np.repeat(starts[:-1], marks) + nth * STEP]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(np.full(b - a, shard, np.int32)),
                     pa.array(before + starts[:-1]), _binary(data, byte_starts),
                     pa.ListArray.from_arrays(np.concatenate((first, marks.sum(keepdims=True))).astype(np.int32),
                                              pa.array(offsets, pa.int32()))],
                    ["id", "n", "shard", "before", "bits", "offsets"])
                before += int(starts[-1])

    shards = max(1, math.ceil(int(n.sum()) / SHARD_IDS))
    order = [f"order{i}" for i in range(len(order_by))]
    placed = (tokens.withColumn("content", F.xxhash64("ids")).repartitionByRange(shards, *order, "content")
              .sortWithinPartitions(*order, "content"))
    id_name = tokens.schema["id"].dataType.simpleString()
    (placed.select("id", "n", "ids").mapInArrow(
        encode, f"id {id_name}, n bigint, shard int, before bigint, bits binary, offsets array<int>")
     .write.option("compression", "none").parquet(f"{folder}/texts"))


def _row_blocks(column: pa.BinaryArray, limit: int = 1 << 22) -> Iterator[tuple[int, int]]:
    return blocks(column, limit)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder of token files: (doc_id, start, n_tokens, ids_crc32).

    ``start`` is the number of ids of all documents before this one in the
    order of the files; ``ids_crc32`` is the CRC-32 of the document's ids as
    little-endian unsigned 32-bit integers."""
    decoded = decode_texts(spark, folder, with_ids=False)
    totals = spark.read.parquet(f"{folder}/texts").groupBy("shard").agg(F.sum("n").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return decoded.join(bases, "shard").select(
        F.col("id").alias("doc_id"), (F.col("base") + F.col("before")).alias("start"),
        F.col("n").alias("n_tokens"), "ids_crc32")


def decode_texts(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Rows (id, n, shard, before, ids_crc32) and, on demand, the ids."""
    rows = spark.read.parquet(f"{folder}/codebook").toPandas()
    book = spark.sparkContext.broadcast((rows["id"].to_numpy(np.int64), rows["length"].to_numpy(np.int64)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(*book.value)
        for batch in batches:
            for a, b in _row_blocks(batch.column(4), 1 << 21):
                part = batch.slice(a, b - a)
                bits, marks, sizes = part.column(4), part.column(5), part.column(1).to_numpy()
                ends = np.frombuffer(bits.buffers()[1], np.int32)[bits.offset:bits.offset + len(bits) + 1]
                data = np.frombuffer(memoryview(bits.buffers()[2])[ends[0]:ends[-1]], np.uint8)
                stretches = -(-sizes // STEP)
                first = np.cumsum(stretches) - stretches
                inside = np.zeros(int(stretches.sum()), np.int64)
                others = np.ones(len(inside), bool)
                others[first] = False
                inside[others] = marks.flatten().to_numpy(zero_copy_only=False)
                lengths = np.full(len(inside), STEP)
                lengths[first + stretches - 1] = sizes - (stretches - 1) * STEP
                ids = codes.decode(data, inside + np.repeat((ends[:-1] - ends[0]).astype(np.int64) * 8, stretches), lengths)
                starts = np.concatenate(([0], np.cumsum(sizes)))
                view = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(view[4 * x:4 * y]) for x, y in zip(starts[:-1], starts[1:])]
                columns = [*part.columns[:4], pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "shard", "before", "ids_crc32", "ids"][:len(columns)])

    texts = spark.read.parquet(f"{folder}/texts").select("id", "n", "shard", "before", "bits", "offsets")
    return texts.mapInArrow(decode, f"id {texts.schema['id'].dataType.simpleString()}, n bigint, shard int, before bigint, "
                            "ids_crc32 bigint" + ", ids array<int>" * with_ids)
