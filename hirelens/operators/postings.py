"""Positional postings, term statistics and the search index tables.

The job index has four tables:

* ``documents``: one row per posting (see :mod:`hirelens.operators.documents`);
* ``postings``: ``(doc_id, field, term, pos, dl)``, one row per remaining
  token, where ``dl`` is the document's token count in that field, stored
  with every posting so ranking needs no join to a length table;
* ``stats``: ``(field, term, df, n_docs, avg_len)`` over the whole posting set;
* ``forward``: ``(doc_id, field, tokens, dl)``, one row per document field
  with a map from position to term, used to verify phrase candidates
  without another pass over the postings.

Postings are written where their documents are, in runs sorted by ``(term,
field)``: a search for a few terms reads only the Parquet pages whose min/max
statistics cover them.  A run has a bounded number of postings, so writing
them moves no row between tasks and needs no disk for sorting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.text import ngrams
from hirelens.operators import tokens as T
from hirelens.session import materialise

#: Fields indexed with dictionary segmentation.
WORD_FIELDS = ["name", "company_name1"]
#: Fields indexed with 2-3 character grams (case kept).
NGRAM_FIELDS = ["company_name2"]
#: Fields a text query searches; ``name`` is indexed but never searched.
SEARCHED_FIELDS = ["company_name1", "company_name2"]
#: Most synonym rules that an expression holds.
LISTED_RULES = 1000
#: Postings that are sorted together in memory.
RUN_POSTINGS = 1_000_000
#: How postings are sorted.
TERM_ORDER = ["field", "term", "doc_id", "pos"]


def field_texts(docs: DataFrame, fields: list[str], id_col: str = "job_id") -> DataFrame:
    """Unpivot text columns to ``(doc_id, field, text)``, dropping nulls."""
    return (docs.select(F.col(id_col).alias("doc_id"), *fields)
            .unpivot("doc_id", fields, "field", "text")
            .where(F.col("text").isNotNull()))


def raw_tokens(docs: DataFrame, dictionary: DataFrame, word_fields=None,
               ngram_fields=None) -> DataFrame:
    """Tokens with positions before stop words and synonyms."""
    word_fields = WORD_FIELDS if word_fields is None else word_fields
    ngram_fields = NGRAM_FIELDS if ngram_fields is None else ngram_fields
    parts = []
    if word_fields:
        parts.append(T.segment_coarse(field_texts(docs, word_fields), ["doc_id", "field"],
                                      "text", dictionary))
    if ngram_fields:
        parts.append(T.ngram_tokens(field_texts(docs, ngram_fields), ["doc_id", "field"], "text"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _remaining(terms: Column, stop: list[str], rules: dict[str, str]) -> Column:
    """Map from position to term: what stop words leave, after synonyms."""
    def kept(term: Column) -> Column:
        found = F.when(term.isin(stop), F.lit(None).cast("string"))
        if rules:
            known = F.create_map(*[F.lit(text) for rule in rules.items() for text in rule])
            found = found.when(term.isin(list(rules)), F.try_element_at(known, term))
        return found.otherwise(term)

    placed = F.transform(terms, lambda term, pos: F.struct(pos.alias("pos"), kept(term).alias("term")))
    return F.map_from_entries(F.filter(placed, lambda t: t["term"].isNotNull()))


def analysed_texts(docs: DataFrame, dictionary: DataFrame, stopwords: DataFrame, synonyms: DataFrame,
                   word_fields=None, ngram_fields=None) -> DataFrame:
    """The forward index ``(doc_id, field, tokens, dl)`` of the searchable
    job text fields.

    Each text is analysed where it is and no row moves, unless a word list is
    too long for expressions; then tokens are joined with it and gathered."""
    word_fields = WORD_FIELDS if word_fields is None else word_fields
    ngram_fields = NGRAM_FIELDS if ngram_fields is None else ngram_fields
    pattern = T.word_pattern(dictionary) if word_fields else ""
    stop, rules = T.listed(stopwords.select("term")), T.listed(synonyms.select("term", "replacement"), LISTED_RULES)
    if pattern is None or stop is None or rules is None:
        return forward_index(T.analyse(raw_tokens(docs, dictionary, word_fields, ngram_fields), stopwords, synonyms))
    terms = {field: F.regexp_extract_all(F.lower(field), F.lit(pattern), 1) for field in word_fields}
    terms |= {field: ngrams(F.col(field)) for field in ngram_fields}
    stop, rules = sorted({row.term for row in stop}), {row.term: row.replacement for row in rules}
    entries = [F.struct(F.lit(field).alias("field"), _remaining(found, stop, rules).alias("tokens"))
               for field, found in terms.items()]
    return (docs.select(F.col("job_id").alias("doc_id"), F.inline(F.array(*entries)))
            .where(F.size("tokens") > 0).withColumn("dl", F.size("tokens")))


def listed_postings(forward: DataFrame) -> DataFrame:
    """``(doc_id, field, term, pos, dl)``: the postings of a forward index."""
    return forward.select("doc_id", "field", F.explode("tokens").alias("pos", "term"), "dl").select(
        "doc_id", "field", "term", "pos", "dl")


def build_job_postings(docs: DataFrame, dictionary: DataFrame, stopwords: DataFrame,
                       synonyms: DataFrame, word_fields=None, ngram_fields=None) -> DataFrame:
    """``(doc_id, field, term, pos, dl)`` for the searchable job text fields."""
    return listed_postings(analysed_texts(docs, dictionary, stopwords, synonyms, word_fields, ngram_fields))


def with_field_lengths(postings: DataFrame) -> DataFrame:
    """Add ``dl``, the number of postings of the same (doc_id, field).

    A window keyed on the document: each group is one document's field, a
    handful of rows."""
    w = Window.partitionBy("doc_id", "field")
    return postings.withColumn("dl", F.count(F.lit(1)).over(w).cast("int"))


def term_statistics(postings: DataFrame) -> DataFrame:
    """``(field, term, df, n_docs, avg_len)`` over all postings.

    Document frequency is a count of distinct documents per (field, term),
    computed as a two-level aggregation so hot terms combine map-side.
    """
    per_doc = postings.select("field", "term", "doc_id").distinct()
    df = per_doc.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    lengths = postings.groupBy("field", "doc_id").agg(F.count(F.lit(1)).alias("dl"))
    return _with_lengths(df, lengths)


def forward_statistics(forward: DataFrame) -> DataFrame:
    """:func:`term_statistics` of the documents of a forward index.  Each row
    is one document's field, so terms are counted before any shuffle."""
    terms = forward.select("field", F.explode(F.array_distinct(F.map_values("tokens"))).alias("term"))
    return _with_lengths(terms.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df")), forward)


def _with_lengths(df: DataFrame, lengths: DataFrame) -> DataFrame:
    per_field = lengths.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg("dl").cast("double").alias("avg_len"))
    return (df.join(F.broadcast(per_field), "field")
            .select("field", "term", F.col("df").cast("long"),
                    F.col("n_docs").cast("long"), "avg_len"))


def field_lengths(stats: DataFrame) -> DataFrame:
    """``(field, n_docs, avg_len)``: one row for each text field."""
    return stats.groupBy("field").agg(F.first("n_docs").alias("n_docs"), F.first("avg_len").alias("avg_len"))


def moved_lengths(lengths: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Field lengths after replacing the texts ``removed`` by ``added``, both
    rows of a forward index.  The total length of a field, ``n_docs *
    avg_len``, is an integer and recovered exactly.  A field without documents
    keeps a row of 0."""
    sizes = [texts.select("field", F.lit(sign).cast("long").alias("_docs"), (F.col("dl") * sign).cast("long").alias("_len"))
             for texts, sign in ((removed, -1), (added, 1))]
    moves = sizes[0].unionByName(sizes[1]).groupBy("field").agg(F.sum("_docs").alias("_docs"), F.sum("_len").alias("_len"))
    n_docs = F.coalesce("n_docs", F.lit(0)) + F.coalesce("_docs", F.lit(0))
    total = F.coalesce(F.round(F.col("n_docs") * F.col("avg_len")), F.lit(0)).cast("long") + F.coalesce("_len", F.lit(0))
    return (lengths.join(moves, "field", "full_outer")
            .select("field", n_docs.cast("long").alias("n_docs"), total.alias("_total"))
            .select("field", "n_docs", F.when(F.col("n_docs") > 0, F.col("_total") / F.col("n_docs"))
                    .otherwise(0.0).cast("double").alias("avg_len")))


def moved_terms(stats: DataFrame, removed: DataFrame, added: DataFrame, every: bool = True) -> DataFrame:
    """``(field, term, df)`` after replacing the texts ``removed`` by ``added``,
    both rows of a forward index; 0 for terms that no document holds any more.
    Without ``every``, only the terms that these texts hold."""
    held = [texts.select("field", F.explode(F.array_distinct(F.map_values("tokens"))).alias("term"), F.lit(sign).alias("_n"))
            for texts, sign in ((removed, -1), (added, 1))]
    moves = held[0].unionByName(held[1]).groupBy("field", "term").agg(F.sum("_n").alias("_n"))
    return (stats.select("field", "term", "df").join(moves, ["field", "term"], "full_outer" if every else "right")
            .select("field", "term", (F.coalesce("df", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("long").alias("df")))


def updated_statistics(stats: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Term statistics after replacing the postings ``removed`` by ``added``,
    from deltas instead of a pass over all postings.

    Terms whose frequency falls to zero disappear; so does a field with no
    documents left.  The result equals :func:`term_statistics` over the
    updated postings.
    """
    removed, added = forward_index(removed), forward_index(added)
    lengths = moved_lengths(field_lengths(stats), removed, added)
    return (moved_terms(stats, removed, added).where(F.col("df") > 0).join(F.broadcast(lengths), "field")
            .select("field", "term", "df", "n_docs", "avg_len"))


def forward_index(postings: DataFrame) -> DataFrame:
    """``(doc_id, field, tokens, dl)``: each document field's remaining
    tokens as a map from position to term, and their count, which is taken
    from the postings if they carry it, as they may be those of a few terms.

    One aggregation keyed on the document; a group is one document's field,
    at most a few hundred tokens."""
    length = F.first("dl") if "dl" in postings.columns else F.count(F.lit(1))
    return (postings.groupBy("doc_id", "field")
            .agg(F.map_from_entries(F.collect_list(F.struct("pos", "term"))).alias("tokens"),
                 length.cast("int").alias("dl")))


@dataclass
class JobIndex:
    """The tables a search reads."""

    documents: DataFrame
    postings: DataFrame
    stats: DataFrame
    forward: DataFrame


def build_job_index(documents: DataFrame, dictionary: DataFrame, stopwords: DataFrame,
                    synonyms: DataFrame) -> JobIndex:
    """Lazily defined index tables over ``documents``."""
    forward = analysed_texts(documents, dictionary, stopwords, synonyms)
    return JobIndex(documents, listed_postings(forward), forward_statistics(forward), forward)


def in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows sorted over files by ``keys``.

    They are written first, so that the sampling of the range partitioner
    reads files and does not analyse the text again."""
    return materialise(rows, "unsorted-postings").repartitionByRange(*keys).sortWithinPartitions(*keys)


def sorted_postings(forward: DataFrame, run: int = RUN_POSTINGS) -> DataFrame:
    """The postings of a written forward index, in runs of about ``run`` that
    are sorted by term, field and the order of the texts."""
    def inverted(texts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(texts).combine_chunks()
        tokens = table["tokens"].combine_chunks()
        text = np.repeat(np.arange(table.num_rows), np.diff(tokens.offsets.to_numpy()))
        terms, fields = tokens.items.dictionary_encode(), table["field"].combine_chunks().dictionary_encode()

        def places(words: pa.DictionaryArray) -> np.ndarray:
            rank = np.empty(len(words.dictionary), np.int64)
            rank[pc.sort_indices(words.dictionary).to_numpy()] = np.arange(len(rank))
            return rank[words.indices.to_numpy()]

        order = np.argsort(places(terms) * len(fields.dictionary) + places(fields)[text], kind="stable")
        of_text = table.select(["doc_id", "field", "dl"]).take(pa.array(text[order]))
        columns = {"doc_id": of_text["doc_id"], "field": of_text["field"], "term": tokens.items.take(pa.array(order)),
                   "pos": tokens.keys.take(pa.array(order)), "dl": of_text["dl"]}
        yield from pa.table(columns).to_batches(max_chunksize=50_000)

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch["tokens"].items)
            if n >= run:
                yield from inverted(held)
                held, n = [], 0
        if n:
            yield from inverted(held)

    return forward.select("doc_id", "field", "tokens", "dl").mapInArrow(invert, listed_postings(forward).schema)


def index_parts(documents: DataFrame, dictionary: DataFrame, stopwords: DataFrame,
                synonyms: DataFrame) -> dict:
    """The index tables as steps, in writing order: each step builds its
    table from the tables already written (documents, then the forward index
    from the written documents, then postings and statistics from the written
    forward index), so text is analysed once and only the documents are
    shuffled.  Each table is laid out for its lookups: documents
    range-partitioned and sorted by job_id, which the forward index keeps;
    postings sorted by term in runs of documents, so a lookup skips the pages
    of other terms and a frequent term spans all files."""
    return {
        "documents": lambda w: (documents.repartitionByRange("job_id")
                                .sortWithinPartitions("job_id")),
        "forward": lambda w: analysed_texts(w["documents"], dictionary, stopwords, synonyms),
        "postings": lambda w: sorted_postings(w["forward"]),
        "stats": lambda w: forward_statistics(w["forward"]),
    }


def write_job_index(documents: DataFrame, dictionary: DataFrame, stopwords: DataFrame,
                    synonyms: DataFrame, folder: str) -> JobIndex:
    """Write the index tables under ``folder`` and return readers of them."""
    spark = documents.sparkSession
    written: dict[str, DataFrame] = {}
    for part, make in index_parts(documents, dictionary, stopwords, synonyms).items():
        make(written).write.mode("errorifexists").parquet(f"{folder}/{part}")
        written[part] = spark.read.parquet(f"{folder}/{part}")
    return JobIndex(**written)


# ---------------------------------------------------------------- suggestions

#: Analysis variants of every suggestion text field.
VARIANTS = ["keyword", "full_text", "edge", "edge_w_space"]


def suggestion_fields(suggestions: DataFrame) -> list[str]:
    """The ``searchtext_*`` columns, however many there are."""
    return sorted(c for c in suggestions.columns if c.startswith("searchtext_"))


def suggestion_texts(suggestions: DataFrame) -> DataFrame:
    fields = suggestion_fields(suggestions)
    return (suggestions.select("suggestion_id", *fields)
            .unpivot("suggestion_id", fields, "field", "text")
            .where(F.col("text").isNotNull()))


def build_suggestion_postings(suggestions: DataFrame) -> DataFrame:
    """``(suggestion_id, field, variant, term, tf)`` for the four variants:
    raw text, folded words, folded word prefixes, folded text prefixes."""
    texts = suggestion_texts(suggestions)
    keys = ["suggestion_id", "field"]
    keyword = texts.select(*keys, F.lit("keyword").alias("variant"),
                           F.col("text").alias("term"), F.lit(1).alias("tf")).distinct()
    words = (T.word_tokens(texts, keys, "text")
             .groupBy(*keys, "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))
             .select(*keys, F.lit("full_text").alias("variant"), "term", "tf"))
    edge = T.word_prefix_tokens(texts, keys, "text").select(
        *keys, F.lit("edge").alias("variant"), "term", F.lit(1).alias("tf"))
    edge_space = T.text_prefix_tokens(texts, keys, "text").select(
        *keys, F.lit("edge_w_space").alias("variant"), "term", F.lit(1).alias("tf"))
    return (keyword.unionByName(words).unionByName(edge).unionByName(edge_space)
            .select("suggestion_id", "field", "variant", "term", F.col("tf").cast("int")))


def write_suggestion_postings(postings: DataFrame, path: str) -> DataFrame:
    """Write suggestion postings sorted by term and suggestion, so that a
    frequent prefix spans several files, and read them back."""
    (in_order(postings, "variant", "term", "suggestion_id")
     .write.mode("errorifexists").parquet(path))
    return postings.sparkSession.read.parquet(path)
