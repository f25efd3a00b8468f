"""Phrase matching and BM25 ranking over positional postings.

Queries arrive as a table ``(qkey, query)`` (one row for a single search, a
row per distinct query text for a batch).  They pass through the same
analysis chain as the indexed field, giving ``(qkey, field, term, p)``.
A document matches at offset ``s`` when every remaining query token
``(term, p)`` sits at position ``s + p``; ``freq`` counts matching offsets.

Every document field is searched where it lies: its terms meet the rarest token
of each query, and the map from position to term beside them tells at once
whether the other tokens follow.  Queries are the small side and are sent to
the documents, so matches are found and scored without moving any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.sizing import small_side
from hirelens.session import materialise
from hirelens.operators import tokens as T
from hirelens.operators.postings import (NGRAM_FIELDS, SEARCHED_FIELDS, WORD_FIELDS,
                                         forward_index)

#: BM25 parameters (the search engine defaults).
K1 = 1.2
B = 0.75


def query_tokens(queries: DataFrame, dictionary: DataFrame, stopwords: DataFrame,
                 synonyms: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """``(qkey, field, term, p)``: each query analysed like each field."""
    fields = SEARCHED_FIELDS if fields is None else fields
    q = queries.select("qkey", "query").where(F.col("query").isNotNull())
    parts = []
    for field in fields:
        if field in WORD_FIELDS:
            toks = T.segment_coarse(q, ["qkey"], "query", dictionary)
        elif field in NGRAM_FIELDS:
            toks = T.ngram_tokens(q, ["qkey"], "query")
        else:
            raise ValueError(f"field {field!r} is not indexed")
        parts.append(toks.select("qkey", F.lit(field).alias("field"), "term",
                                 F.col("pos").alias("p")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return T.analyse(out, stopwords, synonyms)


def postings_of_query(postings: DataFrame, query: str, words, fields: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The postings of the terms of one query text, and its tokens.

    The tokens are bounded by the length of the text: they are analysed once
    and kept as a small local table, and their terms are literals, so the scan
    skips the row groups of other terms.  Phrases are checked against these
    postings alone, not the forward index."""
    spark = postings.sparkSession
    analysed = query_tokens(spark.createDataFrame([(0, query)], "qkey long, query string"), *words, fields=fields)
    found = analysed.collect()
    return (postings.where(F.col("term").isin(sorted({r.term for r in found}))), spark.createDataFrame(found, analysed.schema))


def query_phrases(qtokens: DataFrame, dfs: DataFrame) -> DataFrame:
    """``(qkey, field, term, phrase, n_fields)``: each query's tokens in each
    field that has all of them, rarest first, at their distance ``off`` from
    the rarest, ``term``.  ``n_fields`` counts such fields of the query; ``dfs``
    has document frequencies ``(field, term, df)``."""
    tokens = (qtokens.select("qkey", "field", "term", "p").join(dfs.select("field", "term", "df"), ["field", "term"], "left")
              .withColumn("df", F.coalesce("df", F.lit(0))))
    phrases = (tokens.groupBy("qkey", "field")
               .agg(F.min("df").alias("min_df"), F.sort_array(F.collect_list(F.struct("df", "p", "term"))).alias("t"))
               .where(F.col("min_df") > 0))
    first = F.col("t")[0]
    return materialise(phrases.select(
        "qkey", "field", first["term"].alias("term"),
        F.transform("t", lambda q: F.struct((q["p"] - first["p"]).alias("off"), q["term"].alias("term"))).alias("phrase"),
        F.count(F.lit(1)).over(Window.partitionBy("qkey")).alias("n_fields")), "phrase-queries")


def phrase_count(tokens: str = "tokens", phrase: str = "phrase") -> Column:
    """At how many offsets of a position map a phrase of :func:`query_phrases` stands."""
    term = F.col(phrase)[0]["term"]

    def stands(entry: Column) -> Column:
        return (entry["value"] == term) & F.forall(phrase, lambda q: F.coalesce(
            F.try_element_at(tokens, entry["key"] + q["off"]) == q["term"], F.lit(False)))

    return F.size(F.filter(F.map_entries(tokens), stands))


def match_phrase(postings: DataFrame, qtokens: DataFrame, forward: DataFrame | None = None,
                 stats: DataFrame | None = None) -> DataFrame:
    """``(qkey, field, doc_id, freq, dl, n_fields)`` for documents containing
    the phrase, and further columns of ``forward``.  A query whose tokens all
    dropped out matches nothing.

    A document is a candidate for the queries whose rarest token it holds, so
    the work is bounded by the document frequencies of those, not by the most
    common term of any query.  ``stats`` supplies document frequencies
    (computed from the postings for the query terms otherwise); ``forward`` is
    built from the postings when not given.
    """
    dfs = stats
    if dfs is None:
        dfs = (postings.select("field", "term", "doc_id")
               .join(qtokens.select("field", "term").distinct(), ["field", "term"], "left_semi")
               .groupBy("field", "term").agg(F.count_distinct("doc_id").alias("df")))
    texts = forward if forward is not None else forward_index(postings)
    carried = [c for c in texts.columns if c not in ("doc_id", "field", "tokens", "dl")]
    held = texts.select("*", F.explode(F.array_distinct(F.map_values("tokens"))).alias("term"))
    # As a list of one or none, so that the phrase is checked once, not by a filter too.
    freq = F.explode(F.filter(F.array(phrase_count()), lambda n: n > 0))
    return (held.join(small_side(query_phrases(qtokens, dfs)), ["field", "term"])
            .select("qkey", "field", "doc_id", freq.alias("freq"), "dl", "n_fields", *carried))


def query_idf(qtokens: DataFrame, stats: DataFrame) -> DataFrame:
    """``(qkey, field, idf_sum)``: the sum of idf over the remaining query
    tokens (a repeated term counts once per position)."""
    fields = stats.select("field", "n_docs", "avg_len").distinct()
    joined = (qtokens.join(stats.select("field", "term", "df"), ["field", "term"], "left")
              .join(F.broadcast(fields), "field", "left"))
    n = F.coalesce(F.col("n_docs"), F.lit(0)).cast("double")
    df = F.coalesce(F.col("df"), F.lit(0)).cast("double")
    idf = F.log(F.lit(1.0) + (n - df + 0.5) / (df + 0.5))
    return (joined.groupBy("qkey", "field")
            .agg(F.sum(idf).alias("idf_sum"), F.first("avg_len", ignorenulls=True).alias("avg_len")))


def score_bm25(matches: DataFrame, qtokens: DataFrame, stats: DataFrame) -> DataFrame:
    """``(qkey, doc_id, field, score)`` for each phrase match, and further
    columns of ``matches``."""
    idf = small_side(materialise(query_idf(qtokens, stats), "query-weights"))
    f = F.col("freq").cast("double")
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / F.col("avg_len"))
    score = F.col("idf_sum") * f * F.lit(K1 + 1) / (f + norm)
    carried = [c for c in matches.columns if c not in ("qkey", "doc_id", "field", "freq", "dl")]
    return (matches.join(idf, ["qkey", "field"])
            .select("qkey", "doc_id", "field", score.alias("score"), *carried))


def match_company(index_postings: DataFrame, stats: DataFrame, qtokens: DataFrame,
                  forward: DataFrame | None = None) -> DataFrame:
    """``(qkey, doc_id, score)``: documents whose company_name1 or
    company_name2 holds the phrase, with the field scores added, and further
    columns of ``forward``, which are the same for all fields of a document.

    Only queries that can match in several fields have scores to add up; the
    matches of the others stay where they are."""
    searched = F.col("field").isin(SEARCHED_FIELDS)
    matches = match_phrase(index_postings.where(searched), qtokens, None if forward is None else forward.where(searched), stats)
    scored = score_bm25(matches, qtokens, stats)
    carried = [c for c in scored.columns if c not in ("qkey", "doc_id", "field", "score", "n_fields")]
    added = (scored.where(F.col("n_fields") > 1).groupBy("qkey", "doc_id")
             .agg(F.sum("score").alias("score"), *[F.first(c).alias(c) for c in carried]))
    return scored.where(F.col("n_fields") == 1).select("qkey", "doc_id", "score", *carried).unionByName(added)
