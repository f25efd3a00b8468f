"""Runnable text-analysis and matching jobs over the posting table.

Default arguments are example queries; callers pass their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import tokens as T
from hirelens.operators.dictionary import mine_dictionary
from hirelens.operators.matching import match_company, match_phrase, postings_of_query, score_bm25
from hirelens.operators.postings import analysed_texts, build_job_postings, forward_statistics
from hirelens.plans.common import documents, job_index, words
from hirelens.session import materialise, run_folder
from hirelens.sources.tables import read_jobs, read_table
from hirelens.sources.wordfiles import (load_dictionary, load_pools, load_stopwords,
                                        parse_synonyms)


def run_load_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_stopwords(read_table(spark, tables_dir, "stopword_lines"))


def run_load_synonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synonym rules; malformed lines are written to a quarantine folder."""
    rules, quarantine = parse_synonyms(read_table(spark, tables_dir, "synonym_rules"))
    quarantine.write.mode("errorifexists").parquet(
        f"{run_folder(spark, 'synonym-quarantine')}/lines")
    return rules


def run_load_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_dictionary(read_table(spark, tables_dir, "segment_words"))


def run_mine_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the Chinese company names are made of."""
    return mine_dictionary(read_jobs(spark, tables_dir), "company_name1",
                           load_dictionary(read_table(spark, tables_dir, "segment_words")))


def run_load_pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_pools(read_table(spark, tables_dir, "name_pools"))


def run_ngram_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.ngram_tokens(read_jobs(spark, tables_dir), ["job_id"], "company_name2")


def run_segment_coarse(spark: SparkSession, tables_dir: str) -> DataFrame:
    dictionary = load_dictionary(read_table(spark, tables_dir, "segment_words"))
    return T.segment_coarse(read_jobs(spark, tables_dir), ["job_id"], "company_name1", dictionary)


def run_segment_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    dictionary = load_dictionary(read_table(spark, tables_dir, "segment_words"))
    return T.segment_all(read_jobs(spark, tables_dir), ["job_id"], "company_name1", dictionary)


def run_drop_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    stopwords = load_stopwords(read_table(spark, tables_dir, "stopword_lines"))
    grams = T.ngram_tokens(read_jobs(spark, tables_dir), ["job_id"], "company_name2")
    return T.drop_stopwords(grams, stopwords).select("job_id", "term", "pos")


def run_apply_synonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    dictionary, stopwords, synonyms = words(spark, tables_dir)
    toks = T.segment_coarse(read_jobs(spark, tables_dir), ["job_id"], "company_name1", dictionary)
    return T.analyse(toks, stopwords, synonyms).select("job_id", "term", "pos")


def run_build_job_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, write and read back the job postings; statistics are written
    beside them."""
    index = job_index(spark, tables_dir)
    return index.postings.select("doc_id", "field", "term", "pos")


def run_term_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    forward = analysed_texts(documents(spark, tables_dir, with_categories=False), *words(spark, tables_dir))
    return forward_statistics(materialise(forward, "forward-index"))


def _phrase(spark: SparkSession, tables_dir: str, field: str, query: str) -> DataFrame:
    word_tables = words(spark, tables_dir)
    docs = documents(spark, tables_dir, with_categories=False)
    word = ["company_name1"] if field == "company_name1" else []
    ngram = ["company_name2"] if field == "company_name2" else []
    postings = build_job_postings(docs, *word_tables, word_fields=word, ngram_fields=ngram)
    asked, qt = postings_of_query(postings, query, word_tables, [field])
    return match_phrase(materialise(asked, "query-postings"), qt).select(F.col("doc_id").alias("job_id"), "freq")


def run_match_word_phrase(spark: SparkSession, tables_dir: str, query: str = "网络科技") -> DataFrame:
    return _phrase(spark, tables_dir, "company_name1", query)


def run_match_ngram_phrase(spark: SparkSession, tables_dir: str, query: str = "Networks") -> DataFrame:
    return _phrase(spark, tables_dir, "company_name2", query)


def run_score_bm25(spark: SparkSession, tables_dir: str, query: str = "网络") -> DataFrame:
    index = job_index(spark, tables_dir)
    asked, qt = postings_of_query(index.postings, query, words(spark, tables_dir))
    matches = match_phrase(asked.where(F.col("field") != "name"), qt, stats=index.stats)
    return score_bm25(matches, qt, index.stats).select(
        F.col("doc_id").alias("job_id"), "field", "score")


def run_match_company(spark: SparkSession, tables_dir: str, query: str = "网络") -> DataFrame:
    index = job_index(spark, tables_dir)
    asked, qt = postings_of_query(index.postings, query, words(spark, tables_dir))
    return match_company(asked, index.stats, qt).select(
        F.col("doc_id").alias("job_id"), "score")


# ------------------------------------------------------ reference SQL (DuckDB)
# Plain SQL statements of what the text jobs above return with their default
# arguments, over the tables registered as views under their names.  They
# are written independently of the DataFrame jobs (character tables and a
# recursive walk instead of array functions) so that the tests compare two
# different derivations of the same rules.

_TRIM = r"'^[\s\x{3000}]+|[\s\x{3000}]+$'"
_SIDE_TRIM = r"'^[ \t\x{3000}]+|[ \t\x{3000}]+$'"

#: Word-file tables as relations: stop terms, synonym rules, dictionary.
WORD_FILES_CTES = rf"""
stop AS (
  SELECT DISTINCT regexp_replace(line, {_TRIM}, '', 'g') AS term FROM stopword_lines
  WHERE regexp_replace(line, {_TRIM}, '', 'g') <> ''),
syn_parts AS (SELECT string_split(line, '=>') AS parts FROM synonym_rules),
syn_valid AS (
  SELECT regexp_replace(parts[2], {_SIDE_TRIM}, '', 'g') AS rhs,
         list_transform(string_split(parts[1], ','),
                        lambda s: regexp_replace(s, {_SIDE_TRIM}, '', 'g')) AS lhs
  FROM syn_parts WHERE len(parts) = 2),
syn AS (
  SELECT term, min(rhs) AS replacement FROM (
    SELECT unnest(lhs) AS term, rhs FROM syn_valid
    WHERE rhs <> '' AND NOT contains(rhs, ',') AND NOT list_contains(lhs, ''))
  GROUP BY term),
dict AS (
  SELECT DISTINCT lower(regexp_replace(term, {_TRIM}, '', 'g')) AS term FROM segment_words
  WHERE regexp_replace(term, {_TRIM}, '', 'g') <> ''),
dlen AS (SELECT DISTINCT length(term) AS len FROM dict)
"""


def segment_ctes(p: str, src: str) -> str:
    """CTEs ``{p}coarse`` and ``{p}all`` segmenting ``src(doc_id, field, text)``:
    characters of the lower-cased text, their pieces (Han runs, other
    letter/digit runs, separators) with offsets, the longest dictionary word
    at each Han offset, and the longest-match walk."""
    return rf"""
{p}ch AS (
  SELECT doc_id, field, i, c,
         CASE WHEN regexp_matches(c, '\p{{Han}}') THEN 'han'
              WHEN regexp_matches(c, '[\p{{L}}\p{{Nd}}]') THEN 'word' ELSE 'sep' END AS kind
  FROM (SELECT doc_id, field, i, substr(t, i + 1, 1) AS c
        FROM (SELECT doc_id, field, t, unnest(range(length(t))) AS i
              FROM (SELECT doc_id, field, lower(text) AS t FROM ({src}) s
                    WHERE text IS NOT NULL) a) b) x),
{p}brk AS (
  SELECT *, CASE WHEN kind IS DISTINCT FROM lag(kind) OVER
                 (PARTITION BY doc_id, field ORDER BY i) THEN 1 ELSE 0 END AS b
  FROM {p}ch),
{p}pj AS (SELECT *, sum(b) OVER (PARTITION BY doc_id, field ORDER BY i) AS pj FROM {p}brk),
{p}pieces AS (
  SELECT doc_id, field, pj, any_value(kind) AS kind, string_agg(c, '' ORDER BY i) AS piece,
         min(i) AS off, count(*) AS n
  FROM {p}pj GROUP BY doc_id, field, pj),
{p}off AS (
  SELECT doc_id, field, pj, piece, n, off, unnest(range(n)) AS i
  FROM {p}pieces WHERE kind = 'han'),
{p}words AS (
  SELECT o.doc_id, o.field, o.pj, o.i, o.off, l.len, substr(o.piece, o.i + 1, l.len) AS term
  FROM {p}off o JOIN dlen l ON o.i + l.len <= o.n
  JOIN dict d ON d.term = substr(o.piece, o.i + 1, l.len)),
{p}best AS (
  SELECT o.doc_id, o.field, o.pj, o.i, o.n, o.piece,
         greatest(coalesce(max(w.len), 1), 1) AS w
  FROM {p}off o LEFT JOIN {p}words w
    ON w.doc_id = o.doc_id AND w.field = o.field AND w.pj = o.pj AND w.i = o.i
  GROUP BY o.doc_id, o.field, o.pj, o.i, o.n, o.piece),
{p}walk AS (
  SELECT doc_id, field, pj, 0 AS i FROM {p}pieces WHERE kind = 'han'
  UNION ALL
  SELECT k.doc_id, k.field, k.pj, k.i + b.w
  FROM {p}walk k JOIN {p}best b
    ON b.doc_id = k.doc_id AND b.field = k.field AND b.pj = k.pj AND b.i = k.i
  WHERE k.i + b.w < b.n),
{p}coarse_raw AS (
  SELECT b.doc_id, b.field, b.pj, b.i, substr(b.piece, b.i + 1, b.w) AS term
  FROM {p}walk k JOIN {p}best b
    ON b.doc_id = k.doc_id AND b.field = k.field AND b.pj = k.pj AND b.i = k.i
  UNION ALL
  SELECT doc_id, field, pj, 0, piece FROM {p}pieces WHERE kind = 'word'),
{p}coarse AS (
  SELECT doc_id, field, term,
         CAST(row_number() OVER (PARTITION BY doc_id, field ORDER BY pj, i) - 1 AS INTEGER) AS pos
  FROM {p}coarse_raw),
{p}all_raw AS (
  SELECT doc_id, field, off + i AS start, len, term FROM {p}words
  UNION ALL
  SELECT o.doc_id, o.field, o.off + o.i, 1, substr(o.piece, o.i + 1, 1) FROM {p}off o
  WHERE NOT EXISTS (SELECT 1 FROM {p}words w
                    WHERE w.doc_id = o.doc_id AND w.field = o.field AND w.pj = o.pj
                      AND w.i <= o.i AND o.i < w.i + w.len)
  UNION ALL
  SELECT doc_id, field, off, n, piece FROM {p}pieces WHERE kind = 'word'),
{p}all AS (
  SELECT doc_id, field, term, CAST(start AS INTEGER) AS start,
         CAST(row_number() OVER (PARTITION BY doc_id, field ORDER BY start, len DESC) - 1
              AS INTEGER) AS pos
  FROM {p}all_raw)
"""


def ngram_ctes(p: str, src: str) -> str:
    """CTE ``{p}grams``: 2- and 3-grams inside letter/digit runs of
    ``src(doc_id, field, text)``, case kept, numbered across runs."""
    return rf"""
{p}runs AS (
  SELECT doc_id, field, generate_subscripts(rs, 1) AS ri, unnest(rs) AS run
  FROM (SELECT doc_id, field, regexp_extract_all(text, '[\p{{L}}\p{{Nd}}]+') AS rs
        FROM ({src}) s WHERE text IS NOT NULL) r),
{p}starts AS (SELECT doc_id, field, ri, run, unnest(range(length(run))) AS i FROM {p}runs),
{p}grams_raw AS (
  SELECT doc_id, field, ri, i, k, substr(run, i + 1, k) AS term
  FROM {p}starts, (VALUES (2), (3)) kk(k) WHERE i + k <= length(run)),
{p}grams AS (
  SELECT doc_id, field, term,
         CAST(row_number() OVER (PARTITION BY doc_id, field ORDER BY ri, i, k) - 1 AS INTEGER) AS pos
  FROM {p}grams_raw)
"""


def analysed_sql(tokens: str) -> str:
    """Stop words dropped (positions kept), then synonyms replaced once."""
    return f"""
SELECT t.doc_id, t.field, coalesce(s.replacement, t.term) AS term, t.pos
FROM {tokens} t LEFT JOIN syn s ON s.term = t.term
WHERE t.term NOT IN (SELECT term FROM stop)
"""


def _job_field(field: str) -> str:
    return f"SELECT job_id AS doc_id, '{field}' AS field, {field} AS text FROM jobs"


_WORD_SRC = f"{_job_field('name')} UNION ALL {_job_field('company_name1')}"

#: Positional postings of the three searchable job text fields, and their
#: statistics, as CTEs ``post`` and ``stats``.
JOB_POSTINGS_CTES = (
    WORD_FILES_CTES + ","
    + segment_ctes("w_", _WORD_SRC) + ","
    + ngram_ctes("g_", _job_field("company_name2")) + f""",
post AS (
  {analysed_sql("w_coarse")}
  UNION ALL
  {analysed_sql("g_grams")}),
doc_len AS (SELECT doc_id, field, count(*) AS dl FROM post GROUP BY doc_id, field),
field_stats AS (
  SELECT field, count(*) AS n_docs, avg(dl) AS avg_len FROM doc_len GROUP BY field),
stats AS (
  SELECT t.field, t.term, t.df, f.n_docs, f.avg_len
  FROM (SELECT field, term, count(DISTINCT doc_id) AS df FROM post GROUP BY field, term) t
  JOIN field_stats f USING (field))
""")


def _phrase_query_ctes(query: str, fields: list[str]) -> str:
    """CTEs ``qtok`` (the query analysed like each field), ``matches`` (phrase
    matches with freq and dl) and ``scored`` (BM25 per document and field)."""
    q = query.replace("'", "''")
    parts = []
    if "company_name1" in fields:
        parts.append(analysed_sql("q_coarse"))
    if "company_name2" in fields:
        parts.append(analysed_sql("q_grams"))
    qsrc = ("SELECT CAST(0 AS BIGINT) AS doc_id, f AS field, "
            f"'{q}' AS text FROM (VALUES ('company_name1'), ('company_name2')) v(f)")
    return (segment_ctes("q_", qsrc.replace("v(f)", "v(f) WHERE f = 'company_name1'")) + ","
            + ngram_ctes("q_", qsrc.replace("v(f)", "v(f) WHERE f = 'company_name2'")) + f""",
qtok AS ({" UNION ALL ".join(parts)}),
nq AS (SELECT field, count(*) AS n_q FROM qtok GROUP BY field),
offsets AS (
  SELECT po.doc_id, po.field, po.pos - q.pos AS s, count(*) AS n_hit
  FROM post po JOIN qtok q ON po.field = q.field AND po.term = q.term
  GROUP BY po.doc_id, po.field, po.pos - q.pos),
matches AS (
  SELECT o.doc_id, o.field, count(*) AS freq, any_value(l.dl) AS dl
  FROM offsets o JOIN nq USING (field) JOIN doc_len l USING (doc_id, field)
  WHERE o.n_hit = nq.n_q GROUP BY o.doc_id, o.field),
idf AS (
  SELECT q.field, sum(ln(1 + (coalesce(f.n_docs, 0) - coalesce(s.df, 0) + 0.5)
                            / (coalesce(s.df, 0) + 0.5))) AS idf_sum,
         any_value(f.avg_len) AS avg_len
  FROM qtok q LEFT JOIN stats s ON s.field = q.field AND s.term = q.term
  LEFT JOIN field_stats f ON f.field = q.field
  GROUP BY q.field),
scored AS (
  SELECT m.doc_id, m.field,
         i.idf_sum * m.freq * 2.2 / (m.freq + 1.2 * (0.25 + 0.75 * m.dl / i.avg_len)) AS score
  FROM matches m JOIN idf i USING (field))
""")


def select_with(ctes: str, body: str, recursive: bool = True) -> str:
    return f"WITH {'RECURSIVE ' if recursive else ''}{ctes}\n{body}"


def company_search_ctes(query: str, fields=("company_name1", "company_name2")) -> str:
    return JOB_POSTINGS_CTES + "," + _phrase_query_ctes(query, list(fields))


#: Distinct trimmed stop terms.
STOP_TERMS_SQL = select_with(WORD_FILES_CTES, "SELECT term FROM stop", recursive=False)

#: Valid synonym rules, one replacement per term.
SYNONYM_RULES_SQL = select_with(WORD_FILES_CTES, "SELECT term, replacement FROM syn",
                            recursive=False)

#: Distinct lower-cased dictionary words with their lengths.
DICTIONARY_SQL = select_with(WORD_FILES_CTES,
                         "SELECT term, CAST(length(term) AS INTEGER) AS length FROM dict",
                         recursive=False)

#: Name pools with each pool's size.
POOLS_SQL = """
SELECT pool, CAST(idx AS INTEGER) AS idx, value,
       CAST(count(*) OVER (PARTITION BY pool) AS INTEGER) AS pool_size
FROM name_pools
"""

#: Grams of the English company names.
COMPANY_GRAMS_SQL = select_with(ngram_ctes("g_", _job_field("company_name2")),
                            "SELECT doc_id AS job_id, term, pos FROM g_grams")

#: Grams of the English company names without stop words.
COMPANY_GRAMS_KEPT_SQL = select_with(
    WORD_FILES_CTES + "," + ngram_ctes("g_", _job_field("company_name2")),
    "SELECT doc_id AS job_id, term, pos FROM g_grams WHERE term NOT IN (SELECT term FROM stop)")

#: Longest-match segmentation of the Chinese company names.
COMPANY_WORDS_SQL = select_with(
    WORD_FILES_CTES + "," + segment_ctes("w_", _job_field("company_name1")),
    "SELECT doc_id AS job_id, term, pos FROM w_coarse")

#: Every dictionary word of the Chinese company names, overlaps included.
COMPANY_ALL_WORDS_SQL = select_with(
    WORD_FILES_CTES + "," + segment_ctes("w_", _job_field("company_name1")),
    "SELECT doc_id AS job_id, term, pos, start FROM w_all")

#: Segmented Chinese company names after stop words and synonyms.
COMPANY_WORDS_ANALYSED_SQL = select_with(
    WORD_FILES_CTES + "," + segment_ctes("w_", _job_field("company_name1")),
    f"SELECT doc_id AS job_id, term, pos FROM ({analysed_sql('w_coarse')}) a")

#: Positional postings of the job text fields.
JOB_POSTINGS_SQL = select_with(JOB_POSTINGS_CTES, "SELECT doc_id, field, term, pos FROM post")

#: Document frequencies and field lengths of the job postings.
TERM_STATISTICS_SQL = select_with(
    JOB_POSTINGS_CTES,
    "SELECT field, term, df, n_docs, CAST(avg_len AS DOUBLE) AS avg_len FROM stats")

#: Phrase matches of '网络科技' in the segmented Chinese company names.
WORD_PHRASE_SQL = select_with(
    JOB_POSTINGS_CTES + "," + _phrase_query_ctes("网络科技", ["company_name1"]),
    "SELECT doc_id AS job_id, CAST(freq AS INTEGER) AS freq FROM matches "
    "WHERE field = 'company_name1'")

#: Phrase matches of 'Networks' in the grams of the English company names.
GRAM_PHRASE_SQL = select_with(
    JOB_POSTINGS_CTES + "," + _phrase_query_ctes("Networks", ["company_name2"]),
    "SELECT doc_id AS job_id, CAST(freq AS INTEGER) AS freq FROM matches "
    "WHERE field = 'company_name2'")

#: BM25 score of '网络' per matching document and company field.
FIELD_SCORES_SQL = select_with(company_search_ctes("网络"),
                           "SELECT doc_id AS job_id, field, score FROM scored")

#: '网络' matched against either company field, field scores added.
COMPANY_SCORES_SQL = select_with(
    company_search_ctes("网络"),
    "SELECT doc_id AS job_id, sum(score) AS score FROM scored GROUP BY doc_id")

#: Words of two to six characters that hold together and stand free, out of
#: the distinct Han runs of the company names.
MINED_WORDS_SQL = r"""
WITH runs AS (SELECT DISTINCT unnest(regexp_extract_all(company_name1, '\p{Han}+')) AS run FROM jobs),
places AS (SELECT run, unnest(range(1, length(run) + 1)) AS i FROM runs),
occurrences AS (
  SELECT substr(run, i, n) AS term,
         CASE WHEN i > 1 THEN substr(run, i - 1, 1) ELSE 'edge' || run END AS before,
         CASE WHEN i + n <= length(run) THEN substr(run, i + n, 1) ELSE 'edge' || run END AS after
  FROM places, range(1, 7) AS sizes(n) WHERE i + n - 1 <= length(run)),
counts AS (SELECT term, count(*) AS n FROM occurrences GROUP BY term),
free AS (SELECT term, least(entropy(before), entropy(after)) * ln(2) AS freedom FROM occurrences GROUP BY term),
cohesive AS (
  SELECT w.term, w.n, min(w.n * (SELECT sum(length(run)) FROM runs) / (a.n::DOUBLE * b.n)) AS cohesion
  FROM counts w, range(1, 6) AS cuts(k)
  JOIN counts a ON a.term = substr(w.term, 1, k) JOIN counts b ON b.term = substr(w.term, k + 1)
  WHERE w.n >= 10 AND k < length(w.term) GROUP BY w.term, w.n)
SELECT term, n AS occurrences, cohesion, freedom,
       term IN (SELECT lower(regexp_replace(term, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g')) FROM segment_words) AS known
FROM cohesive JOIN free USING (term) WHERE cohesion >= 10 AND freedom >= 1
"""
