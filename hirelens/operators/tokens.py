"""Text analysers as corpus jobs: ``(keys..., text)`` to ``(keys..., term, pos)``.

Positions count from 0 and are assigned before any token is dropped, so
stop-word removal leaves gaps that phrase matching relies on.

Dictionary segmentation is the one analyser that needs a lookup table.  A
dictionary of usual size becomes one regular expression, which cuts each text
where it is.  A larger one is joined: explode the candidate substrings of each
Han run (bounded by the longest dictionary word), semi-join them with the
dictionary (broadcast when its checked size allows, a shuffle join otherwise),
then bring each text's few matches back to it with one shuffle keyed on the
text's key and resolve the longest-match walk with array functions.  The large
candidate intermediate is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.sizing import small_side
from hirelens.functions.text import (HAN_CHAR, fold, longest_words, ngrams, pieces_with_offsets, prefixes,
                                     standard_words, word_prefixes)

#: Most words of a list that expressions hold; longer lists are joined.
LISTED_WORDS = 20_000

MATCH_TYPE = "struct<pi:int,i:int,n:int>"


def _keys(key_cols: list[str]) -> list[Column]:
    return [F.col(k) for k in key_cols]


def ngram_tokens(df: DataFrame, key_cols: list[str], text_col: str,
                 low: int = 2, high: int = 3) -> DataFrame:
    """2- and 3-grams inside letter/digit runs, case kept, with positions."""
    return df.select(*_keys(key_cols), F.posexplode(ngrams(F.col(text_col), low, high))
                     .alias("pos", "term")).select(*key_cols, "term", F.col("pos").cast("int"))


def listed(words: DataFrame, most: int = LISTED_WORDS) -> list | None:
    """The rows of a word list, or None if it is too long for an expression."""
    rows = words.limit(most + 1).collect()
    return rows if len(rows) <= most else None


def word_pattern(dictionary: DataFrame) -> str | None:
    """The pattern that cuts lower-cased text as :func:`segment_coarse` does,
    or None if the dictionary is too large for one."""
    han = dictionary.where(F.col("term").rlike(rf"^{HAN_CHAR}{{2,}}\z")).select("term").distinct()
    rows = listed(han)
    return None if rows is None else longest_words([row.term for row in rows])


def _max_word_length(dictionary: DataFrame) -> int:
    value = dictionary.agg(F.max(F.length("term"))).first()[0]
    return int(value or 0)


def _dictionary_matches(texts: DataFrame, key_cols: list[str], dictionary: DataFrame,
                        min_len: int) -> DataFrame:
    """``(keys..., m)`` with ``m = (pi, i, n)``: the dictionary word of ``n``
    characters at offset ``i`` of Han piece ``pi`` of the lower-cased text."""
    max_len = _max_word_length(dictionary)
    if max_len < min_len:
        return texts.select(*_keys(key_cols), F.lit(None).cast(MATCH_TYPE).alias("m")).where(F.lit(False))
    han = (texts.select(*_keys(key_cols),
                        F.posexplode(pieces_with_offsets(F.lower("_text"))).alias("pi", "p"))
           .where(F.col("p.kind") == "han")
           .select(*key_cols, "pi", F.col("p.piece").alias("piece")))
    length = F.length("piece")

    def at_offset(i: Column) -> Column:
        top = F.least(F.lit(max_len), length - i)
        return F.when(top >= min_len, F.transform(
            F.sequence(F.lit(min_len), top),
            lambda n: F.struct(i.alias("i"), n.alias("n"),
                               F.substring("piece", i + 1, n).alias("sub")))
        ).otherwise(F.array().cast("array<struct<i:int,n:int,sub:string>>"))

    cands = han.select(*key_cols, "pi", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(0), length - 1), at_offset))).alias("c"))
    words = small_side(dictionary.select(F.col("term").alias("sub")).distinct())
    hits = cands.select(*key_cols, "pi", "c.i", "c.n", "c.sub").join(words, "sub", "left_semi")
    return hits.select(*key_cols, F.struct(F.col("pi").cast("int").alias("pi"),
                                           F.col("i").cast("int").alias("i"),
                                           F.col("n").cast("int").alias("n")).alias("m"))


def _texts_with_matches(df: DataFrame, key_cols: list[str], text_col: str,
                        dictionary: DataFrame, min_len: int) -> DataFrame:
    """Each non-null text with the array ``ms`` of its dictionary matches,
    gathered with a single shuffle keyed on the text's key."""
    texts = df.select(*_keys(key_cols), F.col(text_col).alias("_text")).where(
        F.col("_text").isNotNull())
    matches = _dictionary_matches(texts, key_cols, dictionary, min_len)
    both = texts.withColumn("m", F.lit(None).cast(MATCH_TYPE)).unionByName(
        matches.withColumn("_text", F.lit(None).cast("string")))
    return (both.groupBy(*key_cols)
            .agg(F.first("_text", ignorenulls=True).alias("_text"),
                 F.collect_list("m").alias("ms")))


def _longest_walk(piece: Column, ms: Column, pi: Column) -> Column:
    """Forward longest-match walk over one Han piece: at each offset take
    the longest matched word (at least one character) and skip past it."""
    mine = F.filter(ms, lambda m: m["pi"] == pi)
    length = F.length(piece)

    def best(i: Column) -> Column:
        return F.coalesce(F.array_max(F.transform(F.filter(mine, lambda m: m["i"] == i),
                                                  lambda m: m["n"])), F.lit(1))

    init = F.struct(F.lit(0).alias("nxt"), F.array().cast("array<string>").alias("toks"))

    def step(acc: Column, i: Column) -> Column:
        n = best(i)
        return F.when(i == acc["nxt"], F.struct(
            (i + n).alias("nxt"),
            F.array_append(acc["toks"], F.substring(piece, i + 1, n)).alias("toks"))
        ).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(0), length - 1), init, step, lambda acc: acc["toks"])


def segment_coarse(df: DataFrame, key_cols: list[str], text_col: str,
                   dictionary: DataFrame) -> DataFrame:
    """Non-overlapping longest-match segmentation of lower-cased text.

    Han runs are cut into the longest dictionary word at each offset (one
    character when none starts there); other letter/digit runs are one token
    each; everything else takes no position.
    """
    pattern = word_pattern(dictionary)
    if pattern is not None:
        terms = F.regexp_extract_all(F.lower(text_col), F.lit(pattern), 1)
        return df.select(*_keys(key_cols), F.posexplode(terms).alias("pos", "term")).select(*key_cols, "term", "pos")
    grouped = _texts_with_matches(df, key_cols, text_col, dictionary, min_len=2)
    pieces = pieces_with_offsets(F.lower("_text"))
    tokens = F.flatten(F.transform(
        pieces,
        lambda p, pi: F.when(p["kind"] == "han", _longest_walk(p["piece"], F.col("ms"), pi))
        .when(p["kind"] == "word", F.array(p["piece"]))
        .otherwise(F.array().cast("array<string>"))))
    return (grouped.select(*_keys(key_cols), F.posexplode(tokens).alias("pos", "term"))
            .select(*key_cols, "term", F.col("pos").cast("int")))


def segment_all(df: DataFrame, key_cols: list[str], text_col: str,
                dictionary: DataFrame) -> DataFrame:
    """Every dictionary word inside Han runs, overlaps included, plus each
    Han character no emitted word covers, plus other runs whole.

    ``start`` is the code-point offset in the lower-cased text; tokens are
    numbered by start, longer first.
    """
    grouped = _texts_with_matches(df, key_cols, text_col, dictionary, min_len=1)
    entry = "struct<start:int,neg:int,term:string>"

    def han_tokens(p: Column, pi: Column) -> Column:
        mine = F.filter(F.col("ms"), lambda m: m["pi"] == pi)
        words = F.transform(mine, lambda m: F.struct(
            (p["off"] + m["i"]).alias("start"), (-m["n"]).alias("neg"),
            F.substring(p["piece"], m["i"] + 1, m["n"]).alias("term")))
        singles = F.transform(
            F.filter(F.sequence(F.lit(0), F.length(p["piece"]) - 1),
                     lambda j: ~F.exists(mine, lambda m: (m["i"] <= j) & (j < m["i"] + m["n"]))),
            lambda j: F.struct((p["off"] + j).alias("start"), F.lit(-1).alias("neg"),
                               F.substring(p["piece"], j + 1, 1).alias("term")))
        return F.concat(words, singles)

    tokens = F.flatten(F.transform(
        pieces_with_offsets(F.lower("_text")),
        lambda p, pi: F.when(p["kind"] == "han", han_tokens(p, pi))
        .when(p["kind"] == "word", F.array(F.struct(
            p["off"].alias("start"), (-F.length(p["piece"])).alias("neg"),
            p["piece"].alias("term"))))
        .otherwise(F.array().cast(f"array<{entry}>"))))
    return (grouped.select(*_keys(key_cols),
                           F.posexplode(F.array_sort(tokens)).alias("pos", "t"))
            .select(*key_cols, F.col("t.term").alias("term"), F.col("pos").cast("int"),
                    F.col("t.start").cast("int").alias("start")))


def drop_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Remove tokens equal to a stop term (case-sensitive); positions keep
    their gaps."""
    return tokens.join(small_side(stopwords.select("term").distinct()), "term", "left_anti")


def apply_synonyms(tokens: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Replace a term by its rule's replacement once (never chained)."""
    rules = small_side(synonyms.select(F.col("term").alias("_syn_term"), "replacement"))
    cols = [c for c in tokens.columns]
    return (tokens.join(rules, F.col("term") == F.col("_syn_term"), "left")
            .withColumn("term", F.coalesce("replacement", "term"))
            .select(*cols))


def analyse(tokens: DataFrame, stopwords: DataFrame, synonyms: DataFrame) -> DataFrame:
    """The shared filter chain: drop stop words, then replace synonyms."""
    return apply_synonyms(drop_stopwords(tokens, stopwords), synonyms)


def word_tokens(df: DataFrame, key_cols: list[str], text_col: str) -> DataFrame:
    """Folded standard-analyser words (Han characters singly) with positions."""
    return (df.select(*_keys(key_cols),
                      F.posexplode(standard_words(F.col(text_col))).alias("pos", "w"))
            .select(*key_cols, fold(F.col("w")).alias("term"), F.col("pos").cast("int")))


def folded_words(text: Column) -> Column:
    """Array of the different terms that :func:`word_tokens` finds in ``text``."""
    return F.array_distinct(F.transform(standard_words(text), fold))


def word_prefix_tokens(df: DataFrame, key_cols: list[str], text_col: str,
                       high: int = 10) -> DataFrame:
    """Distinct folded prefixes (1..high characters) of each word run."""
    return (df.select(*_keys(key_cols), F.explode(word_prefixes(F.col(text_col), high)).alias("p"))
            .select(*key_cols, fold(F.col("p")).alias("term")).distinct())


def text_prefix_tokens(df: DataFrame, key_cols: list[str], text_col: str,
                       high: int = 10) -> DataFrame:
    """Distinct folded prefixes (1..high characters) of the whole text,
    spaces and punctuation kept."""
    return (df.select(*_keys(key_cols), F.explode(prefixes(F.col(text_col), high)).alias("p"))
            .select(*key_cols, fold(F.col("p")).alias("term")).distinct())


def normalize_keys(df: DataFrame, key_cols: list[str], text_col: str) -> DataFrame:
    """One folded key per non-null text: not split, trimmed or truncated."""
    return (df.where(F.col(text_col).isNotNull())
            .select(*_keys(key_cols), fold(F.col(text_col)).alias("key")))
