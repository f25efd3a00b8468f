"""Hand cases of the text analysers, one per rule."""

from __future__ import annotations

import pytest

from hirelens.functions.text import fold_python
from hirelens.operators import tokens as T
from hirelens.sources.wordfiles import (load_dictionary, load_stopwords, parse_synonyms)


def texts(spark, *values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, text string")


def tokens_of(df, with_start=False):
    cols = ["term", "pos"] + (["start"] if with_start else [])
    return [tuple(r) for r in df.orderBy("id", "pos").select(*cols).collect()]


def dictionary(spark, *words):
    return load_dictionary(spark.createDataFrame([(w,) for w in words], "term string"))


def test_ngrams_follow_runs_and_keep_case(spark):
    got = tokens_of(T.ngram_tokens(texts(spark, "Vista Inc"), ["id"], "text"))
    assert got == [("Vi", 0), ("Vis", 1), ("is", 2), ("ist", 3), ("st", 4), ("sta", 5),
                   ("ta", 6), ("In", 7), ("Inc", 8), ("nc", 9)]


def test_ngrams_skip_one_character_runs_and_punctuation(spark):
    got = tokens_of(T.ngram_tokens(texts(spark, "A & b.Cd"), ["id"], "text"))
    assert got == [("Cd", 0)]


def test_ngrams_of_empty_and_null_texts(spark):
    df = spark.createDataFrame([(1, ""), (2, None), (3, "x")], "id long, text string")
    assert T.ngram_tokens(df, ["id"], "text").count() == 0


def test_segment_coarse_takes_longest_word(spark):
    d = dictionary(spark, "宽度", "网络", "有限公司", "有限", "公司")
    got = tokens_of(T.segment_coarse(texts(spark, "宽度的网络有限公司"), ["id"], "text", d))
    assert got == [("宽度", 0), ("的", 1), ("网络", 2), ("有限公司", 3)]


def test_empty_dictionary_leaves_single_characters(spark):
    got = tokens_of(T.segment_coarse(texts(spark, "网络Ltd"), ["id"], "text", dictionary(spark)))
    assert got == [("网", 0), ("络", 1), ("ltd", 2)]


def test_segment_coarse_lower_cases_and_keeps_other_runs_whole(spark):
    d = dictionary(spark, "网络")
    got = tokens_of(T.segment_coarse(texts(spark, "ABC网络 (2024)·Ltd"), ["id"], "text", d))
    assert got == [("abc", 0), ("网络", 1), ("2024", 2), ("ltd", 3)]


def test_segment_coarse_without_dictionary_words(spark):
    d = dictionary(spark, "无关")
    got = tokens_of(T.segment_coarse(texts(spark, "网络"), ["id"], "text", d))
    assert got == [("网", 0), ("络", 1)]


def test_segment_all_lists_overlaps(spark):
    d = dictionary(spark, "有限公司", "有限", "公司")
    got = tokens_of(T.segment_all(texts(spark, "有限公司"), ["id"], "text", d), with_start=True)
    assert got == [("有限公司", 0, 0), ("有限", 1, 0), ("公司", 2, 2)]


def test_segment_all_emits_uncovered_characters(spark):
    d = dictionary(spark, "网络")
    got = tokens_of(T.segment_all(texts(spark, "大网络x1"), ["id"], "text", d), with_start=True)
    assert got == [("大", 0, 0), ("网络", 1, 1), ("x1", 2, 3)]


def test_stop_words_are_case_sensitive_and_keep_gaps(spark):
    stop = load_stopwords(spark.createDataFrame([(" is ",), ("",), ("\t",)], "line string"))
    grams = T.ngram_tokens(texts(spark, "This Is"), ["id"], "text")
    got = tokens_of(T.drop_stopwords(grams, stop))
    assert got == [("Th", 0), ("Thi", 1), ("hi", 2), ("his", 3), ("Is", 5)]


def test_synonyms_replace_once(spark):
    rules, _ = parse_synonyms(spark.createDataFrame([("a => b",), ("b => c",)], "line string"))
    toks = spark.createDataFrame([(1, "a", 0), (1, "b", 1), (1, "x", 2)],
                                 "id long, term string, pos int")
    got = [tuple(r) for r in T.apply_synonyms(toks, rules).orderBy("pos")
           .select("term", "pos").collect()]
    assert got == [("b", 0), ("c", 1), ("x", 2)]


def test_synonym_file_sets_malformed_lines_aside(spark):
    # Made-up rule lines covering each malformed shape.
    lines = ["软件, 程序 => 软件", "a => b => c", "", "=> ltd", "inc =>", "  物流  =>  快递 ",
             "金融", "x, => y", "p => q, r", "Tech => Technologies", "Tech => Tech2"]
    rules, bad = parse_synonyms(spark.createDataFrame([(l,) for l in lines], "line string"))
    got = dict(tuple(r) for r in rules.collect())
    assert got == {"软件": "软件", "程序": "软件", "物流": "快递", "Tech": "Tech2"}
    assert bad.count() == 7


def test_dictionary_is_trimmed_lower_cased_and_distinct(spark):
    d = dictionary(spark, " 网络 ", "网络", "ABC", "abc", "\t")
    assert sorted(tuple(r) for r in d.collect()) == [("abc", 3), ("网络", 2)]


def test_word_prefixes_fold(spark):
    df = texts(spark, "Café 42")
    got = {r.term for r in T.word_prefix_tokens(df, ["id"], "text").collect()}
    assert got == {"c", "ca", "caf", "cafe", "4", "42"}


def test_text_prefixes_keep_spaces_and_stop_at_ten(spark):
    df = texts(spark, "Harbor Technologies", "")
    got = {r.term for r in T.text_prefix_tokens(df, ["id"], "text").collect()}
    assert {"h", "harbor", "harbor ", "harbor te", "harbor tec"} <= got
    assert len(got) == 10 and "harbor tech" not in got


def test_word_tokens_split_han_characters(spark):
    got = tokens_of(T.word_tokens(texts(spark, "Café 科技"), ["id"], "text"))
    assert got == [("cafe", 0), ("科", 1), ("技", 2)]


@pytest.mark.parametrize("raw,key", [("Große Straße", "grosse strasse"), (" HAR", " har"),
                                     ("Øresund Æble", "oresund aeble"), ("", ""),
                                     ("Łódź", "lodz"), ("Crème Brûlée", "creme brulee")])
def test_normalised_keys(spark, raw, key):
    got = [r.key for r in T.normalize_keys(texts(spark, raw), ["id"], "text").collect()]
    assert got == [key] and fold_python(raw) == key
