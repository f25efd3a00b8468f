"""Learned scores on held-out rows, secret spans and page texts.

Insults, credentials and pages are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hirelens.llm.html_text import extract_main_text, main_text
from hirelens.llm.quality import learn_quality, score_quality
from hirelens.llm.samples import held_out
from hirelens.llm.secret_spans import decoded_islands, find_secrets, learn_field, viterbi
from hirelens.llm.toxicity import AIMED, INSULT, NEGATED, REPORTED, drop_toxic, grammar, learn_toxicity, score_toxicity


def prose(draw: random.Random, words: int) -> list[str]:
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words)]


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(5)
    rows = []
    for i in range(600):
        words, toxic, good = prose(draw, draw.randint(30, 90)), i % 4 == 0, i % 3 > 0
        if toxic:
            for place in draw.sample(range(len(words)), 4):
                words[place] = draw.choice(["grumblewort", "snotfink", "dungwit"])
        text = " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)
        rows.append((i, text, int(toxic), int(good)))
    rows += [(1000, None, None, None), (1001, "", 0, 1), (None, "no id", None, None), (1, rows[1][1], 0, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_toxicity_on_held_out_rows(labelled):
    fold = held_out(labelled["doc_id"], 3, 1)
    docs = labelled.drop("toxic", "quality")
    model = learn_toxicity(docs, labelled.where(~fold))
    scored = score_toxicity(docs, model)
    assert scored.count() == labelled.count()
    rows = scored.join(labelled.where(fold).select("doc_id", "toxic"), "doc_id").collect()
    assert len(rows) > 100 and np.mean([r.predicted == r.toxic for r in rows]) > 0.97
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == scored.where("predicted = 0").count()


def test_grammar_tells_kinds_of_matches_apart():
    def run(symbols):
        for transducer in grammar():
            symbols = transducer.run(symbols)
        return symbols

    assert run("wwi")[-1] == INSULT
    assert run("twi")[-1] == AIMED
    assert run("tnwi")[-1] == NEGATED
    assert run("nwwwwi")[-1] == INSULT
    assert run("trtwi")[-1] == REPORTED
    assert run("twk")[-1] == "K" and run("kwt")[-1] == "K"


def test_quality_on_held_out_rows(labelled):
    fold = held_out(labelled["doc_id"], 5, 0)
    docs = labelled.drop("toxic", "quality")
    rows = score_quality(docs, learn_quality(docs, labelled.where(~fold))).join(
        labelled.where(fold).select("doc_id", "quality"), "doc_id").collect()
    assert len(rows) > 60 and np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_quality_of_documents_that_differ_only_in_wording(spark):
    """Prose and advertising made up of words of the same letters and lengths."""
    draw = random.Random(9)
    common, good, bad = prose(draw, 150), prose(draw, 60), prose(draw, 60)
    rows = [(i, " ".join(draw.choice(common if draw.random() < 0.7 else good if i % 2 else bad) for _ in range(80)), i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    fold = held_out(docs["doc_id"], 5, 0)
    found = score_quality(docs, learn_quality(docs, docs.where(~fold))).join(docs.where(fold).select("doc_id", "quality"), "doc_id").collect()
    assert len(found) > 60 and np.mean([(r.score > 0.5) == r.quality for r in found]) > 0.9


def test_scores_without_labels(labelled):
    docs, none = labelled.select("doc_id", "text"), labelled.limit(0)
    assert score_quality(docs, learn_quality(docs, none)).where("score = 0.5").count() == docs.count()
    assert score_toxicity(docs, learn_toxicity(docs, none)).where("score between 0 and 1").count() == docs.count()


def test_islands_decode_like_whole_texts():
    draws = np.random.default_rng(4)
    for _ in range(30):
        scores, pairs = draws.normal(0, 2, (60, 3)), draws.normal(0, 0.5, (3, 3))
        scores[:, 0] += 4
        tags = np.zeros(60, int)
        for first, found in decoded_islands(scores, np.zeros(60, int), pairs):
            tags[first:first + len(found)] = found
        assert (tags == viterbi(scores, pairs)).all()


def test_secrets_by_pattern_and_by_field(spark):
    draw = random.Random(6)
    secret = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    rows = [(i, " ".join([*prose(draw, 20), f'token = "{secret(40)}"', *prose(draw, 20)])) for i in range(150)]
    rows += [(200 + i, " ".join(prose(draw, 40))) for i in range(150)]
    odd = {900: "é PASSWORD: hunter2x, api_key=abc, AKIA" + "A1" * 9, 901: None, 902: "", 903: " ".join([*prose(draw, 20), f'credential = "{secret(22)}"', *prose(draw, 20)]),
           904: "key " + "ab1" * 8}
    docs = spark.createDataFrame(rows + list(odd.items()), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, (odd | dict(rows))[r.doc_id][s.start:s.end]) for s in r.secrets]
             for r in find_secrets(docs, learn_field(docs.where("doc_id < 900"))).collect()}
    assert len(found) == len(rows) + len(odd)
    assert found[900] == [("assign", "PASSWORD: hunter2x"), ("access", "AKIA" + "A1" * 9)]
    assert found[901] == found[902] == []
    assert [k for k, _ in found[903]] == ["learned"] and found[904] == [("hex", "ab1" * 8)]
    assert all([k for k, _ in found[i]] == ["assign", "hex"] for i in range(150))
    assert not any(found[200 + i] for i in range(150))


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><article>";</script></head><body class="has-sidebar">
<header><a href=/>Home</a></header><div class="menu top"><ul><li>One<li>Two</ul></div><!-- <p>gone</p> -->
<div class="post-{n}"><h1>A &amp; B</h1><p>First   part<br>goes <b>on</b><p>Second &eacute;&#x21; {text}</div>
<div class="ad">Buy!</div><div id="comments"><p>Nice post, I have read it with very great pleasure and more.</p></div>
<aside>Side</aside><form><label>Mail</label></form><footer>End</footer></body></html>"""


def test_pages_give_their_articles(spark):
    page = lambda n, text: PAGE.replace("{n}", str(n)).replace("{text}", text)
    rows = [(i, "http://a.example/p", page(i, "long text " * 9)) for i in range(4)]
    rows += [(9, "http://a.example/q", page(9, "x")), (10, None, page(1, "y")), (11, "not a url", None), (12, "http://b.example", ""),
             (13, "http://b.example", "plain &lt;text&gt;"), (14, "http://c.example", "<p>open <i>tags<p>here <")]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    start = "A & B\nFirst part goes on\nSecond é! "
    assert found[0].text == start + " ".join(["long text"] * 9) and found[9].text == start + "x" and found[10].text == start + "y"
    assert found[11].text == found[12].text == "" and found[13].text == "plain <text>" and found[14].text == "open tags\nhere <"
    assert all(r.n_chars == len(r.text) for r in found.values()) and len(found) == len(rows)


@pytest.mark.parametrize("opening", ["article class='post category-social'", "article class='post tag-search'", "article class='social'",
                                     "div class='content has-sidebar'", "div class='content-sidebar-wrap'", "div id='social'"])
def test_class_words_do_not_drop_the_article(opening):
    tag = opening.split()[0]
    page = (f"<body><div class='site-footer'><p>Imprint and terms</p></div><{opening}><h1>Title</h1><p>{'Running text. ' * 20}</p>"
            f"<div class='share-buttons'>Share this</div></{tag}><div id='comments'><p>{'Well said. ' * 90}</p></div></body>")
    assert main_text(page, None) == "Title\n" + " ".join(["Running text."] * 20)


def test_comments_stay_where_nothing_else_is():
    assert main_text("<div class='comments'><p>Only a reply</p></div><div class='menu'><a href='/'>Home</a></div>", None) == "Only a reply"


def test_headings_and_opening_outside_a_long_inner_div():
    links = "<div><a href='/a'>Another story</a></div>"
    page = (f"<body>{links}<div class='post'><h1>Title</h1><p>Opening paragraph.</p><div class='entry'><p>{'Running text. ' * 200}</p></div>"
            f"<p>Last words.</p></div>{links}<p>© Example</p></body>")
    want = ["Title", "Opening paragraph.", " ".join(["Running text."] * 200), "Last words."]
    assert main_text(page, None).split("\n") == want
    assert main_text(page, "body>div.post>div.entry").split("\n") == want
    tagged = page.replace("<p>Last words.</p>", "<div><a href='/t'>A tag</a></div>")
    assert main_text(tagged, None).split("\n") == want[:3]
