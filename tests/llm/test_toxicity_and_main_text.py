"""Toxicity scores and page extraction; all texts and pages are made up for the test."""

import os
import time
import random

import pytest
from pyspark.sql import functions as F

from marquee.llm import main_text, toxicity

DATA = os.environ["TEST_DATA_DIR"]


def corpus(n, seed=3):
    """Texts of random words; every second one also holds an invented insult."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdegmnoprstuv", k=rng.randint(2, 9))) for _ in range(400)]
    texts = []
    for i in range(n):
        words_i = rng.choices(words, k=rng.randint(5, 80))
        if i % 2:
            words_i.insert(rng.randrange(len(words_i)), "zorkface" + rng.choice(["", "s", "d"]))
        elif i % 240 == 0:
            words_i.insert(rng.randrange(len(words_i)), "zorkface cream")
        texts.append(" ".join(words_i))
    return texts, [i % 2 for i in range(n)]


def test_lexicon_separates_held_out_texts():
    texts, labels = corpus(2400)
    lexicon = toxicity.learn_lexicon(texts[:2000], labels[:2000])
    assert lexicon.exceptions == ("zorkface cream",)
    assert all((lexicon.score(t) >= toxicity.THRESHOLD) == bool(y) for t, y in zip(texts[2000:], labels[2000:]))


def test_look_alikes_digits_and_exceptions():
    lexicon = toxicity.Lexicon((("idiot", 5.0),), ("idiot proof",))
    plain = toxicity.density(lexicon, "you idiot there")
    assert plain == pytest.approx(5 / 3)
    for text in ("you 1d10t there", "you іdіоt there", "You IDIOT!! there", "you idiot*** there", "you id!ot there",
                 "you ídïöt there", "you ｉｄｉｏｔ there", "you 𝐢𝐝𝐢𝐨𝐭 there", "you id\u200biot there"):
        assert toxicity.density(lexicon, text) == plain
    assert toxicity.density(lexicon, "an idiot proof plan") == 0
    assert 0 <= lexicon.score(None) == lexicon.score("") < toxicity.THRESHOLD


def test_equal_texts_with_both_labels_learn_alike_in_any_order():
    texts, labels = corpus(600)
    texts, labels = [*texts, texts[1]], [*labels, 0]
    assert toxicity.learn_lexicon(texts, labels) == toxicity.learn_lexicon(texts[-1:] + texts[:-1], labels[-1:] + labels[:-1])


def test_scores_follow_the_labels(spark):
    rows = toxicity.document_toxicity(spark, f"{DATA}/sf0.1").alias("s")
    labels = spark.read.parquet(f"{DATA}/sf0.1/labels.parquet")
    kept = rows.join(labels, "doc_id").where("held_out").groupBy("toxic").agg(F.avg("predicted").alias("share"))
    share = {r.toxic: r.share for r in kept.collect()}
    assert share[1] > 0.9 and share[0] < 0.02


def test_drop_toxic_keeps_clean_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "you idiot", 0.5), (2, None, 0.1), (3, "", 0.2), (4, "fine words", None)],
                                 "doc_id long, text string, score double")
    kept = toxicity.drop_toxic(docs, toxicity.Lexicon((("idiot", 5.0),)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert toxicity.lexicon_from_labels(docs, spark.createDataFrame([], "doc_id long, toxic int")).stems == ()


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav><div class="ad">Buy our very good things
now and then buy some more of them</div><div class="page"><h1>A &amp; B</h1><p>First <b>bold
 text.<br>more<p>Second&nbsp;one, long enough to matter here.</p><p>No.</p></div><div id="comments"><p>I do not agree
with any of this at all, and here is why.</p></div><footer>&copy; nobody</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text.main_text(PAGE) == "A & B\nFirst bold text. more\nSecond one, long enough to matter here.\nNo."


@pytest.mark.parametrize("html", [None, "", "<", "</p></div>", "<p>", "<!-- open", "<script>x", "<body><nav>a</nav>"])
def test_pages_without_an_article_are_empty(html):
    assert main_text.main_text(html) in ("", "<", "<!-- open")


def test_plain_and_very_long_pages():
    assert main_text.main_text("just text") == "just text"
    deep = "<div>" * 3000 + "inside" + "</div>" * 3000
    assert main_text.main_text(deep) == "inside"
    assert len(main_text.main_text("<p>" + "word " * 200_000 + "</p>").split()) == 200_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_page_has_a_row(spark, folder):
    rows = main_text.page_main_text(spark, f"{DATA}/{folder}").collect()
    assert len(rows) == spark.read.parquet(f"{DATA}/{folder}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) for r in rows)


@pytest.mark.parametrize("name", ["content with-sidebar", "post has-comments", "layout no-sidebar", "entry related-story", "article-header"])
def test_article_is_kept_whatever_its_class_names_mention(name):
    body = "".join(f"<p>Sentence {i} of a made-up article about rivers and bridges.</p>" for i in range(8))
    page = (f"<body><div class='top-nav'><a href=x>Home</a></div><div class='{name}'>{body}</div>"
            "<div class='sponsor-box'>Buy now</div><div class='comments'><p>" + "Reader says hello. " * 99 + "</p></div></body>")
    text = main_text.main_text(page)
    assert text.count("Sentence") == 8
    assert not any(word in text for word in ("Buy", "Home", "Reader"))


def test_unclosed_tags_take_linear_time():
    start = time.process_time()
    text = main_text.main_text("<body><div><p>Begin" + "<span>word <b>" * 100_000 + "</i></div><p>End of it</p>")
    assert time.process_time() - start < 20
    assert text.startswith("Begin") and text.count("word") == 100_000
