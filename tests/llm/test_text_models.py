"""Language, quality and likelihood models by held-out accuracy; page texts by examples."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark import SparkContext
from pyspark.sql import functions as F

from reqlens.llm import jobs, suffix_tree
from reqlens.llm.common import read_table
from reqlens.llm.html_text import extract_main_text, main_text
from reqlens.llm.language_id import identify_language
from reqlens.llm.quality import fit_quality, judge_quality, text_features
from reqlens.llm.suffix_tree import score_texts
from tests.conftest import data_dir


def test_language_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = jobs.document_languages(spark, folder).join(read_table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    right, count = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert count > 250 and right > 0.97
    assert found.where("not score between 0 and 1").count() == 0


def test_language_without_letters_or_network(spark):
    docs = spark.createDataFrame([("12 + 3",), (None,), ("",), ("text",)], "text string")
    assert {tuple(r[0]) for r in docs.select(identify_language("text", None)).collect()} == {("und", 0.0)}


def test_quality_of_unseen_documents(spark):
    folder = data_dir("sf0.01")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    model = fit_quality(docs, labels.where(~unseen))
    judged = docs.join(labels.where(unseen), "doc_id").select("quality", judge_quality("text", model).alias("q"))
    assert judged.where((F.col("q.probability") >= 0.5) != (F.col("quality") == 1)).count() <= 0.03 * judged.count()


def test_measures_of_a_text():
    # a made-up text: three words in a run that occurs twice, a repeated line, symbols
    text = "a b c d\na b c #\n\n \na b c #\nété <x>"
    words, characters, symbols, lines, repeats = text_features(text).measures
    assert (words, characters, symbols, lines) == (14, 18, 4, 1)
    runs = [tuple(text.split()[i : i + 3]) for i in range(12)]
    covered = {i + k for i, r in enumerate(runs) if Counter(runs)[r] > 1 for k in range(3)}
    assert repeats == len(covered)
    assert text_features(None).measures == (0, 0, 0, 0, 0)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "word " * 60), (2, None), (3, " ".join(map(str, range(60))))], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert fit_quality(docs, labels) is None
    verdicts = docs.select("doc_id", judge_quality("text", None)["kept"]).collect()
    assert {r[0]: r[1] for r in verdicts} == {1: False, 2: False, 3: True}


def test_likelihoods(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text").limit(120)
    docs = docs.union(spark.createDataFrame([(900, None), (901, ""), (902, "zzü Unseen \x00 words"), (902, None)], "doc_id long, text string"))
    training = docs.where("doc_id % 3 = 0")
    found = score_texts(docs, training).collect()
    rows = docs.collect()
    tokens = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    counts = Counter(w for r in rows if r.doc_id % 3 == 0 for w in tokens(r.text))
    total = counts.total()
    expected = Counter()
    for r in rows:
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(r.text))
        expected[r.doc_id, len(tokens(r.text)), sum(w in counts for w in tokens(r.text)), total, round(base, 4)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == expected
    assert all(r.score <= 0 for r in found)
    held_out = [r for r in found if r.doc_id % 3]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_likelihoods_without_training(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = score_texts(docs, docs.limit(0)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert row.score == 0.0


def test_rare_contexts_count_in_a_large_corpus(spark):
    # made-up texts: 20 in 500,000 words hold a phrase
    filler = spark.range(2500).selectExpr("concat_ws(' ', transform(sequence(1, 200), i -> concat('w', (id * 31 + i * i) % 997))) text")
    training = filler.union(spark.range(20).selectExpr("'alpha beta gamma' text"))
    docs = spark.createDataFrame([("w1 alpha beta w2",), ("w1 beta alpha w2",)], "text string").withColumn("name", F.col("text"))
    scores = {r.name: r.score for r in score_texts(docs, training).collect()}
    assert scores["w1 alpha beta w2"] > scores["w1 beta alpha w2"] + 2


def expected_scores(texts, training):
    """log10 probabilities by the tree's definition, with dictionaries, and the longest context's length."""
    sequence = lambda t: ["\n", *(t or "").lower().split(), "\n"]
    training = [sequence(t) for t in training]
    counts = Counter((w,) for t in training for w in t[1:])
    words, tokens = dict(counts), counts.total()
    new = (sum(c == 1 for c in words.values()) + 1) / (tokens + 1)
    share = lambda word: (1 - new) * words[word,] / tokens if (word,) in words else new
    listed = {r: share(*r) for r, c in words.items() if c >= suffix_tree.MIN_COUNT}
    after, rest, length = {}, {}, 1
    while listed:
        length += 1
        longer, found = Counter(tuple(t[i : i + length]) for t in training for i in range(len(t) - length + 1)), {}
        for run, count in longer.items():
            if count >= suffix_tree.MIN_COUNT and run[:-1] in listed and run[1:] in listed:
                total, base = counts[run[:-1]], listed[run[1:]]
                p = (count + suffix_tree.PRIOR * base) / (total + suffix_tree.PRIOR)
                if count * math.log(p / base) - total * (p - base) >= suffix_tree.MIN_GAIN:
                    found[run] = p
                    after.setdefault(run[:-1], {})[run[-1]] = p, base
        for context in {r[:-1] for r in found}:
            ps, bases = zip(*after[context].values())
            rest[context] = (1 - sum(ps)) / (1 - sum(bases))
        counts, listed = longer, found

    def probability(context, word):
        while context and context not in after:
            context = context[1:]
        if not context:
            return share(word)
        return after[context][word][0] if word in after[context] else rest[context] * probability(context[1:], word)

    scores = {}
    for text in texts:
        t = sequence(text)
        scores[text] = sum(math.log10(probability(tuple(t[max(0, i - length) : i]), t[i])) for i in range(1, len(t)))
    return scores, max(map(len, after))


@pytest.mark.parametrize("frequent", [3, 500, suffix_tree.FREQUENT_RUNS])
def test_likelihoods_by_definition(spark, monkeypatch, frequent):
    monkeypatch.setattr(suffix_tree, "FREQUENT_RUNS", frequent)
    docs = read_table(spark, data_dir("sf0.001"), "documents").where("text is not null and text = regexp_replace(text, '[^ -~]', ' ')")
    docs = docs.select("text", F.col("text").alias("name"), (F.col("doc_id") % 4 > 0).alias("known"))
    # made-up phrases in which three words before tell more than two
    phrases = ["", *["alpha beta gamma one", *["delta beta gamma two"] * 5, *["beta epsilon", "zeta gamma three"] * 15] * 40]
    docs = docs.union(spark.createDataFrame([(p, p, True) for p in phrases], "text string, name string, known boolean"))
    rows = docs.collect()
    expected, longest = expected_scores([r.name for r in rows], [r.name for r in rows if r.known])
    assert longest >= 3
    found = score_texts(docs, docs.where("known")).collect()
    assert len(found) == len(rows) > 20
    assert {r.name: r.score for r in found} == pytest.approx(expected, abs=1e-6)


def test_tokens_of_many_texts_at_once():
    # made-up texts of every ASCII character and some white space and letters beyond ASCII
    letters = [*map(chr, range(128)), *" \t\n" * 12, *"\x85\xa0\u2003ÀİKß"]
    random = np.random.default_rng(5)
    texts = [None, "", " ", "\n", "a", " a", "A ", *("".join(random.choice(letters, n)) for n in random.integers(0, 60, 500))]
    hashes, ids, sizes = suffix_tree.numbered_tokens(pa.array(["cut off", *texts])[1:])
    expected = [suffix_tree.tokens_of(t) for t in texts]
    assert sizes.tolist() == [len(tokens) for tokens in expected]
    tokens = [t for of_text in expected for t in (suffix_tree.END, *of_text)]
    assert hashes[ids].tolist() == [xxhash.xxh64_intdigest(t) for t in tokens]


def test_executors_get_each_filter_of_runs_once(spark, monkeypatch):
    sent, broadcast = [], SparkContext.broadcast

    def arrays(value):
        if isinstance(value, np.ndarray):
            return [value]
        return [a for v in (value if isinstance(value, list) else getattr(value, "__dict__", {}).values()) for a in arrays(v)]

    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: sent.extend(arrays(value)) or broadcast(self, value))
    # made-up phrases with contexts of two words
    phrases = ["alpha beta gamma one", *["delta beta gamma two"] * 5, *["beta epsilon", "zeta gamma three"] * 15] * 40
    docs = spark.createDataFrame([(p,) for p in phrases], "text string")
    assert score_texts(docs, docs).count() == len(phrases)
    assert len(sent) == len({id(a) for a in sent}) > 4


# made-up pages
PAGES = {
    "<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy!</div>"
    "<article><h1>A &amp; B</h1><p>One\n two<br>three <b>bold</b> text.<p>Next</article><footer>&copy; us</footer>": "A & B\nOne two three bold text.\nNext",
    "<body><header>Site</header><main><header><h1>Title</h1></header><p>Body text.</p><aside>More</aside><div id='comments'><p>Nice!</p></div>"
    "<form>Name <input></form><p>End.</p></main></body>": "Title\nBody text.\nEnd.",
    "<nav>never closed <article><p>Text</p></article>": "Text",
    "<script>var t='</p>';if(a<b){}</script><p>Only line</p>": "Only line",
    "<!-- <p>no</p> --><p title='a>b'>Yes</p><": "Yes\n<",
    "": "", None: "", "plain text": "plain text",
    "<div>Menu</div><div>x</div><div>y</div><div>z</div>" + "<p>" + "A long paragraph of the story. " * 9 + "</p>" + "<p>" + "Another one. " * 20 + "</p>":
        ("A long paragraph of the story. " * 9).strip() + "\n" + ("Another one. " * 20).strip(),
}


@pytest.mark.parametrize("page", PAGES)
def test_main_text(page):
    text = main_text(page)
    assert PAGES[page] == text or (page or "").startswith("<div>Menu") and text.endswith(PAGES[page])


def test_short_lines_between_paragraphs():
    # a made-up page that does not mark its article
    paragraph, items = "A long paragraph of the story. " * 9, [f"Item {i} of a short list" for i in range(8)]
    page = f"<p>{paragraph}</p><ul>{''.join(f'<li>{i}</li>' for i in items)}</ul><p>{paragraph}</p>"
    assert main_text(page).split("\n") == [paragraph.strip(), *items, paragraph.strip()]


def test_titles_within_an_article_are_no_marks():
    # a made-up page
    page = (
        "<article><h2 id='search-for-meaning'>Search for meaning</h2><section id='related-work'><p>Earlier books.</p></section>"
        "<div class='share-buttons'>Post this</div><div class='box related'>More</div><p class='social-history'>End.</p></article>"
    )
    assert main_text(page) == "Search for meaning\nEarlier books.\nEnd."


@pytest.mark.parametrize("page", [
    "<article><p>Story.</p></article><div id='comments'><article class='comment-body'><p>Nice!</p></article></div>",
    "<article><p>Story.</p><article class='comment'><p>Nice!</p><article><p>Indeed.</p></article></article></article>",
    "<aside><article><p>Teaser</p></article></aside><main><article><p>Story.</p></article></main><div class='related'><article>More</article></div>",
    "<div class='ad'>Never closed<main><div><p>Story.</p></div></main>",
])
def test_articles_that_are_not_the_main_text(page):
    assert main_text(page) == "Story."


def test_page_column(spark):
    pages = spark.createDataFrame([(p,) for p in PAGES], "html string")
    assert sorted(r[0] for r in pages.select(extract_main_text("html")).collect()) == sorted(map(main_text, PAGES))
