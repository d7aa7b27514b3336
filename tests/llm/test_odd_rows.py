"""Null, empty, repeated and missing rows have defined results. All texts are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from furrow.llm import contamination, embeddings, html_text, licenses, lines, lm_scoring, near_duplicates, packing, quality, queries
from furrow.llm.tokens import tokenizer_source

TEXT = " ".join(f"word{i}" for i in range(40))
SCHEMA = "doc_id bigint, text string, links int, part string"


@pytest.fixture(params=["rows", "empty"])
def docs(spark, request):
    rows = [(1, TEXT, 1, "a"), (2, TEXT, 2, "b"), (3, None, None, None), (4, "", 4, "d"), (5, " \n ", 5, "e"), (6, "one two", 6, None)]
    return spark.createDataFrame(rows if request.param == "rows" else [], SCHEMA)


def test_operators_take_odd_documents(spark, docs):
    count = docs.count()
    tokenizer = tokenizer_source("byte_bpe_50k.json")
    benchmark = spark.createDataFrame([(7, "one two"), (8, None), (None, "")], "item_id bigint, text string")
    found = {row.doc_id: row for row in contamination.find_passages(docs, benchmark).collect()}
    assert len(found) == count and [i for i, row in found.items() if row.spans] == ([6] if count else [])
    assert licenses.scan_licenses(docs).count() == count
    assert lines.drop_common_lines(docs, least=2).count() == count
    assert packing.pack_documents(docs, tokenizer).count() == count
    assert lm_scoring.score_documents(docs, tokenizer, 2).where("score <= 0").count() == count
    grouped = {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(docs).collect()}
    assert grouped == ({1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6} if count else {})
    assert quality.text_measures(docs).count() == count


def test_short_declarations_name_their_license(spark):
    texts = {
        "Some code. Released under the MIT License.": "mit",
        "MIT license": "mit",
        "This file is under the BSD license, see there.": "bsd",
        "BSD 3-Clause License": "bsd",
        "ISC License": "isc",
        "A license to fish near MIT": "",
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {row.doc_id: ",".join({match.label for match in row.notices}) for row in found} == dict(enumerate(texts.values()))
    assert all(max(match.coverage for match in row.notices) == 1 for row in found if row.notices)


def test_notices_are_indexed_by_several_rare_words():
    index = licenses.rare_word_index(licenses.NOTICES)
    for number, notice in enumerate(licenses.NOTICES):
        found = {word for postings in index for word, places in postings.items() for own, _ in places if own == number}
        assert found <= set(notice.key.split()) and len(found) == min(3, len(notice.key.split()))


def test_odd_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [1.0, None]), (7, [1.0, 0.0, 0.0]), (8, [1.0, 0.0])]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in got} == {
        1: (2, 1), 2: (2, 1), 3: (0, 3), 4: (0, 4), 5: (0, 5), 6: (0, 6), 7: (0, 7), 8: (2, 1)}


def test_main_text_of_pages():
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li><a href="/a">Home</a></ul></nav>
    <div class="cookie-notice">We use cookies on this site.</div><article><h1>A &amp; B</h1><p>First  <b>bold</b>
    line.<p>Short.</p><aside>Read this too</aside></article><section id="comments"><p>Nice page, thanks a lot!</p></section>
    <form><label>Mail</label></form><footer>&copy; Somebody</footer><script>var a = "<p>no</p>";</script></body></html>"""
    assert html_text.main_text(page) == "A & B\nFirst bold line.\nShort."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""


@pytest.mark.parametrize("page", [
    '<div class="content with-sidebar"><article>{}</article></div>',
    '<div class="content sidebar"><h2>Top</h2><main>{}</main></div>',
    '<article class="post comments-open">{}</article>',
    '<main><article class="post notice"><p>One more.</p></article><article class="post notice">{}</article></main>',
    '<form action="/"><nav><a href="/">Home</a></nav><article>{}</article></form>',
    '<form action="/"><div class="menu">Home</div><h1>Top</h1><div>{}</div></form>',
    '<article><p class="notice">Old page.{}</article>',
    '<article><ul><li class="ad">Buy<li>Kept item</ul>{}</article>',
    '<article><ul><li>Kept item<li class="ad">Buy</ul>{}</article>',
])
def test_articles_survive_names_and_forms_around_them(page):
    text = " ".join(f"word{i}" for i in range(30))
    found = html_text.main_text(page.format(f"<p>{text}</p><p>{text} again</p>") + "<footer>Somebody</footer>").split("\n")
    assert found[-2:] == [text, f"{text} again"]
    assert not {"Buy", "Old page.", "Home"} & set(found) and ("Kept item" in found) == ("Kept item" in page)


@pytest.mark.parametrize("size", [1, 5, 20, 47, 300])
@pytest.mark.parametrize("page", ["<p>{}</p>", "<article><p>{}</p></article>", "{}", "<article><h1>Top</h1><p>{}</p><p>{}</p></article>"])
def test_last_paragraphs_are_kept(page, size):
    text = " ".join(f"word{i}" for i in range(size))
    found = html_text.main_text(page.format(text, text)).split("\n")
    assert found == (["Top"] if "Top" in page else []) + [text] * page.count("{}")


def test_last_line_before_links_is_kept():
    page = '<nav><a href="/">Home</a></nav><main><p>First line.</p><p>Last line here.</p></main><footer><a href="/a">About us</a></footer>'
    assert html_text.main_text(page) == "First line.\nLast line here."


@pytest.mark.parametrize("tag", ["<p title=Don't>", "<p title=\"a>b\">", "<p title = 'a>b' x>", "<p data-id=ad title='class=ad'>", "<p a=b'c=\"d>", "<p '>"])
def test_quotes_and_names_in_attributes(tag):
    assert html_text.main_text(f"<article>{tag}One it's here.</p><p>Two isn't.</p><p class=ad>Buy</p></article>") == "One it's here.\nTwo isn't."


def test_articles_keep_the_heading_in_their_header():
    page = """<header><h1>Site</h1></header><article><header><h1>Title</h1><p>By Somebody</p></header><p>Own text.</p>
    <aside><header><h2>More</h2></header></aside></article>"""
    assert html_text.main_text(page) == "Title\nOwn text."


def test_comments_and_teasers_marked_as_articles_are_left_out():
    page = """<main><article class="post"><p>Own text.</p></article><div class="related"><article>Other page</article></div>
    <ol class="comment-list"><li class="comment"><article class="comment-body"><p>Nice page!</p></article></ol></main><footer>Somebody</footer>"""
    assert html_text.main_text(page) == "Own text."


def test_copies_with_blank_lines_go(spark):
    docs = spark.createDataFrame([(i, "one two\n\n \t\n\nthree four") for i in range(12)] + [(12, "\n\n")], "doc_id bigint, text string")
    left = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert sorted(row.doc_id for row in left if row.text.strip()) == [0] and not {row.doc_id for row in left} & set(range(1, 12))


def test_lines_go_whatever_other_columns_are_called(spark):
    docs = spark.createDataFrame([(i, "id", f"shared\nown {i}", "_id", "keys", "_keys") for i in range(12)],
                                 "doc_id bigint, id string, text string, _id string, keys string, _keys string")
    left = lines.drop_common_lines(docs)
    assert left.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {tuple(row)[1:] for row in left.collect()} == {("id", f"own {i}", "_id", "keys", "_keys", 2, 1) for i in range(12)}
    assert [row.doc_id for row in lines.drop_common_lines(docs, keep_one=True).where("n_dropped = 0").collect()] == [0]


def test_common_pairs_in_unknown_runs_score_lower(spark, tmp_path):
    texts = ["red green blue", "old green tree"] * 20 + ["red green blue", "red green tree"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    score = {row.doc_id: row.score for row in queries.language_scores(spark, str(tmp_path)).collect()}
    assert score[40] > score[41] + 0.1


def test_removed_documents_leave_no_trace(spark):
    docs = spark.createDataFrame([(i, f"shared\nown {i}" if i < 3 else "shared\nother") for i in range(6)], "doc_id bigint, text string")
    found = lines.document_lines(docs)
    before = lines.LineIndex.of(found.where("doc_id < 3"), 3)
    after = before.add(found.where("doc_id >= 3")).remove(found.where("doc_id >= 3"))
    rows = lambda index: sorted((bytes(row.key), row.documents) for row in index.counts.collect())
    assert rows(before) == rows(after)
    assert before.common(found).count() == after.common(found).count() == 6
