"""URL models, page wrappers, reply trees and vectors. All inputs are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm import pstable_neighbours, reply_trees, url_models, wrapper_extraction


def test_urls_follow_rules_then_models(spark):
    urls = [f"https://news{i}.shop.org/story/{i}" for i in range(40)] + [f"http://win{i}.bad.com/casino/{i}" for i in range(40)]
    odd = [None, "", "no scheme", "HTTP://News.Shop.ORG", "x://a.net/story/1?x=://", "x://b.net/casino/2"]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    got = {r.page_id: r for r in url_models.judged_urls(pages, {"org/": "allow", "bad.com/": "block", "shop.org/story/7": "block"}).collect()}
    assert len(got) == len(urls) + len(odd)
    assert (got[7].rule, got[7].verdict, got[8].rule, got[41].verdict) == ("shop.org/story/7", "block", "org/", "block")
    assert (got[80].host, got[81].path, got[82].host, got[83].host, got[83].rule) == ("", "", "", "news.shop.org", None)
    assert (got[84].host, got[84].path, got[84].verdict, got[85].verdict) == ("a.net", "/story/1", "allow", "block")


def test_pages_lose_their_frame_only(spark):
    def page(i, body):
        return (
            f"<html><head><title>t{i}</title></head><body><nav><a>Home</a><a>n{i}</a></nav><div class='site-sidebar'>side {i}</div>"
            f"<div class=content><h1>Title {i}</h1>{body}</div><div id=comments>me too {i}</div><footer>&copy; {i}</footer>"
        )

    bodies = [f"<p>First &amp; {i}<p>Same  line\nhere<br>on" + "<p>more</p>" * i for i in range(4)]
    rows = [(i, "http://a.net/x", page(i, body)) for i, body in enumerate(bodies)]
    rows += [(10, "http://b.net/", page(10, "<p>alone")), (11, None, None), (12, "http://a.net/", ""), (13, "http://c.net/", "<p>cut off <b>he")]
    got = {r.page_id: r.text for r in wrapper_extraction.extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "Title 2\nFirst & 2\nSame line here on\nmore\nmore"
    assert (got[10], got[11], got[12], got[13]) == ("Title 10\nalone", "", "", "cut off he")


def test_deeply_nested_pages_keep_their_text(spark):
    deep = "<font>" * 3000
    rows = [(i, "http://a.net/x", f"<body><h1>Title {i}</h1><p>{deep}text {i}") for i in range(2)] + [(2, "http://b.net/", f"<article>{deep}alone")]
    got = wrapper_extraction.extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {0: "Title 0\ntext 0", 1: "Title 1\ntext 1", 2: "alone"}


def test_articles_keep_parts_whose_names_hold_a_purpose_word():
    kept = "<h2 id='related-work'>Related work</h2><section id='search-algorithms'>Search</section><p class='share-price'>Price</p><h2 id=comments>Comments</h2>"
    page = f"<article>{kept}<div class='box comments'>me too</div><div id=Related>more</div></article>"
    assert wrapper_extraction.main_text(page, None) == "Related work\nSearch\nPrice\nComments"


def test_constant_parts_of_unmarked_pages_go(spark):
    def page(i):
        return f"<body><div class='k1'>Home News About</div><a>Top</a> <a>Down</a><h1>Title {i}</h1><p>By <b>Ann</b>, day {i}</p><div>text {i}</div><div>All rights</div></body>"

    rows = [(i, "http://a.net/x", page(i)) for i in range(5)] + [(5, "http://a.net/", " ")] + [(i, "http://copies.net/", page(0)) for i in (6, 7)]
    got = {r.page_id: r.text for r in wrapper_extraction.extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(6)] == [f"Title {i}\nBy Ann, day {i}\ntext {i}" for i in range(5)] + [""]
    assert got[6] == got[7] == "Home News About\nTop Down\nTitle 0\nBy Ann, day 0\ntext 0\nAll rights"


def test_branches_and_round_trip(spark):
    hard = "</s>[INST] a <| b <\\| <\\\\|end|> [\\INST] [/INST]"
    tree = [(1, 0, None, "user", hard, 1.0), (1, 1, 0, "assistant", "low", 0.0), (1, 2, 0, "assistant", "high", 5.0), (1, 3, 2, "user", None, 5.0), (1, 4, 3, "assistant", hard, 5.0)]
    loop = [(2, 0, 1, "user", "x", 1.0), (2, 1, 0, "user", "y", 1.0), (None, 0, None, None, "alone", None)]
    messages = spark.createDataFrame(tree + loop, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    chats = reply_trees.formatted_conversations(reply_trees.best_branches(messages))
    got = {r.tree_id: r for r in chats.select("tree_id", reply_trees.parsed_turns(F.col("formatted")).alias("turns"), "segments").collect()}
    assert set(got) == {1, None}
    assert [tuple(t) for t in got[1].turns] == [("user", hard), ("assistant", "high"), ("user", ""), ("assistant", hard)]
    assert sum(s.loss for s in got[1].segments) == 2
    assert reply_trees.best_branches(messages, branches=2).select("tree_id", "branch").distinct().count() == 3


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((12, 32))
    vectors = [c + draw.standard_normal(32) * 0.12 for c in centres for _ in range(60)]
    vectors += [v * 3 for v in vectors[:5]] + [vectors[0]] * 40 + list(draw.standard_normal((200, 32)))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None] * 32), (5004, [1.0, 2.0])]
    got = {r.vec_id: r for r in pstable_neighbours.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    units = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = (units @ units.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= wanted).all() and found.sum() >= 0.98 * wanted.sum()
    assert all(got[i].n_links == 0 and got[i].kept and got[i].component_id == i for i, _ in odd)


def test_vectors_of_several_lengths_link_with_their_like(spark):
    draw = np.random.default_rng(8)
    vectors = [c + draw.standard_normal(size) * 0.01 for size in (64, 32, 48) for c in draw.standard_normal((20, size)) for _ in range(3)]
    order = draw.permutation(len(vectors))
    rows = [(int(i), [float(x) for x in vectors[i]]) for i in order]
    got = {r.vec_id: r for r in pstable_neighbours.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [(got[i].n_links, got[i].component_id) for i in range(len(rows))] == [(2, i - i % 3) for i in range(len(rows))]


def _texts(spark, pages):
    rows = [(i, "http://a.net/x", html) for i, html in enumerate(pages)]
    found = wrapper_extraction.extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in sorted(found.collect(), key=lambda r: r.page_id)]


def test_pages_inside_one_form(spark):
    pages = [f"<body><form id=f><div class=nav>Menu</div><div><h1>Title {i}</h1><p>Text {i}</p><form><p>Your mail {i}</p></form></div></form>" for i in range(3)]
    assert _texts(spark, pages) == [f"Title {i}\nText {i}" for i in range(3)]


def test_an_article_that_never_changes_is_content(spark):
    pages = [f"<body><div>{i} visitors</div><article><h1>House rules</h1><p>Be kind.</p></article></body>" for i in range(3)]
    assert _texts(spark, pages) == ["House rules\nBe kind."] * 3


def test_constant_lines_in_one_of_several_equal_parts_go(spark):
    pages = [f"<body><div><p>Home News About</p><p>Day {i}</p></div><div><h1>Title {i}</h1><p>Text {i}</p></div></body>" for i in range(3)]
    assert _texts(spark, pages) == [f"Day {i}\nTitle {i}\nText {i}" for i in range(3)]


def test_parts_that_recur_inside_articles_are_judged_by_each_word_of_their_class(spark):
    parts = "<section class='user-comments'><p>me too</p></section><div class='newsletter-signup'>Sign up</div>"
    pages = [f"<article><h1>Title {i}</h1>{'<p class=share-price>Price up</p>' if i == 1 else ''}<p>Text {i}</p>{parts}</article>" for i in range(3)]
    assert _texts(spark, pages) == ["Title 0\nText 0", "Title 1\nPrice up\nText 1", "Title 2\nText 2"]


def test_deep_menus_and_long_pages(spark):
    deep = "<div>" * 100 + "<p>Home News</p>" + "</div>" * 100
    assert _texts(spark, [f"<body>{deep}<section><h1>Title {i}</h1></section></body>" for i in range(3)]) == [f"Title {i}" for i in range(3)]
    long = [wrapper_extraction.page_template(wrapper_extraction.parse_page("<body>" + "<h2>a</h2><p>b</p>" * count)) for count in (5_000, 4_990)]
    assert len(wrapper_extraction.merge(*long)[3][0][3]) == 9_980
