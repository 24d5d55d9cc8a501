"""Main text of pages made up for the test."""

from __future__ import annotations

import time

from basketry.llm.html_text import extract_main_text, main_text

BODY = "<p>First, one <b>bo</b>ld &amp; long enough sentence,<br>with a break.<p>Second, also long enough, to count."
TEXT = "First, one bold & long enough sentence, with a break. Second, also long enough, to count."


def test_only_the_article_is_kept():
    around = (
        "<html><head><title>T</title><style>p{}</style></head><body class='has-sidebar'><nav><a href=/x>Menu, menu</a></nav>"
        "<header>Site, name</header><div id=cookieNotice><p>We use cookies, many, many, many of them, always.</p></div>"
        "<article><h1>Title</h1><script>t='</p>';</script>{}<div class=ad>Buy, buy</div><form>Name <input></form></article>"
        "<div class='sidebar'><p>Other, things, to, read, here, and there.</p></div>"
        "<section id=comments><article class=comment><p>Nice, post, really, very, nice.</p></article></section>"
        "<footer>&copy; us</footer></body></html>"
    )
    assert main_text(around.replace("{}", BODY)) == f"Title {TEXT}"


def test_best_container_without_article_and_its_siblings():
    part = "<div><p>{}, with words, more words, and still more of them, so it counts.</p></div>"
    links = "<div><a href=a>One, two, three, four, five</a> <a href=b>six, seven, eight</a></div>"
    page = f"<body><div>{part.format('One')}{links}{part.format('Two')}</div></body>"
    text = main_text(page)
    assert "One, with" in text and "Two, with" in text and "six" not in text


def test_short_parts_beside_a_long_one_are_kept():
    lead, last = "A short lead, in its own block.", "A short last section."
    long = "".join(f"<p>Sentence {k}, long enough, with words, and more words.</p>" for k in range(60))
    menu = "<div><a href=a>Home</a> <a href=b>News</a></div>"
    for body in (f"<div>{long}</div>", f"<div><div>{long}</div><div>{long}</div></div>"):
        text = main_text(f"<body>{menu}<div>{lead}</div>{body}<div><p>{last}</p></div><div class=sidebar>Other</div></body>")
        assert text.startswith(f"{lead} Sentence 0,") and text.endswith(f"more words. {last}")


def test_an_article_among_many_links_is_kept():
    links = "<div>" + "<a href=a>One more page to read</a> " * 90 + "</div>"
    assert main_text(f"<body>{links}<article>{BODY}</article></body>") == TEXT


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain &lt;text&#x3E; \n x"), (4, "<p>a<p>b"), (4, "<p>a<p>b"), (5, "<!-- only"), (6, "a < b")]
    rows += [(7, "<p>" + "word, " * 300_000)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and len(texts[7]) == 6 * 300_000 - 1
    assert [texts[k] for k in range(1, 7)] == ["", "", "plain <text> x", "a b", "", "a < b"]
    assert extract_main_text(spark.createDataFrame([], "html string")).count() == 0


def test_broken_markup_takes_little_time():
    began = time.process_time()
    assert main_text("<div>" * 20_000 + "x") == "x"
    for source in ("<" * 100_000, "<a " + "'" * 100_001, '<p title="' * 10_000):
        main_text(source)
    assert time.process_time() - began < 20


def test_links_without_an_end_take_no_text_with_them():
    for opened in ("<a href=x>", "<p><a href=x>", "<a name=top>", "<a href=x>Up</a><a href=y>"):
        text = main_text(f"<body><article>{opened}{BODY}{BODY}</article><footer><a href=z>Imprint</a></footer></body>")
        assert text.removeprefix("Up ") == f"{TEXT} {TEXT}"


def test_a_linked_sentence_stays_and_a_list_of_links_goes():
    sentence = "<div><p><a href=x>Read the whole report, which has more.</a></p></div>"
    cards = "<div><a href=x><div>Another page</div></a><a href=y><div>One more page</div></a></div>"
    assert main_text(f"<article>{BODY}{sentence}{cards}</article>") == f"{TEXT} Read the whole report, which has more."


def test_formulas_are_text_and_comment_lists_are_not():
    formula = "<p>Let <math><mi>x</mi><annotation>\\x</annotation></math> be 1.</p>"
    comments = "<ol class=commentlist><li>Nice, very nice.</li></ol><div id=comment-respond>Reply</div>"
    assert main_text(f"<article>{BODY}{formula}{comments}</article>") == f"{TEXT} Let x be 1."


def test_long_tags_and_deep_menus_are_recognised():
    attributes = " ".join(f'data-{k}="a > b"' for k in range(1000))
    menu = "<div>" * 900 + "<nav>Menu, with words</nav>" + "</div>" * 900
    assert main_text(f"<body>{menu}<article><p {attributes}>Kept, of course.</p>{BODY}</article>") == f"Kept, of course. {TEXT}"
