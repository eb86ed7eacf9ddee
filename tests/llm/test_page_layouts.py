"""Main text of page layouts that the labelled pages don't have. All pages are made up for the tests."""

import pytest

from retailstar.llm.page_text import blocks, labelled_pages, train

FIRST = "The town library opens again on Monday after a year of repairs to its roof and its reading room."
SECOND = "Visitors will find new desks, better light and a small garden behind the building."
THIRD = "The mayor thanked the builders and promised longer opening hours from next year on."
SHORT = "Open at last."
REMARK = "I went there on Monday and the queue was far too long, so I will come back another day with my children."
ADVERT = "Save up to half the price on garden chairs this week, in every branch and online."
TITLE = "Library opens"


def p(*texts):
    return "".join(f"<p>{t}</p>" for t in texts)


LAYOUTS = {
    "blog with comments inside main": (f"""
        <body class="single"><header id="masthead"><a href="/">My blog</a></header>
        <main id="main" class="site-main"><article class="post hentry">
          <header class="entry-header"><h1 class="entry-title">{TITLE}</h1></header>
          <div class="entry-content">{p(FIRST, SECOND, THIRD)}</div>
          <footer class="entry-footer"><span class="cat-links">Posted in <a href="/t">Town</a></span></footer></article>
          <div id="comments" class="comments-area"><h2 class="comments-title">2 thoughts on this</h2><ol class="comment-list">
            <li class="comment"><div class="comment-content">{p(REMARK)}</div></li>
            <li class="comment"><div class="comment-content">{p("Well done.", REMARK)}</div></li></ol>
            <div id="respond" class="comment-respond"><h3>Leave a reply</h3><form>{p("Your address stays hidden.")}</form></div>
          </div></main><aside id="secondary" class="widget-area">{p(ADVERT)}</aside></body>""",
        [TITLE, FIRST, SECOND, THIRD]),
    "text after an aside and an advert": (f"""
        <body><nav><a href="/">Home</a></nav><main><article><h1>{TITLE}</h1>{p(FIRST)}
        <aside><h3>Read more</h3>{p(REMARK)}</aside>{p(SECOND)}<div class="advertisement">{p(ADVERT)}</div>
        {p(SHORT, THIRD)}</article></main><footer>{p(ADVERT)}</footer></body>""",
        [TITLE, FIRST, SECOND, SHORT, THIRD]),
    "wiki": (f"""
        <body><div id="mw-head"><div id="p-search"><form>{p("Search")}</form></div></div>
        <div id="content" class="mw-body" role="main"><h1 id="firstHeading">{TITLE}</h1><div id="bodyContent">
          <div id="mw-content-text">{p(FIRST)}<h2>History</h2>{p(SECOND)}
          <ul><li>Built in 1901</li><li>Burnt in 1944</li></ul>{p(THIRD)}</div></div></div>
        <div id="mw-navigation"><ul><li><a href="/r">Random page</a></li></ul></div>
        <div id="footer"><ul><li>This page was last changed in May.</li></ul></div></body>""",
        [TITLE, FIRST, "History", SECOND, "Built in 1901", "Burnt in 1944", THIRD]),
    "form inside the article": (f"""
        <body><header><nav><ul><li><a href="/">Start</a></li></ul></nav></header><article><h1>{TITLE}</h1>{p(FIRST)}
        <form class="signup">{p("Get this paper by mail.")}</form>{p(SECOND, THIRD)}</article>
        <section id="comments">{p(REMARK, REMARK)}</section><footer>{p(SHORT)}</footer></body>""",
        [TITLE, FIRST, SECOND, THIRD]),
    "named divisions only": (f"""
        <body><div class="navbar"><a href="/">Home</a> <a href="/n">News</a></div><div class="container">
        <div class="article-body"><h1>{TITLE}</h1>{p(FIRST, SECOND)}<div class="ad-slot">{p(ADVERT)}</div>{p(THIRD)}</div>
        <div class="sidebar">{p(REMARK)}<ul><li><a href="/1">Other news</a></li></ul></div></div>
        <div class="footer">{p(ADVERT)}</div></body>""",
        [TITLE, FIRST, SECOND, THIRD]),
    "shop journal": (f"""
        <body><div class="cookie-banner">{p("We store small files on your device to see how our pages are used.")}</div>
        <div id="page"><div class="post-content"><h2>{TITLE}</h2>{p(FIRST)}<blockquote>{p(SHORT)}</blockquote>{p(SECOND, THIRD)}
        </div><div class="related-posts"><h3>You may also like</h3>{p(ADVERT)}</div>
        <div class="comments-section">{p(REMARK)}</div></div><footer class="footer">{p(SHORT)}</footer></body>""",
        [TITLE, FIRST, SHORT, SECOND, THIRD]),
    "text alone": (f"<h1>{TITLE}</h1>{p(FIRST, SECOND, THIRD)}", [TITLE, FIRST, SECOND, THIRD]),
}


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_main_text_of_other_layouts(model, layout):
    html, expected = LAYOUTS[layout]
    page = blocks(html)
    assert [b.text for b, main in zip(page, model.decode(page), strict=True) if main] == expected
