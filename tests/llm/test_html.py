"""Main-text extraction from made-up pages whose article is known."""

import time

from tradelake.llm.html import extract_text, main_text

LONG = "Some words of the article that go on for a while, so that it reads like a paragraph."
MENU = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">About us</a></li></ul>'


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t="</p>";</script></head>
    <body><header>Site name</header><nav>{MENU}</nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>Head  line</h1><p>{LONG}</p><p><b>Caf&eacute; &amp; <i>bar</i><br>open<p>{LONG} <a href="/x">more</a></p>
    <form>Name <input></form><div class="ad">Buy now!</div></article>
    <aside>{LONG}</aside><div id="comments"><p>{LONG}</p></div><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == f"Head line\n\n{LONG}\n\nCafé & bar open\n\n{LONG} more"


def test_density_finds_the_article_without_telling_names():
    page = f"""<body><div>{MENU}{MENU}</div><div><div><h2>News of the day</h2><div><p>{LONG}</p><p>{LONG}</p><p>Yes.</p>
    </div></div></div><div>{MENU}</div></body>"""
    assert main_text(page) == f"News of the day\n\n{LONG}\n\n{LONG}\n\nYes."


def test_short_and_odd_pages(spark):
    pages = [None, "", "plain text", "<p>one<p>two", "<article><h1>A</h1></article><footer>x</footer>", "a < b &lt; c"]
    pages += ["<div>" * 20_000 + "deep", "<p>" + "long " * 200_000 + "</p>", "</b></p><!-- x --><br>"]
    want = ["", "", "plain text", "one\n\ntwo", "A", "a < b < c", "deep", ("long " * 200_000).strip(), ""]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = dict(rows.select("page_id", extract_text("html")).collect())
    assert [got[i] for i in range(len(pages))] == want


def test_wrappers_with_telling_names_keep_the_article():
    comments = f'<div id="comments"><article class="comment"><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></article></div>'
    text = f"<h1>Head</h1><p>{LONG}</p><p>{LONG}</p>"
    want = f"Head\n\n{LONG}\n\n{LONG}"
    for wrapper in ('div class="content has-sidebar"', 'form action="/"', 'div id="search-page"'):
        end = wrapper.split()[0]
        aside = f'<div class="sidebar">{MENU}</div><div class="ad">Buy now!</div>'
        assert main_text(f"<body><{wrapper}><article>{text}</article>{aside}{comments}</{end}></body>") == want
        assert main_text(f"<body><div>{MENU}</div><{wrapper}><div>{text}</div>{aside}</{end}></body>") == want
    assert main_text(f"<body><main>{text}</main>{comments}{comments}</body>") == want


def test_articles_keep_all_their_sections():
    sections = "".join(f"<section><h2>Part {n}</h2><p>{LONG * n}</p><p>{LONG}</p></section>" for n in range(1, 5))
    want = ["Title", *(line for n in range(1, 5) for line in (f"Part {n}", LONG * n, LONG))]
    related = f"<div><h3>Related</h3>{MENU}</div>"
    for tag in ("article", "div"):
        page = f"<body>{MENU}<{tag}><h1>Title</h1>{sections}</{tag}>{related}<footer>us</footer></body>"
        assert main_text(page).split("\n\n") == want
    short = f"<body>{MENU}<article><h1>Title</h1><p>By me</p><div><p>{LONG}</p><p>{LONG}</p></div><div><p>Done.</p>{MENU}</div></article></body>"
    assert main_text(short).split("\n\n") == ["Title", "By me", LONG, LONG, "Done."]


def test_comments_go_even_if_they_are_longer_than_the_post():
    comments = "".join(f'<div class="comment-body"><p>{LONG} {LONG}</p></div>' for _ in range(8))
    for name in ('id="comments"', 'class="post-footer comments-area"', 'class="replies"'):
        page = f'<body class="with-comments"><div class="post"><h1>Post</h1><p>{LONG}</p></div><div {name}>{comments}</div></body>'
        assert main_text(page) == f"Post\n\n{LONG}"
    page = f'<body><div class="post has-comments"><h1>Post</h1><p>{LONG}</p><div class="comments">{comments}</div></div></body>'
    assert main_text(page) == f"Post\n\n{LONG}"


def test_unclosed_and_stray_tags_take_linear_time():
    count = 60_000
    pages = ["<div>" * count + "deep" + "</span>" * count, "<p><div>" + "<b>" * count + "<p>x</p>" * count]
    for page in pages:
        begun = time.process_time()
        assert main_text(page)
        assert time.process_time() - begun < 15
