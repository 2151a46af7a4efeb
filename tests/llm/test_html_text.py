from vaultscope.llm import html_text

LONG = "Many words stand in this paragraph so that it looks like the text of an article and not like a menu"
PAGE = f"""<!DOCTYPE html><html><head><title>Not this</title><style>p{{}}</style><script>var t="</p><p>no";</script></head>
<body><header><h1>Site</h1></header><nav><ul><li><a href="/a">One</a><li><a href=/b>Two</a></ul></nav>
<div class="ad">{LONG}</div><div id='cookie-notice'>{LONG}</div>
<article><header><h1>Fish &amp; chips</h1></header><p>Is.<p>{LONG},<br>with <b>bold</b>&nbsp;and&#32;<a title="a>b" href="#">links</a>
  and   1 < 2.<aside>{LONG}</aside><!-- <p>hidden</p> --><p>caf&eacute;</p><form>{LONG}<textarea>{LONG}</textarea></form>
<section class="comments"><article class="comment"><p>{LONG}</p></article></section></article>
<article class="comment"><p>{LONG}</p></article><footer>&copy; {LONG}</footer>"""


def test_article_text_without_its_frame():
    assert html_text.main_text(PAGE).split("\n") == ["Fish & chips", "Is.", f"{LONG}, with bold and links and 1 < 2.", "café"]


def test_pages_without_marked_article_are_told_by_words_and_links():
    menu = "".join(f'<li><a href="/{i}">Go {i}</a></li>' for i in range(9))
    page = f"<div><ul>{menu}</ul></div><div><p>{LONG}</p><p>Short one.</p><p>{LONG} again</p></div><div>Imprint</div><ul>{menu}</ul>"
    assert html_text.main_text(page).split("\n") == [LONG, "Short one.", f"{LONG} again"]


def test_short_article_blocks_stay_beside_links():
    links = "".join(f'<li><a href="/{i}">Go {i}</a></li>' for i in range(4))
    page = f"<article><h1>Title</h1><p>{LONG}</p><h2>See</h2><ul>{links}</ul><p>{LONG}</p><p>That was all.</p></article><footer><ul>{links}</ul></footer>"
    assert html_text.main_text(page).split("\n") == ["Title", LONG, "See", "Go 0", "Go 1", "Go 2", "Go 3", LONG, "That was all."]
    page = f"<div><p>{LONG}</p><p>With this sentence the text ends.</p></div><ul>{links}</ul>"
    assert html_text.main_text(page).split("\n") == [LONG, "With this sentence the text ends."]


def test_boxes_around_the_whole_page_are_no_frames():
    article, main = (f"<{t}><p>{LONG}</p><aside><article>{LONG}</article></aside></{t}>" for t in ("article", "main"))
    rest = f'<section class="comments"><article>{LONG}</article></section><article class="ad">{LONG}</article><div class="ads">{LONG}</div>'
    for box in ("div class='layout with-sidebar'", "div class='page sidebar'", "form action=/", "form class=search", "header", "div id=has-menu"):
        for inner in (article, main, f"<div>{article}</div>"):
            assert html_text.main_text(f"<{box}><nav>Go</nav>{inner}{rest}</{box.split()[0]}>") == LONG
    assert html_text.main_text(f"<form><nav>Go</nav><div><p>{LONG}</p></div><div class='site-footer'>{LONG}</div></form>") == LONG
    assert html_text.main_text(f"<div><p>{LONG}</p></div><aside><article>Another text</article></aside><form>Your name</form>") == LONG


def test_every_kind_of_block_counts_in_an_article():
    words, shares = (0, 1, 4, 9, 17, 40, 200), (0.0, 0.3, 0.75, 1.0)
    sides = [(w, s) for w in words for s in shares]
    assert all(html_text.is_main((*b, *before, *after, 1)) for b in sides[4:] for before in sides for after in sides)


def test_odd_pages(spark):
    pages = ["", None, "<", "<p", "text only, but enough words to be read as text", "<article>" * 3000 + "deep", "<!-- open", "<p a='>x</p>"]
    rows = [(i, None, p) for i, p in enumerate(pages)] + [(0, "u", "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text")
    out = {r.page_id: r for r in html_text.extract_pages(table).collect()}
    assert len(out) == len(pages) and all(r.n_chars == len(r.text) for r in out.values())
    assert out[1].text == "" and out[4].text == pages[4] and out[5].text == "deep"
    assert html_text.extract_pages(table.where("false")).count() == 0
