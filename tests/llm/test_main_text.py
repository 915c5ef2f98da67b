"""Extraction from small made-up pages."""

import time

from ratewise.llm.main_text import main_text, page_texts

PROSE = "The river rose in spring, as it always had, and the mill stood idle for a week. " * 3
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies, as you know, and much more than that, really, a lot of them.</div>
<div id="main"><article><header><h1>Head&shy;line &amp; more</h1></header><p>{PROSE}<p>Second <b>bo</b>ld&nbsp;one<br>two
<!-- <p>gone</p> --><ul><li>point<li>other</ul><form><p>Your mail, please</p></form>
<div class="ad">Buy, buy, buy</div></article>
<section class="comments"><p>{PROSE} says a reader</p></section></div>
<aside><p>{PROSE}</p></aside><footer>&copy; us</footer></body></html>"""


def test_article_without_surroundings():
    headline = "Head­line & more"
    assert main_text(PAGE) == f"{headline} {PROSE.strip()} Second bold one two point other"


def test_page_without_semantic_elements():
    page = f"<body><div class=menu><a href=x>one</a></div><div><p>{PROSE}</p><p>{PROSE}</p></div><div><a href=y>{PROSE}</a></div>"
    assert main_text(page) == f"{PROSE}{PROSE}".strip()


def test_long_article_keeps_headline_and_short_blocks():
    long = f"<p>{PROSE * 2}</p>" * 30
    text = " ".join([PROSE.strip()] * 60)
    inner = f"<h1>Headline</h1><p>By us</p><div>{long}</div><section><h2>Note</h2><p>Short.</p></section>"
    whole = f"Headline By us {text} Note Short."
    assert main_text(f"<body><p>Beside</p><article>{inner}</article>") == whole
    assert main_text(f"<main>{inner}</main>") == whole
    shorter = f"<p>{PROSE * 2}</p>" * 10
    parts = f"<div><h1>Headline</h1><p>By us</p><div>{long}</div><h2>More</h2><div>{shorter}</div><div><a href=x>Next</a></div></div>"
    assert main_text(parts) == f"Headline By us {text} More " + " ".join([PROSE.strip()] * 20)


def test_form_around_the_page():
    fields = "<input type=hidden name=a><input name=q><button>Go</button>"
    assert main_text(f"<body><form>{fields}<nav>menu</nav><div><h1>Head</h1><p>{PROSE}</p></div></form>") == f"Head {PROSE.strip()}"
    assert main_text(f"<form>{fields}<div><p>{PROSE * 4}</p></div></form>") == (PROSE * 4).strip()
    assert main_text(f"<div><p>{PROSE}</p><form><p>Your mail, please</p>{fields}</form></div>") == PROSE.strip()


def test_headings_and_headers():
    article = f'<article><h2 class="section-header">Part</h2><p>{PROSE}</p></article>'
    assert main_text(article) == f"Part {PROSE.strip()}"
    assert main_text(f"<div><header><h1>Headline</h1></header><p>{PROSE}</p></div>") == f"Headline {PROSE.strip()}"
    site = f"<div><header><h1>Site</h1></header><div><h1>Headline</h1><p>{PROSE}</p></div></div>"
    assert main_text(site) == f"Headline {PROSE.strip()}"


def test_time_grows_with_the_page_only():
    began = time.process_time()
    main_text("<div>" * 100_000 + "<b>x" + "</section>" * 100_000)
    main_text("<! " * 100_000)
    main_text("<div>" * 50_000 + "<li>x</td>" * 50_000)
    assert time.process_time() - began < 10


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<html><body></body></html>") == ""
    assert main_text("only text, no markup") == "only text, no markup"
    assert main_text("a < b and c > d") == "a < b and c > d"
    assert main_text("<p>cut <b") == "cut"
    assert main_text("<script>never closed <p>x</p>") == ""
    deep = "<div>" * 30_000 + "deep, very deep" + "</div>" * 30_000
    assert main_text(deep) == "deep, very deep"
    assert main_text("<p>" + "word, " * 200_000 + "</p>").count("word") == 200_000


def test_table(spark, tmp_path):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'z' as text", "0 as n_chars")
    table.write.parquet(str(tmp_path / "pages.parquet"))
    got = sorted(tuple(r) for r in page_texts(spark, str(tmp_path)).collect())
    text = main_text(PAGE)
    assert got == [(1, "u", text, len(text)), (1, "u", text, len(text)), (2, None, "", 0)]
