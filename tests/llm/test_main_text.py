"""Main text of made-up pages, and of the given ones against a plain cut of their article element."""

import html
import re

import pytest

from coachline.llm import main_text

PROSE = "Rain fell on the old harbour all night, and the boats stayed in. "

CASES = [
    (None, ""),
    ("", ""),
    ("<p></p>", ""),
    ("just text", "just text"),
    ("<nav><a href=x>Home</a></nav><article><h1>T</h1><p><b>T<br><p>a&amp;b \n c</p></article><footer>f</footer>", "T T a&b c"),
    ("<body><header>Site</header><main><header><h1>Head</h1></header><p>One<b>two</b></p></main><aside>x</aside>", "Head Onetwo"),
    (f"<div id=menu><a>m</a></div><div><div><p>{PROSE}<p>{PROSE}</div></div><div class='user-comments'>{PROSE}</div>", f"{PROSE}{PROSE}".strip()),
    (f"<div><p>{PROSE * 30}</p><p>short</p><script>if (a</p>b)</script></div><form>q</form>", f"{PROSE * 30}short"),
    ("<article>" + "<div>" * 3000 + "deep" + "</article>", "deep"),
    (f"<div>{f'<p>{PROSE}</p>' * 10}</div><div>{f'<p>{PROSE}</p>' * 10}</div>", (PROSE * 20).strip()),
    (f"<form><nav>Home</nav><article><p>{PROSE}</p></article><div class=comments>{PROSE}</div></form>", PROSE.strip()),
    (f"<form><nav>Home</nav><div><p>{PROSE}</p><p>{PROSE}</p></div></form>", (PROSE * 2).strip()),
    (f"<main><h1>T</h1><form><p>{PROSE}</p></form></main>", f"T {PROSE}".strip()),
    (f"<div class=search-page><p>{PROSE}</p></div>", PROSE.strip()),
    (f"<div class='page has-sidebar'><p>{PROSE}</p><div class=sidebar>{PROSE * 2}</div></div>", PROSE.strip()),
    (f"<body class='no-sidebar'><div class='no-sidebar'><article>{PROSE}</article></div>", PROSE.strip()),
    (f"<h1>T</h1><section><h2>A</h2><p>{PROSE * 5}</p></section><section><h2>B</h2><p>{PROSE * 5}</p></section>", f"T A {PROSE * 5}B {PROSE * 5}".strip()),
    (f"<div><h1>T</h1></div><div><p>{PROSE * 5}</p><p>{PROSE * 5}</p></div><div><p>The end.</p></div>", f"T {PROSE * 10}The end."),
    (f"<header>Site</header><div><header><h1>T</h1></header><p>{PROSE}</p></div>", f"T {PROSE}".strip()),
    (f"<article><div class=share-price>7</div><div class='search-results'>8</div><p id=related-work>{PROSE}</p></article>", f"7 8 {PROSE}".strip()),
    (f"<div><p>{PROSE * 5}</p></div><div>© 2024 Harbour News. All rights reserved.</div>", (PROSE * 5).strip()),
    (f"<div><p>{PROSE * 5}</p></div><div><a href=a>One story</a> <a href=b>Another story</a></div>", (PROSE * 5).strip()),
    (f"<p>{PROSE}</p><form><h3>News</h3><p>{PROSE * 30}</p><input name=mail></form>", PROSE.strip()),
    ("<article>a<!-- no --><p hidden>b</p>&copy;&nbsp;c</article", "a © c"),
]


@pytest.mark.parametrize("page, text", CASES)
def test_cases(page, text):
    assert main_text.extract(page) == text


def test_pages_of_the_table(spark, sf001):
    rows = main_text.page_texts(spark, sf001).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        plain = html.unescape(re.sub(r"<[^>]+>", lambda m: "" if re.match(r"</?b>", m[0]) else " ", article))
        assert r.text == " ".join(plain.split())
        assert r.n_chars == len(r.text)


def test_other_columns_stay(spark):
    pages = spark.createDataFrame([(1, "<p>x", None), (2, None, "y")], "n long, html string, url string")
    assert [tuple(r) for r in main_text.main_texts(pages).collect()] == [(1, "<p>x", None, "x"), (2, None, "y", "")]
