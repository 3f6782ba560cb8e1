"""Main text of made-up web pages."""

from __future__ import annotations

import re

from marquee.llm import jobs
from marquee.llm.page_text import extract_text, host_templates, main_text

PAGE = """<!doctype html><html><head><title>Not &amp; this</title><style>p{}</style></head><body class="has-sidebar">
<header class="site-header">Site</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
<main><article class="post"><header><h1>A  title</h1></header><p>One&nbsp;&lt;b&gt; <b>bold</b> word<p>Two<br>lines &copy; 2020
<script>var t = "</p>";</script><ul><li>first<li><a href="x">second</a></ul><table><tr><td>a<td>b</table>
<div class="ad">Buy</div><form>Name <input name=a></form><aside>More</aside><footer>Tags</footer></article>
<section id="comments"><article>Nice!</article></section></main><footer>Imprint</footer></body></html>"""


def test_an_article_without_what_surrounds_it():
    assert main_text(PAGE) == "A title\nOne <b> bold word\nTwo lines © 2020\nfirst\nsecond\na\nb"
    assert main_text("") == "" and main_text("just text & more <") == "just text & more <"
    assert main_text("<div><a href=a>Link</a></div><div>Text <a href=b>x</a> of it</div><!-- open") == "Text x of it"
    assert main_text("<p>cut off <a href='/x") == "cut off"
    assert main_text("<p>" * 3000 + "deep" + "<div>" * 3000 + "er") == "deep\ner"


def test_texts_shared_by_a_host_are_its_template(spark):
    own = lambda i: f"<p>Page {i} has a text of its own, told at some length.</p><p>It goes on for page {i} as well.</p>"
    rows = [(i, "http://one.example/a", f"<body><div>Read us daily!</div><div>{own(i)}</div></body>") for i in range(30)]
    # A passage that some pages quote is theirs; pages that are copies of each other keep their text.
    rows += [(100 + i, "http://ONE.example/b", f"<body><div>Read us daily!</div><div>{own(100 + i)}<p>A shared passage.</p></div></body>") for i in range(15)]
    rows += [(200 + i, "https://two.example?x", "<body><p>The same page again.</p><p>All of it.</p></body>") for i in range(20)]
    rows += [(300, None, None), (301, None, ""), (None, "no host", "<p>Text</p>"), (0, *rows[0][1:])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    assert {row.host for row in host_templates(pages).collect()} == {"one.example", "two.example"}
    found = extract_text(pages).collect()
    assert len(found) == len(rows)
    plain = lambda html: "\n".join(re.findall(r"<p>(.*?)</p>", html or ""))
    assert sorted((row.page_id or -1, row.text, row.n_chars) for row in found) == sorted((i or -1, plain(html), len(plain(html))) for i, _, html in rows)
    assert extract_text(pages.limit(0)).count() == 0


def test_stored_pages_give_their_articles(spark, small_dir):
    pages = {row.page_id: row.html for row in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    found = jobs.page_texts(spark, small_dir).collect()
    assert len(found) == len(pages)
    for row in found:
        inside = re.search(r"<article>(.*?)(</article>|\Z)", pages[row.page_id], re.S)[1]
        assert len(row.text.split("\n")) == len([block for block in re.split("<[^b>/]*>|</p>|</h1>", inside) if re.sub("<[^>]*>", "", block).strip()])
