"""Main text of pages made up for the test."""

import time

from ordersight.llm.html_extraction import extract_main_text, html_extraction, main_text

PAGE = """<!DOCTYPE html><html><head><title>T &amp; x</title><style>p{}</style><script>var a="</p><article>no";</script></head>
<body><nav><ul><li>Home</li></ul></nav><header>Top</header><!-- <p>gone</p> --><div class="ad">Buy</div>
<article><h1>Caf&eacute;&nbsp;&#233; &lt;b&gt;</h1><p><b>One<i>two</i><br><p>three
  four</p><aside>side</aside><form>f<input value=x></form><section id="comments"><p>Nice!</p></section>
<div class="cookie-notice">ok?</div><ul><li>a<li>b</ul><table><tr><td>1<td>2</table></article><footer>&copy; x</footer>"""


def test_article_without_furniture():
    assert main_text(PAGE) == "Café é <b> Onetwo three four a b 1 2"
    assert main_text("<main><p>x</p><nav>n</nav></main><p>y") == "x"
    assert main_text("<div>plain <span>te</span>xt</div><footer>f</footer>") == "plain text"
    assert main_text("just text &amp") == "just text &"
    assert main_text("<article>a<article>b</article></article><article class='comment'>c</article>") == "a b"
    assert main_text(None) == main_text("") == main_text("<") .replace("<", "") == ""


def test_parts_of_names_never_remove_an_article():
    assert main_text('<article class="post category-social"><p>kept</p></article>') == "kept"
    for name in ("has-sidebar", "content-sidebar-wrap"):
        assert main_text(f'<div class="{name}"><div class="ad-slot">no</div><article><p>kept</p></article></div>') == "kept"
    assert main_text('<article>a</article><div class="comments-area"><article class="comment even">no</article></div>') == "a"


def test_deeply_nested_pages_take_little_time():
    start = time.process_time()
    assert main_text("<div><font>" + "<font>" * 20_000 + "deep") == "deep"
    assert time.process_time() - start < 2


def test_template_of_a_site_goes(spark):
    page = lambda i: f"<body><div class=top>Site of the year</div><div class=text><p>Story {i} is about {i * i}</p></div><div class=end>All rights</div>"
    rows = [(i, f"http://site.example/{i}", page(i), "x") for i in range(8)]
    rows += [(50 + i, "http://copy.example/", page(1), "x") for i in range(20)] + [(90, None, None, None), (91, "", "", ""), (92, "nohost", page(3), None)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert all(got[i] == f"Story {i} is about {i * i}" for i in range(8))
    assert got[50] == "Site of the year Story 1 is about 1 All rights"  # copies of one page don't tell its template
    assert got[90] == got[91] == "" and got[92].startswith("Site") and len(got) == 31


def texts(spark, pages):
    rows = [(i, f"http://site.example/{i}", html) for i, html in enumerate(pages)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_lists_that_near_copies_share_stay(spark):
    copy = lambda i: f"<{{0}}><p>Edition {i}</p><ul><li>flour<li>milk</ul></{{0}}>"
    others = [f"<p>Story {i}</p>" for i in range(6)]
    for tag in ("article", "main", "div"):
        assert texts(spark, [copy(i).format(tag) for i in range(4)] + others)[:4] == [f"Edition {i} flour milk" for i in range(4)]
    assert texts(spark, [copy(i).format("article") for i in range(4)])[3] == "Edition 3 flour milk"


def test_only_pages_that_show_the_repeated_text_lose_it(spark):
    page = lambda i: f"<h1>Story {i}</h1><div class=text>{'Subscribers only' if i < 36 else f'All about {i}'}</div>"
    assert texts(spark, map(page, range(40))) == [f"Story {i}" if i < 36 else f"Story {i} All about {i}" for i in range(40)]


def test_pages(spark, data_dir):
    pages = {r.page_id: r for r in spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").collect()}
    import html
    import re
    for r in html_extraction(spark, f"{data_dir}/sf0.001").collect():
        article = re.search(r"<article>(.*?)(</article>|$)", pages.pop(r.page_id).html, re.S)[1]
        blocks = re.sub(r"</?(p|h1|br)>", " ", article)
        assert r.text == " ".join(html.unescape(re.sub(r"</?b>", "", blocks)).split()) and r.n_chars == len(r.text)
    assert not pages
