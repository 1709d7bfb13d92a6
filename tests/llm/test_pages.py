import time

from quill.llm import html_extract

PAGE = "<html><head><title>T</title><style>p{}</style><script>x='</p>'</script></head><body>%s</body></html>"


def text(html):
    return html_extract.main_text(html_extract.blocks(html), None)


def test_article_without_its_surroundings():
    html = PAGE % ("<nav><ul><li>Menu</li></ul></nav><div class='top ad'>Buy</div><article><h1>Head &amp; tail</h1>"
                   "<p><b>Bo</b>ld  a&lt;b\n&nbsp;c<br>next<p>open &copy<aside>side</aside><form>f<input></form>"
                   "<section id=comments><p>me too</section>last</article><footer>&copy; x</footer>")
    assert text(html) == "Head & tail Bold a<b c next open © last"


def test_wrappers_of_an_article_are_no_surroundings():
    for wrapper in ("div class='content-sidebar-wrap'", "div class=has-sidebar", "div class='page header'", "form"):
        html = PAGE % f"<{wrapper}><nav>Menu</nav><article class='post comments-open share'><p>kept</article>"
        assert text(html) == "kept"
    assert text(PAGE % "<main><div class=banner><p>intro<article>kept</article></div><div class='big ad'>Buy") == "intro kept"


def test_malformed_pages():
    assert text("") == "" and text("plain  words") == "plain words"
    assert text("<article><p>cut off &am") == "cut off &am"
    assert text("<p>a < b and c > d</p><p title=\"x>y\">e</p><!-- gone") == "a < b and c > d e"
    assert text("<p>one</p></div></nav><script>never closed <p>two") == "one"
    assert text("<div class=\"ad\"><p>ad</div><p>kept") == "kept"
    assert text("<article>" * 3000 + "deep") == "deep"


def test_common_lines_are_a_longest_common_subsequence():
    a, b = list("abcxdef"), list("abydzefc")
    assert [a[i] for i in sorted(html_extract.common_lines(a, b))] == list("abdef")
    assert html_extract.common_lines([], b) == set() == html_extract.common_lines(a, [])


def test_neighbours_reveal_template_lines(spark):
    def page(body):
        return PAGE % f"<div>Site name</div><p>{body}</p><div>All rights reserved</div>"

    rows = [(1, "http://a.example/x/1", page("first")), (2, "http://a.example/x/2?q=1", page("second")),
            (3, "https://A.example/x/3", page("third")), (4, "http://a.example/x/3", page("third")),
            (5, "http://b.example/", page("alone")), (6, None, None), (7, "not a url", ""),
            (8, "http://a.example/x/4", PAGE % "<main><p>Site name</p></main>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    found = {r["page_id"]: r["text"] for r in html_extract.extract(pages, "page_id", "url", "html").collect()}
    assert found == {1: "first", 2: "second", 3: "third", 4: "third", 5: "Site name alone All rights reserved",
                     6: "", 7: "", 8: "Site name"}


def test_articles_protect_only_their_own_lines(spark):
    def page(body, note):
        return PAGE % f"<p>Site name</p><article><p>{body}<p>shared passage</article><p>{note}"

    rows = [(i, f"http://a.example/{i}", page(f"body {i}", f"note {i}")) for i in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_extract.extract(pages, "page_id", "url", "html").collect()}
    assert found == {i: f"body {i} shared passage note {i}" for i in range(3)}
    assert html_extract.extract(pages.limit(0), "page_id", "url", "html").count() == 0


def test_stray_end_tags_cost_no_more_than_others():
    start = time.process_time()
    assert text("<b>" * 60_000 + "</i>" * 60_000 + "x") == "x"
    assert time.process_time() - start < 5
