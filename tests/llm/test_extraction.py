from cardledger.llm import extraction as X

SCHEMA = "page_id long, url string, html string, text string, region int"
#: Pages made up for the test, all of one host but with different menus and paragraphs.
PAGE = (
    '<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><ul>{menu}</ul></nav>'
    '<div class="ad-box ad">Buy</div><div id="post-{n}" class="text"><h1>Head {n} &amp; more</h1>{body}'
    '<div class="comments"><p>First!</p></div></div><footer>&copy; host</footer></body></html>'
)


def page(n):
    body = "".join(f"<p>Part {i} of\n  page&nbsp;{n} with <b>some</b> text<br>" for i in range(1 + n % 4))
    return PAGE.format(n=n, menu="".join(f"<li><a href=/{i}>Link {i}</a>" for i in range(2 + n % 3)), body=body)


def expected(n):
    return "\n".join([f"Head {n} & more", *(f"Part {i} of page {n} with some text" for i in range(1 + n % 4))])


def test_pages_of_one_host(spark):
    rows = [(n, f"http://h.org/{n}", page(n), "", 0) for n in range(40)]
    rows += [(50, "http://h.org/x", None, "", 0), (51, None, "", "", 0), (52, "http://h.org/y", "<p>Only</p> this &lt;b", "", 0), (3, "http://h.org/3", page(3), "", 0)]
    found = sorted((r.page_id, r.text) for r in X.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect())
    wanted = [(n, expected(n)) for n in (*range(40), 3)] + [(50, ""), (51, ""), (52, "Only\nthis <b")]
    assert found == sorted(wanted)
    assert X.extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_wrapper_has_slots_options_and_repeats():
    wrapper = str(X.infer_wrapper([
        "<body><ul><li>a<li>b</ul><h1>Same</h1><p>x</body>",
        "<body><ul><li>c</ul><h1>Same</h1><table><tr><td>1</table><p>y<p>z</body>",
    ]))
    assert wrapper == "page(body(ul(li(#text)+) h1(Same) table(tr(td(1)))? p(#text)+))"


def test_article_wins_over_longer_surroundings():
    long_menu = "<div class=menu>" + "<p>entry</p>" * 50 + "</div>"
    html = f"<body><header>Site</header>{long_menu}<main><article><header><h1>A</h1></header><p>b</p><form>f</form></article><aside>c</aside></main></body>"
    assert X.main_text(html, None) == "A\nb"


def test_long_and_broken_pages():
    assert X.main_text("<div><p>" + "word " * 200_000, None).count("word") == 200_000
    assert X.main_text("<p title='unclosed>text", None) is not None
    assert X.main_text("a <!-- never closed", None) == "a"


def test_classes_that_name_what_is_beside_an_element():
    html = '<body><div class="page no-sidebar has-comments"><p>a</p><p>b</p></div><ol class="commentlist"><li>c</li></ol><div class="left-sidebar">d</div></body>'
    assert X.main_text(html, None) == "a\nb"


def test_text_beside_the_largest_element_is_kept():
    story = "<p>" + "story " * 50
    html = f"<html><body><header>Site</header><nav>Menu</nav><div><h1>Head</h1><p>Lead</p><div>{story}</div></div><footer>f</footer></body></html>"
    wanted = "Head\nLead\n" + ("story " * 50).strip()
    assert X.main_text(html, None) == wanted
    assert X.main_text(html.replace("<div><h1>", "<h1>").replace("</div></div>", "</div>"), None) == wanted


def test_rare_layouts_of_a_host_keep_their_text(spark):
    usual = '<body><div class="content"><p>Text {n}</p></div></body>'
    beside = '<body><div class="content"><p>Lead {n}</p></div><article><p>Story {n}</p></article></body>'
    within = '<body><div class="content"><p>Lead {n}</p><article><p>Story {n}</p></article></div></body>'
    rows = [(n, f"http://h.org/{n}", (beside if n == 7 else within if n == 8 else usual).format(n=n), "", 0) for n in range(200)]
    found = {r.page_id: r.text for r in X.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {n: f"Lead {n}\nStory {n}" if n in (7, 8) else f"Text {n}" for n in range(200)}


def test_stored_wrappers_are_whole():
    wrapper = X.infer_wrapper([page(n) for n in range(5)])
    assert X._load(X._dump(wrapper)) == wrapper


def test_classes_about_a_subject_are_text():
    story = '<div class="post share-buttons-on"><p>Story</p><section class="related-work"><p>Work</p></section><section class="search-algorithms">Search</section></div>'
    html = f'<body>{story}<div class="share-buttons">Share</div><div class="related-posts"><p>More</p></div></body>'
    assert X.main_text(html, None) == "Story\nWork\nSearch"


def test_comments_may_be_articles():
    html = '<body><article class="post"><p>Story</p></article><article class="comment"><p>First!</p></article></body>'
    assert X.main_text(html, None) == "Story"


def test_formulas_are_text():
    html = "<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p></article>"
    assert X.main_text(html, None) == "So x=2 holds."


def test_very_deep_pages(spark):
    deep = "<div>" * 5000 + "<p>In</p><div>side</div>text" + "</div>" * 4990 + "<p>after</p>" + "</div>" * 10 + "<p>end</p>"
    aside = "<div>" * 400 + "<p>Text</p><nav><div>Menu</div></nav><p>more</p>" + "</div>" * 400
    rows = [(1, "http://h.org/1", f"<body>{deep}</body>", "", 0), (2, "http://i.org/2", f"<body>{aside}</body>", "", 0)]
    found = {r.page_id: r.text for r in X.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: "In\nside\ntext\nafter\nend", 2: "Text\nmore"}
