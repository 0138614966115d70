"""Main text of invented pages, and wrapper alignment."""

import time

import pytest

from vintage.llm.page_wrappers import DATA, Slot, aligned, blocks, extracted_pages, main_text, stream

PAGE = ("<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
        "<nav><ul><li><a href='/'>Home</a></li></ul></nav><!-- ad --><div class='ad'>Buy this</div>"
        "<article><h1>A &amp; B</h1><p><b>First   text<br>more<br><p>Second</p>{more}</article>"
        "<div class='comments'><p>I disagree</p></div><footer>&copy; example</footer>{end}")


def test_extraction(spark):
    rows = [(1, "http://a.test/1", PAGE.format(more="", end="</body></html>")),
            (2, "http://a.test/2", PAGE.format(more="<ul><li>x</li><li>y</li></ul>", end="")),
            (3, "http://b.test/", "<div id=menu>M</div><div class=story><p>One</p><p>Two</p></div>"),
            (4, None, None), (5, "odd", ""), (5, "odd", "")]
    got = extracted_pages(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    texts = {r.page_id: (r.text, r.n_chars) for r in got}
    assert len(got) == len(rows)
    assert texts[1][0] == "A & B\n\nFirst text more\n\nSecond"
    assert texts[2][0] == "A & B\n\nFirst text more\n\nSecond\n\nx\n\ny"
    assert texts[3] == ("One\n\nTwo", 8)
    assert texts[4] == texts[5] == ("", 0)


def test_alignment_makes_differences_optional():
    assert aligned([Slot(1, 7), Slot(2, 8)], [Slot(1, 7), Slot(3, 9), Slot(2, 5, repeated=True)]) == [
        Slot(1, 7), Slot(3, 9, optional=True), Slot(2, DATA, repeated=True)]


def test_repeated_groups_fold_into_one():
    page = "<div>" + "<section><p>a</p></section><ul><li>b</li><li>c</li></ul>" * 5 + "</div>"
    slots, place = stream(blocks(page))
    assert len(slots) == 2 and all(slot.repeated for slot in slots)
    assert place == [0, 1, 1] * 5


def test_only_asides_are_left_out():
    texts = lambda html: [block.text for block in blocks(html)]
    assert texts("<body class='has-sidebar'><div class='content with-sidebar'><p>A</div><div class=site-footer>F</div>") == ["A"]
    assert texts("<article class=widget><div class='article-header'><h1>T</h1></div><figure><figcaption>C</figcaption></figure></article>") == ["T", "C"]
    assert texts("<div id=sidebar-container><p>Lead</p><main><p>A</p></main></div><div class=comments><article>no</article></div>") == ["Lead", "A"]
    assert texts("<div class=post><p>A</div><div class=comments><article>no</article></div>") == ["A"]


def test_paragraphs_lists_and_sibling_sections_stay(spark):
    mixed = "<div class=tabs><a href=/>Home</a> <a href=/b>B</a></div><div class=story><h1>T</h1><p>A<ul><li>x<li>y</ul><p>B<ul><li><a href=/z>z</a><li>w</ul><p>C</div>"
    split = "<div class=page><section class=intro><p>A</section><section class=body><p>B<p>C</section></div>"
    rows = [(1, "http://a.test/1", mixed), (2, "http://b.test/1", split), (3, "http://b.test/2", split.replace("A", "D"))]
    got = {r.page_id: r.text.split("\n\n") for r in extracted_pages(
        spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {1: ["T", "A", "x", "y", "B", "z", "w", "C"], 2: ["A", "B", "C"], 3: ["D", "B", "C"]}


@pytest.mark.parametrize(("html", "text"), [
    ("<html><head><title>T</title><body><p>A</p>", "A"),  # head has no end tag
    ("<body><form action=/><div class=story><h1>T</h1><p>A</p></div><label>Name</label></form>", "T\n\nA"),
    ("<body><form><p>A</p></form>", "A"),
    ("<article><p>A</p><svg viewBox='0 0 1 1' /><p>B</p></article>", "A\n\nB"),
    ("<article><svg><path d='M0'/><text>no</text></svg><select-box>A</select-box><p>B</article>", "A\n\nB"),
    ("<article><p>A</p><p class=advert>no</p><ul><li class='ad'>no</li><li>B</ul><table><tr><td class=sidebar><div>no</div><td>C</table></article>",
     "A\n\nB\n\nC"),
    ("<article><h1>T</h1><p>A</p><article><p>I disagree</p></article><article><p>Me too</p></article></article>", "T\n\nA"),
    ("<main><article><h1>T</h1><p>A</p></article><article><h3><a href=/b>Other</a></h3><p>Teaser</p></article></main>", "T\n\nA"),
    ("<article><h2><a href=/a>One</a></h2><p>A</p></article><article><h2><a href=/b>Two</a></h2></article>", "One\n\nA\n\nTwo"),
    ("<div><p class='x\"\">A</p><p class=\"y\">B</p></div>".replace("'", '"', 1), "A\n\nB"),  # a quote too many
    ("<p>1 < 2 &amp; 3</p><script>'<p>no</p>'", "1 < 2 & 3"),
])
def test_whole_main_text_and_nothing_else(html, text):
    assert main_text(html) == text


def test_texts_of_the_template_are_found_by_comparing_pages(spark):
    page = ("<div class=x1><p>Welcome to our site</p></div><{0}><h1>Story {1}</h1><p>All about {1}</p><p>As ever</p>"
            "<div class=x2><p>Do you like this? Join us</p></div></{0}>")
    rows = [(i, f"http://{tag}.test/{i}", page.format(tag, i)) for tag in ("article", "div") for i in range(40)]
    rows += [(100, "http://alone.test/", page.format("article", 100))]
    got = extracted_pages(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert len(got) == len(rows)
    for row in got:
        story = f"Story {row.page_id}\n\nAll about {row.page_id}\n\nAs ever"
        assert row.text == (story if row.page_id < 100 else story + "\n\nDo you like this? Join us")


def test_time_grows_with_the_length_of_a_page():
    html = "<div>a<section class=b>c" * 20_000
    start = time.monotonic()
    assert len(main_text(html)) == 40_000 * 3 - 2
    assert time.monotonic() - start < 20


def test_no_pages(spark):
    assert extracted_pages(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
