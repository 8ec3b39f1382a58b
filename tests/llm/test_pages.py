"""Page text and site lists on small made-up pages and captures."""

from __future__ import annotations

import datetime as dt

import pytest

from moraflow.llm import page_text, site_lists


@pytest.mark.parametrize(("html", "text"), [
    ("<p>one<p>two</p>three", "one\n\ntwo\n\nthree"),
    ("<title>no</title><style>p{}</style><script>var t='<p>x</p>'</script>a &amp; b&nbsp;c", "a & b\xa0c"),
    ("<div hidden>x</div><span style='color:red; display: none'>y</span><b>seen</b> too", "seen too"),
    ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>", "- a\n- b\n  3. c\n  4. d"),
    ("<table><tr><th>n<th>name<tr><td>10<td>x<tr><td>7<td>long name</table>", "n   name\n10  x\n7   long name"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h</table>", "a  b  c\n   d  e\nf  g  h"),
    ("<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<pre>a\n  b</pre>c<br>d", "a\n  b\n\nc\nd"),
    ("text <table><tr><td><ul><li>in cell</ul><td>x</table>", "text\n\n- in cell  x"),
    ("so <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mrow><mi>a</mi><mo>+</mo><mn>2</mn></mrow></mfrac></math> holds", "so x=1/(a+2) holds"),
    ("<math><semantics><msup><mi>x</mi><mn>2</mn></msup><annotation>x^{2}</annotation></semantics></math>", "x^2"),
    ("<math><msubsup><mi>x</mi><mi>i</mi><mn>2</mn></msubsup></math>", "x_i^2"),
    ("a<svg><title>no</title><defs><text>no</text></defs><path/><text>one <tspan>label</tspan></text><text>two</text></svg>b", "a one label two b"),
    ("<div>a<svg/>b<math/>c</div>d", "abc\nd"), ("<svg><defs/><text>seen</text></svg>", "seen"),
    ("<textarea>first\n  second</textarea>", "first\n  second"),
    ("<textarea>\na &lt; <b>c</b></textarea> d", "a < <b>c</b> d"), ("<textarea>open <p>x", "open <p>x"),
    ("<select><option>a<option selected>b<option>c</select> d", "b d"), ("<select><option disabled>a<option>b</select>", "b"),
    ("<select multiple><optgroup label=x><option>a<option>b</select>", "a b"),
    ("", ""), ("<html><head><body>", ""), ("<<a</>b<!-- c", None), ("<div>" * 3000 + "deep", "deep"),
])
def test_visible_text(html, text):
    found = page_text.visible_text(html)
    assert text is None or found == text


def test_extract_keeps_every_page(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x</p>"), (2, None, None), (2, None, None), (None, "v", "")], "page_id long, url string, html string")
    assert sorted(page_text.extract(pages).collect(), key=str) == sorted([(1, "u", "x"), (2, None, None), (2, None, None), (None, "v", "")], key=str)


def test_captures_are_judged_as_of_their_day(spark):
    entries = spark.createDataFrame(
        [("example.org", True, "2024-01-10"), ("example.org", None, "2024-02-01"), ("Example.org/good/", False, "2024-01-01"),
         ("a.example.org", False, "2024-01-20"), ("a.example.org", True, "2024-01-20"), (None, True, "2024-01-01"), ("x.org", True, None)],
        "scope string, blocked boolean, dated string")
    captures = [
        (1, "http://example.org/x", "2024-01-09"), (2, "http://example.org/x", "2024-01-10"), (3, "https://www.EXAMPLE.org:80/good/page?q#f", "2024-01-15"),
        (4, "https://example.org/good/page", "2024-01-15"), (5, "http://example.org", "2024-02-01"), (6, "http://a.example.org/", "2024-01-20"),
        (7, None, "2024-01-20"), (8, "http://example.org", None), (9, "", "2024-01-20"), (2, "http://example.org/x", "2024-01-10"),
    ]
    made = spark.createDataFrame(captures, "page_id long, url string, day string").selectExpr("page_id", "url", "timestamp(day) fetched", "'clash' scope")
    found = site_lists.judge(made, entries).collect()
    assert len(found) == len(captures)
    assert {(r.page_id, r.blocked, r.scope) for r in found} == {
        (1, False, None), (2, True, "example.org"), (3, True, "example.org"), (4, False, "example.org/good"), (5, False, None),
        (6, True, "a.example.org"), (7, False, None), (8, False, None), (9, False, None)}
    assert next(r.since for r in found if r.page_id == 2) == dt.date(2024, 1, 10)
    assert site_lists.judge(made.limit(0), entries).count() == 0


def test_deep_and_malformed_pages_keep_their_rules():
    deep = "<b>" * 250 + "<script>var x</script><p hidden>no</p><table><tr><td>a</td><td>b</td></tr></table>" + "<div>" * 3000 + "end"
    assert page_text.visible_text(deep).split() == ["a", "b", "end"]
    assert "a  b" in page_text.visible_text(deep)
    assert page_text.visible_text("one <![foo bar]> two <![if !IE]>three<![endif]>") == "one two three"
