import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm import queries
from smeltery.llm.html_text import extract_text, render
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

LAYOUT_CASES = {
    "<h1>Title</h1><p>One  <b>two</b>\n three<p>Four<br>five</p>tail": (
        "Title\n\nOne two three\n\nFour\nfive\n\ntail"
    ),
    "<div>a</div><div>b<div>c</div></div>d<span>e</span> <i> f</i>": "a\nb\nc\nde f",
    "a<br><br>b</br>c</p>d": "a\n\nb\nc\n\nd",
    "<p><b>bold<p>still</b> here": "bold\n\nstill here",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>g": (
        "- a\n- b\n  9. c\n     d\n  10. e\n- f\n\ng"
    ),
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": "term\n  meaning\nnext\n\n  said",
    "x<pre>\n  a\n\n   b\n</pre>y": "x\n\n  a\n\n   b\n\ny",
    "<table><caption>C<tr><th>Name<th>N<tr><td>日本<td>1<tr><td>x<br>y<td>22</table>": (
        "C\nName  N\n日本  1\nx     22\ny"
    ),
    "<table><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g": "a  b  c\n   d  e\nf     g",
    "<table>stray<tr><td><table><td>a<td>b</table><td>c<tr hidden><td>no</table>": "stray\na  b  c",
    "<td>no</td><td>table</td>": "notable",
    "&lt;a&gt; &amp;amp; &#233;&nbsp;&bogus; 1 < 2": "<a> &amp; é &bogus; 1 < 2",
    '<a title="a > b" href=x>link</a><!-- <p>no --><?php no ?>!<a href="cut': "link!",
    '<script>t="</p>";</script><style>p{}</style><template><p>no</template><noscript>no</noscript>yes': "yes",
    '<p hidden>no<p style="top:0; DISPLAY: none">no<p class=hidden>yes<input type=hidden value=no>': "yes",
    '<div style="visibility:hidden">no<b style="visibility:visible">yes</b>no</div>': "yes",
    "<details><summary>a</summary>no</details><details open><summary>b</summary>c<dialog>no": "a\nb\nc",
    "<head><meta charset=x><title>no</title>yes<svg><path/><title>no</title></svg>!": "yes!",
}
TAGS = "p div b a ul ol li dl dd table caption tbody tr td th h1 pre select option button br body".split()


@pytest.mark.parametrize("page", LAYOUT_CASES)
def test_renders_expected_layout(page):
    assert render(page)[1] == LAYOUT_CASES[page]


@pytest.mark.parametrize(
    ("sheets", "shown"),
    [
        (
            "<style>@import 'x'; /* } */ .ad, #top { color: red; DISPLAY: none !important }</style>",
            "cd",
        ),
        ("<style>I{display:none}</style>", "abd"),
        ("<style>.ad{display:none} .ad.open{display:inline}</style>", "abcd"),
        (
            r"<style>.ad{display:none} @media (min-width:9em){.wide\:on{display:inline}}</style>",
            "abcd",
        ),
        ("<style>.ad{display:none} p > :not(i){display:inline}</style>", "abcd"),
        (
            "<style>.ad{display:none}</style><style>p i:hover{display:block}</style>",
            "bcd",
        ),
        (
            "<style>@media print{.ad{display:none}} nav #top, .AD, body, :empty{display:none}</style>",
            "abcd",
        ),
        ("<style media=print>.ad{display:none}</style>", "abcd"),
        ("<template><style>.ad{display:none}</style></template>", "abcd"),
    ],
)
def test_stylesheets_exclude_only_unambiguously_hidden_elements(sheets, shown):
    body = '<p><b class="ad open wide:on">a</b><b id=top>b</b><i>c</i><b class=ad style="display:inline">d'
    assert render(sheets + body)[1] == shown


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"{}();,:.#*>[]\\ ", "a", "/*", "display:none", "display:x"]),
        max_size=30,
    )
)
def test_malformed_css_does_not_hide_unrelated_elements(css_tokens):
    assert render(f"<style>{''.join(css_tokens)}</style><p>text")[1] == "text"


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=40,
    )
)
def test_misnested_tags_do_not_drop_or_duplicate_words(tags):
    page = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(re.findall(r"w\d+", render(page)[1])) == sorted(
        f"w{i}" for i in range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", f"&#{'9' * 5000};"], ids=len
)
def test_preserves_text_in_pathological_pages(opening):
    assert render(f"{opening}x " * 1000)[1].count("x") == 1000


def test_returns_one_row_per_input_row(spark):
    long_page = "<p>long" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, "<title> A  b </title>c"),
        (3, "<p>d"),
        (None, "e"),
        (4, long_page),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    assert collect_sorted_rows(extract_text(pages_df)) == [
        (None, None, "e"),
        (1, None, ""),
        (2, None, ""),
        (3, None, "d"),
        (3, "A b", "c"),
        (4, None, "\n\n".join(["long"] * 50_000)),
    ]
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_preserves_all_visible_words_in_real_pages(spark, small_dir):
    pages_df = queries.read_table(spark, small_dir, "pages")
    for page in (
        queries.page_texts(spark, small_dir).join(pages_df, "page_id").collect()
    ):
        expected_words = html.unescape(
            re.sub("<[^>]*>", " ", page.html.partition("<body>")[2])
        ).split()
        assert re.sub("(?m)^- ", "", page.text).split() == expected_words
