"""Tests for HTML-to-text rendering: hand-written pages and invariants over arbitrary markup."""

import random
import re

import pytest

from allotra.llm.html_layout import render_lines
from allotra.llm.html_text import extract_text
from allotra.llm.html_tree import parse_visible_tree
from tests.llm.corpus import prose
from tests.support import records, collect_sorted_tuples

PAGES = {
    "<p>one <b>t</b>wo\n three<p>four<br>five": "one two three\n\nfour\nfive",
    "a<div>b<div>c</div></div> d <h1>e<h2>f</h2>": "a\nb\nc\nd\n\ne\n\nf",
    "a<br><br>b</p>c": "a\n\nb\n\nc",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    "&lt;x&gt; &amp; &#233;&nbsp;&copy; 1 < 2": "<x> & é © 1 < 2",
    "<head><title>t</title><script>a='</p>'</script>shown<!-- no --><![odd]>": "shown",
    "a<p hidden>b<p>c<i style='color:red; DISPLAY : none'>d</i><template>e</template>": "a\n\nc",
    "<p style='visibility:hidden'>a<i style='visibility:visible'>b</i>c": "b",
    "<style>.x,#y{display:none}@media print{i{display:none}}</style><u class='w x'>a</u>"
    "<u id=y>b</u><i>c</i>": "c",
    "<details><summary>a</summary>b<p>c</details><details open>d</details>": "a\nd",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>g": (
        "- a\n- b\n  9. c\n     d\n  10. e\n- f\n\ng"
    ),
    "<ol reversed><li>a<li hidden>x<li>b</ol>": "2. a\n1. b",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>": "a\n  b\nc\n\n  d",
    "x<pre>\n  a   b\n\n<b>c</b></pre>": "x\n\n  a   b\n\nc",
    "<table><caption>T<tr><th>name<th>n<tr><td>a<td>1<br>2<tr><td>漢字<td>3</table>": (
        "T\nname | n\na    | 1\n     | 2\n漢字 | 3"
    ),
    "<table><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>": (
        "a | bb | c\n  | d  | e\nf      | g"
    ),
    "<table>stray<tr><td><table><td>a<td>b</table><td>c</table>": "stray\na | b | c",
    "<div>" * 5000 + "a<p hidden>b</p>c" + "</div>" * 4990 + "d": "ac\nd",
}


def render_text(html):
    return "\n".join(render_lines(parse_visible_tree(html)))


@pytest.mark.parametrize("html", PAGES, ids=range(len(PAGES)))
def test_renders_expected_visible_text(html):
    assert render_text(html) == PAGES[html]


def test_malformed_html_renders_each_visible_word_exactly_once():
    rng = random.Random(8)
    tag_names = "p div b a span ul ol li dl dd table tr td th tbody caption pre h1 br form".split()
    for size in [*range(600), 5000]:
        tags = (
            f"<{rng.choice(['', '', '/'])}{rng.choice(tag_names)}>" for _ in range(size)
        )
        text = render_text("".join(f"{tag}w{index} " for index, tag in enumerate(tags)))
        assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(size))


@pytest.mark.parametrize("opening", ["<table><td>", "<ul><li>", "<blockquote>", "<b>"])
def test_deep_nesting_preserves_text(opening):
    assert render_text(f"{opening}w " * 1500).count("w") == 1500


@pytest.mark.parametrize("unclosed", [1, 127, 128, 20_000])
def test_element_closes_despite_unclosed_descendants(unclosed):
    spans = "<span>" * unclosed
    assert render_text(f"<div hidden>{spans}a</div><p>text") == "text"
    assert render_text(f"<p hidden>{spans}a<p>text") == "text"
    assert render_text(f"<ul><li hidden>{spans}a<li>text</ul>") == "- text"
    assert (
        render_text(f"<b><div hidden>{spans}</b>a{'</q>' * unclosed}</div>text")
        == "text"
    )
    assert (
        render_text(f"<div hidden><table><td>{spans}</div>a</table>b</div>text")
        == "text"
    )


def test_extract_text_handles_edge_case_rows_and_empty_input(spark):
    schema = "page_id long, html string, text string"
    long_text = prose(1, 50_000)
    rows = [(None, "<p>a", "mine"), (1, None, None), (2, "", "mine"), (2, "", "mine")]
    pages_df = spark.createDataFrame(
        [*rows, (3, long_text.replace("\n", "<br>"), "mine")], schema
    )
    assert collect_sorted_tuples(
        extract_text(pages_df), "page_id", "orig_text", "text"
    ) == [
        (None, "mine", "a"),
        (1, None, None),
        (2, "mine", ""),
        (2, "mine", ""),
        (3, "mine", long_text),
    ]
    assert records(extract_text(spark.createDataFrame([], schema))) == []
