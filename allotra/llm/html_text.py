"""Extract visible text from web pages, preserving its layout."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allotra.llm.batches import values
from allotra.llm.columns import PassthroughColumns
from allotra.llm.html_layout import render_lines
from allotra.llm.html_tree import parse_visible_tree


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with all visible text in ``html``, including navigation and footers.

    Block elements start a new line, and blank lines separate paragraphs, headings, lists and
    tables. List items are prefixed with a dash or number and indented by depth. Table cells are
    padded into columns, and preformatted text keeps its whitespace.

    The output excludes comments, scripts, the title, closed dialogs and details, and content hidden
    by the ``hidden`` attribute, an inline style or a simple tag, class or id CSS rule earlier in
    the page. Malformed markup is repaired as in a browser. Null HTML yields null, and a page with
    no visible text yields an empty string. Pages are processed independently, without a shuffle.
    """

    @F.arrow_udf("string")
    def render(html_batch: pa.Array) -> pa.Array:
        texts = [
            html and "\n".join(render_lines(parse_visible_tree(html)))
            for html in values(html_batch)
        ]
        return pa.array(texts, pa.string())

    passthrough = PassthroughColumns(pages, "html")
    return passthrough.restore(
        passthrough.table, text=render(F.make_valid_utf8("html"))
    )
