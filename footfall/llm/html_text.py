"""Extract the visible text from HTML pages."""

import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.batches import make_arrow_udf
from footfall.llm.documents import text_or_empty
from footfall.llm.html_layout import render


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add a ``text`` column with the visible text of the HTML in ``column``, preserving its layout.

    Paragraphs and headings are separated by blank lines, list items get markers and indentation, table cells are
    aligned and preformatted text keeps its whitespace. Scripts, styles, comments and elements hidden by an
    attribute, inline style or embedded stylesheet are dropped; navigation and footers are visible, so they are
    kept. Missing tags are inferred, and malformed markup never raises. Null or empty HTML yields an empty string.
    Rows are processed independently, so there is no shuffle and duplicate rows are each rendered. An existing
    ``text`` column is overwritten.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (render(html.as_py().decode(errors="replace")) for html in html_batch),
            pa.string(),
        )

    render_udf = make_arrow_udf(pages.sparkSession, render_batch, "string")
    return pages.withColumn("text", render_udf(text_or_empty(column).cast("binary")))
