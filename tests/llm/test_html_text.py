"""Test main-text extraction on synthetic HTML pages with various layouts."""

import html
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daylake.llm import plans
from daylake.llm.html_text import (
    extract_main_text,
    gaussian_smooth,
    main_text,
    two_means_threshold,
)
from tests.llm.corpus import generate_text
from tests.support import get_physical_plan, rows

rng = random.Random(1)
TITLE = "A short title"
PARAGRAPHS = [
    "Yes.",
    generate_text(rng, 70),
    generate_text(rng, 40),
    "No.",
    generate_text(rng, 55),
    "The end.",
]
TITLE_HTML = f"<h1>{TITLE}</h1>"
P = [f"<p>{text}</p>\n" for text in PARAGRAPHS]
BODY = "".join(P)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(rng, 3)}</a>' for n in range(8))
    + "</ul>"
)
NOISE = generate_text(rng, 25)
REPLIES = "".join(
    f'<div><a href="/u">user</a><p>{generate_text(rng, 60)}</p></div>' for _ in range(9)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOISE}</header><nav>{LINKS}</nav><main>
        <article><header>{TITLE_HTML}</header>{BODY}<footer>{NOISE}</footer></article>
        <aside><p>{NOISE * 20}</p></aside></main>""",
    "named divs": f"""<div class="page has-sidebar"><div id="cookieNotice"><p>{NOISE}</p></div>
        <div class="post">{TITLE_HTML}{BODY}<div class="comments">{REPLIES}</div></div></div>""",
    "bare divs": f"""<div>{LINKS}</div><div>{NOISE}</div><div><div>{TITLE_HTML}{BODY}</div><div>{REPLIES}
        </div><div>{LINKS}<p>{NOISE}</p></div></div><div>{NOISE}</div>""",
    "flat": f"{LINKS}{TITLE_HTML}{BODY}{LINKS}<div>Imprint</div>",
    "table": f"<table><tr><td>{LINKS}{NOISE}<td>{TITLE_HTML}{BODY}<td>{NOISE}<tr><td>{NOISE}</table>",
    "split by an advert": f"""<div>{TITLE_HTML}<div class="x1">{"".join(P[:3])}</div><div class="ad">{NOISE}
        </div><div class="x1">{"".join(P[3:])}</div></div><div class="x2"><p>{NOISE}</p></div>""",
    "wrapped paragraphs": f"<div>{LINKS}</div><div>{TITLE_HTML}<div>{'</div><div>'.join(P)}</div></div>",
    "divs as paragraphs": f"""{LINKS}<div>{TITLE_HTML}
        <div>{"</div><div>".join(PARAGRAPHS)}</div></div>{LINKS}""",
    "meaningless classes": f"""<title>{TITLE} - Site</title>
        <div class="q"><h1>Site</h1>{LINKS}</div><div class="w">{NOISE}</div>
        <div class="e"><div class="r"><h2>{TITLE}</h2></div><div class="t">
        {"".join(P[:2])}<div class="y">{NOISE}</div>{"".join(P[2:])}</div><div class="u">
        {f'<div class="i"><p>{NOISE * 4}</p></div>' * 6}</div></div><div class="o">{NOISE}</div>""",
    "line breaks in a cell": f"""<table><tr><td>{NOISE}<td>{TITLE_HTML}{"<br><br>".join(PARAGRAPHS)}
        <td>{NOISE}<br><br>{NOISE}</table>""",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div>{TITLE_HTML}{BODY}</div></form>",
    "interrupted": f"""<article>{TITLE_HTML}{P[0]}<script>x="</p><p>{NOISE}"</script>{P[1]}<!-- {NOISE} -->
        <div hidden>{NOISE}</div>{P[2]}<form><p>{NOISE}</p></form>
        {"".join(P[3:])}{LINKS}</article>""",
    "unclosed": f"<title>{NOISE}</title><article>{TITLE_HTML}"
    + BODY.replace("</p>", "<br><b>"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(f"<html><body>{LAYOUTS[layout]}").split("\n\n") == [
        TITLE,
        *PARAGRAPHS,
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p> a &amp;\n\t b&#233;<i>c</i><br>d &lt;p&gt; </p>", "a & béc d <p>"),
        ("<div>one<br> <br>two</div>", "one\n\ntwo"),
        ('<p>See <a href="/">this page</a> for more.</p>', "See this page for more."),
        ("<article><p>a b</p><ul><li>c<li>d</ul><![odd]></article>", "a b\n\nc\n\nd"),
        ("no markup", "no markup"),
        (f"<nav>{LINKS}</nav><footer>{NOISE}</footer>", ""),
        ("<div>" * 50_000 + "deep", "deep"),
        ("<p>cut off" + "<a " * 100_000, "cut off"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=range(9),
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


FRAGMENTS = """<p> </p> <div> </div> <a_href=x> </a> <article> </article> <nav> <h1> <td> <tr> <li>
    <br> <b> </b> </html> <html> <![ <!-- --> < &
    &#x110000; &#55296; <script> word _ <span_class=ad>"""


@given(st.lists(st.sampled_from(FRAGMENTS.split()), max_size=30))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments).replace("_", " "))
    assert all(
        block == " ".join(block.split())
        for block in text.encode().decode().split("\n\n")
    )


def test_gaussian_smoothing_and_two_means_threshold():
    assert gaussian_smooth(np.full(3, 2.0), 1.5) == pytest.approx([2, 2, 2])
    assert 0 < gaussian_smooth(np.array([6.0, 0, 6]), 1)[1] < 6
    assert two_means_threshold(np.array([0.1, 5, 0, 4, 0.3, 6])) == 4


def test_extracts_article_blocks_from_exported_pages(spark, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = plans.page_texts(spark, data_dir)
    assert rows(result_df) == sorted(expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_rows_and_empty_input(spark, cluttered_docs, empty_dir):
    pages_df = cluttered_docs.withColumn("html", cluttered_docs.text)
    result_df = extract_main_text(pages_df)
    assert result_df.columns == pages_df.columns
    assert rows(result_df, "doc_id", "html") == rows(pages_df, "doc_id", "html")
    for page, text, n_chars in rows(
        result_df.filter("doc_id IS DISTINCT FROM 7"), "html", "text", "n_chars"
    ):
        assert (text, n_chars) == ((page or "").strip(), len(text))
    assert plans.page_texts(spark, empty_dir).isEmpty()
