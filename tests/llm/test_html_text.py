"""Rendering rules, one small page each. The pages are made up for the tests, many of them broken on purpose."""

import html
import itertools
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hushmark.llm import queries
from hushmark.llm.html_media import Viewport
from hushmark.llm.html_text import RenderSettings, extract_text, render
from hushmark.operators.frames import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, read_stored_rows

EXPECTED_TEXT_BY_HTML = {
    "<h1>Title</h1><p>one\n  <b>two</b>three<p>four<div>five</div><div>six</div>": (
        "Title\n\none twothree\n\nfour\n\nfive\nsix"
    ),
    "a<br>b<br><br>c</p>d": "a\nb\n\nc\n\nd",
    "<head><title>t</title><style>p{}</style><script>x='</p><!--'</script><body>a<!-- <p>b -->c": "ac",
    "1 < 2 &amp;&amp; 3&nbsp;&nbsp;&gt; 2 &copy &#x1F600; &#0000000065;": "1 < 2 && 3  > 2 © 😀 A",
    "<a title='x > y' href=/>link</a> <img alt=picture><input value='a&amp;b'><input type=hidden value=c>": "link a&b",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>g": "- a\n- b\n  9. c\n     d\n  10. e\n- f\n\ng",
    "<ol reversed><li>a<li>b<li value=7>c</ol>": "3. a\n2. b\n7. c",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote><p>a<p>b</blockquote>": "term\n  meaning\nnext\n\n  a\n\n  b",
    "x<pre>\n  a  <b>b</b>\n\n c</pre>y": "x\n\n  a  b\n\n c\n\ny",
    "<p hidden>a<p style='DISPLAY : none'>b<p aria-hidden=true>c": "c",
    "<div style=visibility:hidden>a<span style=visibility:visible>b</span>c</div>d": "b\nd",
    "<style>.x,#y{display:none} @media print{p{display:none}}</style><p class='w x'>a<p id=y>b<p>c": "c",
    "<span style=display:block>a</span>b<div style=display:inline>c</div>": "a\nbc",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog><template>e</template>": "a\nc",
    "<table><caption>Sizes<tr><th>name<th>n<tr><td>a<td>1000<tr><td>中文字<td>2</table>": (
        "Sizes\nname   | n\na      | 1000\n中文字 | 2"
    ),
    "<table><td colspan=2>wide cell<td>c<tr><td rowspan=2>a<td>b<td>c<tr><td>d<br>e<td>f</table>": (
        "wide cell | c\na | b     | c\n  | d     | f\n  | e"
    ),
    "<table>stray<tr><td><td>b<tr hidden><td>x<tr><td>a<td><table><td>c<td>d</table></table>": (
        "stray\n  | b\na | c | d"
    ),
    "<td>outside</td> <svg><title/>a</svg></nothing>b<h1>c<h2>d</h1>e": "outside ab\n\nc\n\nd\n\ne",
    "a  b<div style='white-space: pre-wrap'>c  <b>d</b>\n e</div>f  g": "a b\nc  d\n e\nf g",
    "<body hidden style=display:none>a": "a",
    "<b><p>one</b> two</p>three": "one two\n\nthree",
    "<span><div hidden>a</span>b</div>c": "c",
    "<font><ol><li>a</font><li>b</ol><i hidden><div>c</i></div>d": "1. a\n2. b\n\nd",
    "<template><style>p{display:none}</style></template><style media=print>p{display:none}</style><p>a": "a",
    "<style>.hidden{display:none} @media (min-width:48rem){.md\\:block{display:block}}</style>"
    "<p class='hidden md:block'>a<p class=hidden>b": "a",
    "<table><div>a</div><div>b</div><td>c</table><button>OK</button><button>Cancel</button>": "a\nb\nc\n\nOK Cancel",
    "a <i style=white-space:pre>b  c</i>  d<table><td style=white-space:pre>e  f\ng<td>h": "a b  c d\n\ne  f | h\ng",
    "<p style='white-space: pre-line'>a   b \n c<div style=display:flex><i>d</i><i>e</i>": "a b\nc\n\nd e",
    "kept<script>never closed": "kept",
    "kept<a href='never closed": "kept",
}


@pytest.mark.parametrize("page", EXPECTED_TEXT_BY_HTML)
def test_renders_expected_text(page):
    assert render(page) == EXPECTED_TEXT_BY_HTML[page]


STYLED_HTML = "<body class=home><div id=top class='a b'>1<p class=a>2<span style=display:inline>3</span></div><p>4<i>5</i>"
VISIBLE_TEXT_BY_CSS = {
    "p.a {display: none}": "145",
    "P.a.b, .A {display: none}": "12345",
    ".a.b {display: none}": "45",
    "html .home > p i {display: none}": "1234",
    "body > .a > .a {display: none}": "145",
    "div > span, .away p {visibility: hidden}": "12345",
    "#top * {visibility: hidden}": "145",
    "#top p {display: block} p.a, p {display: none}": "123",
    ".b {display: block} .a {display: none}": "45",
    ".a {display: none} .b {display: block}": "145",
    "span {display: none}": "12345",
    "span {display: none !important} #top span, span {display: inline}": "1245",
    "@media screen {i {display: none}} @media (max-width: 9em) {p {display: none}}": "1234",
    "p[CLASS] {display: none}": "145",
    "[id='top'] > [class=a], [id=\"x,i\"], [id=''] {display: none}": "145",
    "[class] {display: block} body p {display: none}": "123",
    "p[class^=x], p:not([id]) {display: none}": "1",
    "a:not(b, p, q), p:hover, > p, p >, i {display: none}": "1234",
    "div + p {display: none}": "123",
    "style ~ p > :last-child, p::before, :is(.x, span):only-child {visibility: hidden}": "124",
    "p {display: none} p:first-child {display: block}": "123",
    "body > :nth-child(2n + 1) {display: none}": "123",
    ":root :nth-last-of-type(-n+1):where([class~=B i]) {display: none}": "45",
    "p {display: none} p:has(i) {display: block}": "12345",
    "p:has(i) {display: none} @container (width > 1px) {div {display: none}}": "12345",
    "p {display: none} @media (min-width: 600px) {p {display: block}}": "12345",
    "p {display: none} @media screen and (color-gamut: p3) {p {display: block}}": "12345",
    "@media print, (40em <= width < 1300px) {i {display: none}} @media not screen {p {display: none}}": "1234",
    "p::after {content: '}'} i {display: none}": "1234",
}


@pytest.mark.parametrize("sheet", VISIBLE_TEXT_BY_CSS)
def test_style_rules_cascade(sheet):
    assert (
        "".join(render(f"<style>{sheet}</style>{STYLED_HTML}").split())
        == VISIBLE_TEXT_BY_CSS[sheet]
    )


TAG_NAMES = "p div li ul ol table tr td th tbody caption b a h1 pre dd blockquote br span option".split()
TAGS = [
    *(f"<{name}>" for name in TAG_NAMES),
    *(f"</{name}>" for name in TAG_NAMES),
    "<td colspan=3>",
]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(TAGS)))
def test_arbitrary_nesting_never_drops_or_duplicates_visible_text(tags):
    page = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(re.findall(r"w\d+", render(page))) == sorted(
        f"w{i}" for i in range(len(tags))
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<ul><li>x", "<table><td>x", "x<", "x&#9", "<td rowspan=99999>x<tr>"],
)
def test_deeply_nested_and_malformed_pages_render_all_text_within_time_limit(unit):
    start_time = time.process_time()
    assert render("<table>" + f"{unit} " * 5000 + "&#" + "9" * 9000).count("x") == 5000
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize("opening", ["<div>", "<font>", "<table><td>"])
def test_nesting_depth_does_not_affect_output(opening):
    page = "<div hidden><p>SECRET</p></div><table><td>12<td>34<tr><td>c<td>d</table><ol><li>e<li>f</ol><i class=x>g</i>"
    rendered = {
        render(f"<style>body .x {{display: none}}</style>{opening * depth}{page}")
        for depth in (10, 5000)
    }
    assert rendered == {"12 | 34\nc  | d\n\n1. e\n2. f"}


def test_wide_cells_wrap_and_wide_tables_stay_aligned():
    page = "<table><td>one two three 中文字中文<td>the last cell is not wrapped<tr><td>a<td>b"
    assert (
        render(page, RenderSettings(cell_width=7))
        == "one two | the last cell is not wrapped\nthree\n中文字\n中文\na       | b"
    )
    first_line, second_line = render(
        f"<table>{'<td rowspan=2>x' * 3000}<td>a<tr><td>b"
    ).split("\n")
    assert first_line.index("a") == second_line.index("b") == 4 * 3000


def test_viewport_is_configurable():
    page = "<style>@media (max-width: 600px) {i {display: none}}</style>a<i>b</i>"
    assert (render(page), render(page, RenderSettings(Viewport(width=400)))) == (
        "ab",
        "a",
    )


@pytest.mark.parametrize("selector", [".c{} p", "div.c{} > *", "body .all.c{}"])
def test_render_time_scales_roughly_linearly_with_rule_count(selector):
    def measure_render_seconds(count):
        sheet = "".join(
            f"{selector.format(i)} {{display: none}}" for i in range(1, count)
        )
        page = f"<style>{sheet}</style>" + "".join(
            f"<div class='all c{i}'><p>{i}</div>" for i in range(count)
        )
        start_time = time.process_time()
        assert render(page) == "0"
        return time.process_time() - start_time

    assert measure_render_seconds(20_000) < 30 * measure_render_seconds(2000)


def boxes(inner):
    children = st.lists(inner, min_size=1, max_size=3)
    tables = st.tuples(
        st.just("table"), st.lists(st.tuples(inner, inner), min_size=1, max_size=2)
    )
    return tables | st.tuples(
        st.sampled_from(["div", "blockquote", "ul", "ol", "figure"]), children
    )


def render_html(box):
    if isinstance(box, str):
        return f"<div> <b>{box}</b><span hidden><ul><li>no</ul></span>\n</div>"
    tag, children = box
    if tag == "table":
        return f"<table>{''.join(f'<tr><td>{render_html(left)}<td>{render_html(right)}' for left, right in children)}</table>"
    return f"<{tag}>{''.join('<li>' * (tag in ('ul', 'ol')) + render_html(child) for child in children)}</{tag}>"


def reference_render_lines(box, in_list=False):
    """Recursively render a box as a list of lines, with None marking a blank line."""
    if isinstance(box, str):
        return [box]
    tag, children = box
    if tag == "table":
        rows = [
            [
                normalize_blank_lines(reference_render_lines(cell, in_list))
                for cell in row
            ]
            for row in children
        ]
        width = max(len(line) for left, _ in rows for line in left)
        pairs = (pair for row in rows for pair in itertools.zip_longest(*row))
        return [
            None,
            *(
                left if right is None else f"{left or '':{width}} | {right}"
                for left, right in pairs
            ),
            None,
        ]
    if tag in ("ul", "ol"):
        markers = (
            f"{number}. " if tag == "ol" else "- " for number in itertools.count(1)
        )
        lines = [
            line
            for child in children
            for line in apply_hanging_indent(
                next(markers), reference_render_lines(child, True)
            )
        ]
        return lines if in_list else [None, *lines, None]
    lines = [
        line for child in children for line in reference_render_lines(child, in_list)
    ]
    return (
        lines
        if tag == "div"
        else [
            None,
            *(apply_hanging_indent("  ", lines) if tag == "blockquote" else lines),
            None,
        ]
    )


def normalize_blank_lines(lines):
    paragraphs = [
        list(group)
        for is_blank, group in itertools.groupby(lines, lambda line: line is None)
        if not is_blank
    ]
    return [line for paragraph in paragraphs for line in ["", *paragraph]][1:]


def apply_hanging_indent(marker, lines):
    return [
        (" " * len(marker) if i else marker) + line
        for i, line in enumerate(normalize_blank_lines(lines))
    ]


@settings(max_examples=300, deadline=None)
@given(st.recursive(st.text("ab", min_size=1, max_size=4), boxes, max_leaves=12))
def test_random_tree_layout_matches_recursive_reference(box):
    assert render(render_html(box)) == "\n".join(
        map(str.rstrip, normalize_blank_lines(reference_render_lines(box)))
    )


def test_extracts_exactly_the_visible_characters(spark, sample_folder):
    text_by_page_id = dict(
        queries.page_texts(spark, sample_folder).select("page_id", "text").collect()
    )
    for page in read_stored_rows(sample_folder, "pages"):
        body = re.sub(r"(?s)<head>.*?</head>|<!--.*?-->", "", page["html"]).replace(
            "<li>", "-"
        )
        assert "".join(text_by_page_id[page["page_id"]].split()) == "".join(
            html.unescape(re.sub("<[^>]*>", "", body)).split()
        )


def test_handles_null_empty_and_duplicate_pages(spark):
    pages_df = create_small_df(
        spark,
        [(None, None), (1, ""), (2, "<p>a"), (2, "<p>a")],
        "page_id BIGINT, html STRING",
    )
    extracted_df = extract_text(with_conflicting_columns(pages_df, "text")).select(
        "page_id", "text"
    )
    assert_same_rows(extracted_df, [(None, ""), (1, ""), (2, "a"), (2, "a")])
