"""Tests for main text extraction on synthetic pages, with the minimum cut checked against brute force."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.html_blocks import parse_blocks
from starmill.llm.main_text import BlockClassifier, fit_block_classifier, minimum_cut
from tests.llm.corpus import (
    TextGenerator,
    assert_conflicting_columns_preserved,
    collect_sorted,
    make_documents,
    with_conflicting_columns,
)

TEXT_GENERATOR = TextGenerator()
LINES = [
    "A headline",
    f"{TEXT_GENERATOR.text(70)}.",
    "Yes.",
    f"{TEXT_GENERATOR.text(50)}.",
    "first point",
    f"{TEXT_GENERATOR.text(60)}.",
]
ARTICLE = "<h1>{}</h1><p>{}<p>{}</p><div class='ad'>Buy now.</div><p>{}</p><ul><li>{}</ul><p>{}</p>".format(
    *LINES
)
LINKS = "".join(f"<li><a href='/{word}'>{word}</a>" for word in TEXT_GENERATOR.words(6))
OTHER_TEXT = f"{TEXT_GENERATOR.text(25)}."

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><title>Tab</title><style>p {{}}</style><script>let end = "</p>";</script>
        <header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><!-- <p>remark --><main><article>{ARTICLE}
        <section id="comments"><article><p>{OTHER_TEXT * 30}</p></article></section></article></main>
        <aside><p>{OTHER_TEXT}</p></aside><form><label>Your address</label><input></form><footer>{OTHER_TEXT}</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="page with-sidebar"><div id="cookieNotice">{OTHER_TEXT}</div>
        <div class="post">{ARTICLE}<p style="display: none">{OTHER_TEXT}</p></div><div class="side_widget">{OTHER_TEXT}</div>""",
    "article beside more text": f"""<div><p>{OTHER_TEXT * 20}</p></div><article class="tag-social">{ARTICLE}</article>""",
    "headline in a header": f"""<div class="post"><header>{ARTICLE.replace("</h1>", "</h1></header>")}</div>""",
    "bare divisions": f"""<div><ul>{LINKS}</ul></div><div><p>{OTHER_TEXT}</p></div><div>{ARTICLE}</div>
        <div>{5 * f"<div><b>reader</b><p>{OTHER_TEXT}</p></div>"}</div><div><div>&copy; Someone</div></div>""",
    "table in a form": f"<form><table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td>Imprint</table></form>",
    "line breaks": f"<div><ul>{LINKS}</ul></div><div>{'<br><br>'.join(LINES)}</div><div><p>Imprint</p></div>",
}


def make_pages(spark, html_pages: list[str | None]):
    return make_documents(spark, html_pages).toDF("page_id", "html")


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(-5, 5), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 4)), max_size=14
    ),
)
def test_minimum_cut_returns_smallest_optimal_labelling(gains, edges):
    def score_labelling(labels: tuple[bool, ...]) -> tuple[int, int]:
        total_gain = sum(
            gain for gain, label in zip(gains, labels, strict=True) if label
        )
        return total_gain - sum(
            cost for a, b, cost in edges if labels[a] != labels[b]
        ), -sum(labels)

    assert tuple(minimum_cut(gains, edges)) == max(
        product([False, True], repeat=7), key=score_labelling
    )


@pytest.mark.parametrize("trained", [False, True])
def test_extracts_article_from_every_layout(spark, trained):
    pages_df = make_pages(spark, list(LAYOUTS.values()))
    classifier = fit_block_classifier(pages_df) if trained else BlockClassifier()
    assert trained == (classifier != BlockClassifier())
    extracted_lines = [
        row.text.split("\n") for row in collect_sorted(classifier.extract(pages_df))
    ]
    assert dict(zip(LAYOUTS, extracted_lines, strict=True)) == dict.fromkeys(
        LAYOUTS, LINES
    )


def test_parses_entities_whitespace_and_inline_markup():
    markup = "<p> caf&eacute; &amp;amp;\n\t<b>bo</b>ld&nbsp;&#x1F600; a &lt; b <i>open<p>next</b><![odd]> one</div>"
    assert [block.text for block in parse_blocks(markup)] == [
        "café &amp; bold 😀 a < b open",
        "next one",
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? -- & &# ; ' = / p li td a div svg br x 9".split()
            + [" ", "\0"]
        )
    )
)
def test_parser_tolerates_malformed_markup(fragments):
    assert all(block.text for block in parse_blocks("".join(fragments)))


def test_handles_edge_case_long_and_deeply_nested_pages(spark):
    long_page = f"<article>{'<p>A line.' * 30_000}"
    nested_page = f"{'<div>' * 20_000}{OTHER_TEXT}"
    html_pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        "<script>never closed",
        OTHER_TEXT,
        nested_page,
        nested_page,
        long_page,
    ]
    pages_df = make_pages(spark, [*html_pages, f"<article>&#{'9' * 5000};</article>"])
    extracted_rows = collect_sorted(fit_block_classifier(pages_df).extract(pages_df))
    assert [row.text for row in extracted_rows] == [
        *[""] * 4,
        *[OTHER_TEXT] * 3,
        "\n".join(["A line."] * 30_000),
        "�",
    ]
    assert all(row.n_chars == len(row.text) for row in extracted_rows)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    assert (
        fit_block_classifier(make_pages(spark, []))
        .extract(make_pages(spark, []))
        .collect()
        == []
    )
    assert_conflicting_columns_preserved(
        BlockClassifier().extract(
            with_conflicting_columns(make_pages(spark, [ARTICLE]))
        )
    )
