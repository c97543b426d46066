"""Tests for parsing synthetic, deliberately malformed HTML."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chipledger import schemas
from chipledger.extraction import markup
from chipledger.extraction.search import extract_results
from tests.support import plain_pages
from tests.support.frames import create_df, collect_sorted_tuples
from tests.support.site import entry, fetch, render_listing_page

HTML_FRAGMENTS = [
    *(
        "<div>",
        "</div>",
        "<DIV CLASS=a>",
        "</DIV >",
        "<span class='a b'>",
        "</span>",
        "<b/>",
    ),
    *(
        "<br>",
        "</br>",
        '<a title="<div> > x" href=/y/>',
        "</a>",
        "</td>",
        "<!DOCTYPE html>",
    ),
    *(
        "<!-- <div> -->",
        "<script>a<b; '</div>'</script>",
        "<style>p>a{}</STYLE>",
        "<scripted>",
    ),
    *(" text ", "\r\n", "&amp;", "&nbsp;", "&#x1F40C;", "&unknown; ", "1 < 2", " > "),
]


@settings(max_examples=300, database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25))
def test_malformed_html_tree_matches_standard_parser(fragments):
    html = "<body>" + "".join(fragments)
    actual = [
        (element.tag, element.get("class"), markup.text(element))
        for element in markup.find_all(markup.parse(html), "*")
        if element.tag != markup.COMMENT
    ]
    expected = [
        (node.tag, node.attributes.get("class", "").split(), node.text)
        for node in plain_pages.parse_html(html).all("")
    ]
    assert actual == expected


@pytest.mark.parametrize(
    "ending", ["<div", '<div class="a', "<!-- <div>", "<script><div>", "</"]
)
def test_truncated_page_preserves_preceding_elements(ending):
    page = markup.parse(f"<div><b>kept</b>{ending}")
    assert len(markup.find_all(page, "div")) == 1
    assert markup.text(markup.find(page, "b")) == "kept"


def test_class_attribute_in_script_content_is_ignored():
    page = markup.parse("""<script>show('<p class="score">1</p>')</script>""")
    assert markup.find_all(page, "*", "score") == []


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<script ", "<", "<div>", "<i></b>"]
)
def test_pathological_html_parses_in_linear_time(piece):
    assert markup.find(markup.parse(piece * 300_000), "table") is None


def test_oversized_entity_does_not_affect_adjacent_entities():
    html = f"<p>A &amp; B &#{'1' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};</p>"
    assert markup.text(markup.parse(html)) == "A & B \ufffd A \ufffd"


def test_oversized_entity_does_not_fail_parsing():
    assert (
        markup.text(markup.find(markup.parse(f"<p>&#{'1' * 5000};</p><b>1</b>"), "b"))
        == "1"
    )


def test_comments_split_text_but_are_skipped_as_siblings():
    cell = markup.find(
        markup.parse("<td>1 <!-- x --> 2 <b>3</b><!-- y --><i>4</i></td>"), "td"
    )
    assert markup.joined_text(cell) == "1234"
    assert markup.leading_text(cell) == "1  2 "
    assert markup.next_siblings(cell)[markup.find(cell, "b")].tag == "i"


def test_listing_entry_round_trips_through_extraction(spark):
    html = render_listing_page(
        entry(101, "Mar 5, 2024\n\nsomeone", system="A & <B>"), side_bar=entry(999)
    )
    pages = create_df(
        spark,
        schemas.SEARCH_PAGES_SCHEMA,
        [fetch(7, html), fetch(8, "<p>Try later</p>")],
    )
    assert collect_sorted_tuples(extract_results(pages)) == [
        (
            7,
            1,
            101,
            "A & <B>",
            "Acme Z8",
            "3200 MHz",
            8,
            datetime(2024, 3, 5),
            "Linux",
            2100,
            11500,
        )
    ]
