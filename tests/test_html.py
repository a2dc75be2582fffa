"""Page parsing: the fixture pages, HTML tree-building rules and tokenizer agreement."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from recordsmith.functions.html import clean_text, page_features, parse_html, parse_html_stdlib

LISTING_FIXTURE = """
<table id="datagrid_results">
  <tr><td>Name</td><td>Number</td></tr>
  <tr><td><a href="Details.aspx?id=1"> Pat Example </a></td><td>000101</td><td>unused</td>
      <td>Surveying</td><td>Land &amp; Sea</td><td>Active</td><td>&nbsp;</td><td>ZZ</td></tr>
  <tr><td>No Anchor</td><td>000102</td></tr>
  <tr><th>Section heading</th></tr>
  <tr><td colspan="8"><span>1</span>
      <a href="javascript:__doPostBack('p2','')">2</a>
      <a href="javascript:__doPostBack('more','')">...</a></td></tr>
</table>"""

ACTION_FIXTURE = """
<table class="licensee-table"><tbody>
  <tr><td></td><td></td><td></td><td></td><td></td><td>none</td></tr>
  <tr><td></td><td></td><td></td><td></td><td></td><td><button>View</button></td></tr>
</tbody></table>
<lightning-button-icon class="nextButtonClass"><button title="next" disabled></button></lightning-button-icon>"""

CARD_FIXTURE = """
<article class="slds-card"><div class="label">City</div><div>Wrong card</div></article>
<article class="slds-card">
  <div><div class="label">Licensee Name:</div><div> Sam "Q" Sample </div></div>
  <div><div class="label">LICENSE NUMBER</div><span>skipped</span><div>000103</div></div>
  <div><div class="label">Original Issue Date</div><div>3/4/2011</div></div>
  <div><div class="label">Current Discipline Status</div><div>None</div></div>
  <div><div class="label">County</div></div>
  <div><div class="label">Home County</div><div>First</div></div>
  <div><div class="label">County</div><div>Second</div></div>
</article>"""


def test_listing_fixture_rows():
    grid = page_features(LISTING_FIXTURE)["grid"]
    rows = grid["rows"]
    assert [r["row_pos"] for r in rows] == [1, 2, 4]
    first = rows[0]["cells"]
    assert first[0] == {"text": "Pat Example", "anchor_text": "Pat Example", "href": "Details.aspx?id=1"}
    assert [c["text"] for c in first[1:]] == ["000101", "unused", "Surveying", "Land & Sea", "Active", "", "ZZ"]
    assert rows[1]["cells"][0]["anchor_text"] is None
    assert rows[2]["cells"][0]["anchor_text"] == "2"
    assert [link["text"] for link in grid["links"]] == ["2", "..."]
    assert grid["tr_count"] == 5


def test_action_fixture():
    f = page_features(ACTION_FIXTURE)
    assert f["action"] == {"tbody_tr_count": 2, "rows": [{"row_idx": 1, "name": "", "number": ""}]}
    assert f["next_enabled"] is False


def test_card_fixture_chooses_licensee_card():
    f = page_features(CARD_FIXTURE)
    assert f["card_count"] == 2
    pairs = f["card"]["pairs"]
    assert pairs[0] == {"label": "Licensee Name:", "value": 'Sam "Q" Sample'}
    assert pairs[1]["value"] == "000103"
    assert {"label": "County", "value": None} in pairs


def test_only_decoy_card_gives_no_choice():
    f = page_features('<article class="slds-card"><div class="label">City</div><div>X</div></article>')
    assert f["card_count"] == 1 and f["card"] is None


def test_implied_end_tags_and_tbody():
    html = ("<table class='licensee-table'><tr><td>a<td>b<td>c<td>d<td>e<td><button>x</button>"
            "<tr><td>f<td>g</table>")
    f = page_features(html)
    assert f["action"]["tbody_tr_count"] == 2
    assert f["action"]["rows"] == [{"row_idx": 0, "name": "a", "number": "b"}]


def test_script_with_cell_end_tag_and_entities():
    html = ("<script>var t='</td></tr>';</script><table id='datagrid_results'><tr><td>h</td></tr>"
            "<tr><td>caf&eacute; &amp; co<style>td{}</style></td><td>&#49;2</td></tr></table>")
    rows = page_features(html)["grid"]["rows"]
    assert [c["text"] for c in rows[0]["cells"]] == ["café & co", "12"]


def test_trim_strips_js_whitespace():
    assert clean_text("﻿\t Active\xa0\n") == "Active"
    assert clean_text("a \n\t b") == "a b"


def test_truncated_page_keeps_rows_seen():
    html = "<table id='datagrid_results'><tr><td>h</td></tr><tr><td>x</td><td>0001"
    rows = page_features(html)["grid"]["rows"]
    assert [c["text"] for c in rows[0]["cells"]] == ["x", "0001"]


def test_null_and_empty_pages():
    assert page_features(None) is None
    f = page_features('<div class="no-results-message">None</div>')
    assert f["no_results"] and f["grid"] is None and f["action"] is None


EDGE_PAGES = [
    "<p>one<p>two<div>three</div>",
    "<ul><li>a<li>b</ul><select><option>x<option>y</select>",
    "<a href=x>1<a href=y>2</a>",
    "<br/><img src='a' alt=\"b\"/><input type=hidden value=3>",
    "<!-- c --><!DOCTYPE html><table><tbody><tr><td>1</td></tr><tbody><tr><td>2</td></tr></table>",
    "<div class='a b' id=\"z\">x &lt; y &gt; z</div> a < b",
    "<table><tr><td><table><tr><td>in</td></tr></table>out</td></tr></table>",
]


@pytest.mark.parametrize("html", EDGE_PAGES)
def test_tokenizers_build_the_same_tree(html):
    def shape(el):
        kids = []
        for c in el.children:
            if isinstance(c, str) and kids and isinstance(kids[-1], str):
                kids[-1] += c  # text may arrive in several chunks
            else:
                kids.append(c if isinstance(c, str) else shape(c))
        return (el.tag, sorted(el.attrs.items()), kids)
    assert shape(parse_html(html)) == shape(parse_html_stdlib(html))


def test_tokenizers_agree_on_captured_pages(data_dir):
    path = os.path.join(data_dir, "sf0.01", "captures.parquet")
    pages = pq.read_table(path, columns=["html"]).column("html").to_pylist()
    import recordsmith.functions.html as h
    fast = [page_features(p) for p in pages]
    original = h.parse_html
    h.parse_html = parse_html_stdlib
    try:
        slow = [page_features(p) for p in pages]
    finally:
        h.parse_html = original
    assert fast == slow


@pytest.mark.parametrize("cell, text", [
    ("<td title=O'Brien>Ann</td>", "Ann"), ("<td><a href=/x/>Ann</a></td>", "Ann"), ("<td/>Ann</td>", "Ann"),
])
def test_quotes_and_slashes_in_tags_lose_no_cell(cell, text):
    row = parse_html(f"<table><tr>{cell}<td>01</td></tr></table>")
    cells = []
    stack = [row]
    while stack:
        node = stack.pop()
        if not isinstance(node, str):
            cells += [node.text()] if node.tag == "td" else []
            stack += reversed(node.children)
    assert cells == [text, "01"]


def test_equal_attributes_are_read_once():
    row = parse_html('<div class="label">City</div><div class="label">State</div><div CLASS="label" class=x>County</div>')
    first, second, third = row.doc
    assert first.attrs is second.attrs
    assert first.attrs == third.attrs == {"class": "label"}


def test_any_order_of_tags_gives_the_tree_of_the_standard_tokenizer():
    tags = ["<p>", "</p>", "<div>", "</div>", "<td>", "</td>", "<tr>", "</tr>", "<table>", "</table>", "<tbody>", "<a href=x>",
            "</a>", "<li>", "</ul>", "<option>", "<script>a<b</script>", "<br>", "a &amp; b", "<input value='a>b'>", "</tbody>"]
    choice = random.Random(7)

    def shape(el):
        return el.tag, el.attrs, [c if isinstance(c, str) else shape(c) for c in el.children]
    for _ in range(2000):
        html = "".join(choice.choices(tags, k=12)) + "<br>"
        assert shape(parse_html(html)) == shape(parse_html_stdlib(html)), html


def test_a_page_read_without_cells_keeps_all_else():
    whole, lean = page_features(LISTING_FIXTURE), page_features(LISTING_FIXTURE, cells=False)
    assert whole["grid"].pop("rows") and lean["grid"].pop("rows") == []
    assert lean == whole
