from __future__ import annotations

import datetime as dt
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from recordsmith.schemas import CAPTURES
from recordsmith.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8, app_name="recordsmith-tests")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


BASE_TIME = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def capture(source="reg.example", run_id=1, search_key="", page_no=1, kind="listing",
            row_idx=None, url="https://reg.example/v/Search.aspx", html="", seconds=0,
            arrived_after=0):
    """One capture row (invented test data) as a tuple in CAPTURES order."""
    at = BASE_TIME + dt.timedelta(seconds=seconds)
    return (source, run_id, search_key, page_no, kind, row_idx, url, html, at,
            at + dt.timedelta(seconds=arrived_after))


def captures_df(spark, rows):
    return spark.createDataFrame(rows, CAPTURES)


def registries_df(spark, rows):
    """Rows of (source, layout[, professions, search_keys])."""
    full = []
    for r in rows:
        source, layout = r[0], r[1]
        professions = r[2] if len(r) > 2 else ["Surveying"]
        keys = r[3] if len(r) > 3 else ([""] if layout == "cards" else ["A", "B"])
        full.append((source, layout, f"https://{source}/search", professions, keys,
                     10 if layout == "cards" else 25))
    return spark.createDataFrame(
        full, "source string, layout string, start_url string, professions array<string>, "
              "search_keys array<string>, page_size int")


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def grid_page(rows, pager=None, header=("Name", "Number")):
    """A result-grid page: ``rows`` are lists of cell HTML; ``pager`` a list of link texts."""
    out = ['<table id="datagrid_results"><tr>' + "".join(f"<td>{h}</td>" for h in header) + "</tr>"]
    for cells in rows:
        out.append("<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>")
    if pager:
        links = " ".join(f"<a href=\"javascript:__doPostBack('p{t}','')\">{t}</a>" for t in pager)
        out.append(f'<tr><td colspan="8"><span>1</span> {links}</td></tr>')
    out.append("</table>")
    return "<html><body>" + "".join(out) + "</body></html>"


def listing_row(name, number, href=None, profession="Surveying", ltype="Full", status="Active",
                city="Testville", state="ZZ"):
    anchor = f'<a href="{href or "Details.aspx?id=" + number}">{name}</a>' if name is not None else ""
    return [anchor, number, "", profession, ltype, status, city, state]


def action_page(n_rows, button_rows=None, next_enabled=False):
    """A card-registry result page with ``n_rows`` body rows; ``button_rows`` have a View button."""
    button_rows = range(n_rows) if button_rows is None else button_rows
    body = []
    for i in range(n_rows):
        action = "<button>View</button>" if i in button_rows else "none"
        body.append(f"<tr><td>Name {i}</td><td>{i:06d}</td><td></td><td></td><td></td><td>{action}</td></tr>")
    nxt = '<button title="next"></button>' if next_enabled else '<button title="next" disabled></button>'
    return ('<html><body><table class="licensee-table"><thead><tr><th>Name</th></tr></thead><tbody>'
            + "".join(body) + '</tbody></table><div class="nextButtonClass">' + nxt + "</div></body></html>")


def card_page(number, name="Sam Sample", city="Testville", state="ZZ", extra=""):
    labels = [("Licensee Name", name), ("Profession Name", "Surveying"), ("License Number", number),
              ("Expiration Date", "3/4/2030"), ("Original Issue Date", "3/4/2011"),
              ("Current Discipline Status", "None"), ("Previous Disciplinary Actions", "No"),
              ("City", city), ("State", state), ("Postal Code", "12345"), ("County", "Middle")]
    rows = "".join(f'<div><div class="label">{k}</div><div>{v}</div></div>' for k, v in labels)
    return f'<html><body><article class="slds-card">{rows}{extra}</article></body></html>'


EMPTY_PAGE = '<html><body><div class="no-results-message">None found</div></body></html>'
FAILED_PAGE = "<html><head><title>Session expired</title></head><body><p>Timed out.</p></body></html>"
