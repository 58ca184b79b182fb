"""Markup extraction from landed HTML pages, run on executors with ``mapInPandas``.

Each extractor emits raw cell texts and link attributes with their position;
cleaning, dates, URLs and typing stay column expressions in the operators, so
Python only walks markup.  Pages are read one by one and their rows handed
over in small frames, so a task's memory doesn't grow with the number of pages.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.sources.html_tree import by_tag, by_tag_class, parse_html
from bidscope.sources import ship_with_tasks, small_frames

BOARD_ROWS_SCHEMA = (
    "fetch_id long, pos int, number_text string, subject_text string, link_text string, "
    "has_link boolean, data_id string, href string, write_text string, date_text string"
)
DETAIL_SCHEMA = (
    "fetch_id long, has_view boolean, body_text string, h_title string, "
    "links array<struct<pos:int,text:string,href:string>>"
)
GENERAL_OFFERS_SCHEMA = "fetch_id long, pos int, title_text string, href string, price_value string"


def _board_rows(html: str):
    root = parse_html(html)
    table = root.find(by_tag_class("table", "bbsList"))
    if table is None:
        return
    rows = [el for el in table.iter()
            if el.tag == "tr" and el.has_ancestor(by_tag("tbody"), stop=table)]
    for pos, row in enumerate(rows):
        cells = {}
        for key in ("number", "subject", "write", "date"):
            cells[key] = row.find(lambda el, k=key: el.tag == "td" and el.get("data-table") == k)
        if any(c is None for c in cells.values()):
            continue
        subject = cells["subject"]
        link = subject.find(lambda el: el.tag == "a" and "href" in el.attrs)
        yield (
            pos,
            cells["number"].text(),
            subject.text(),
            link.text() if link is not None else None,
            link is not None,
            link.get("data-id") if link is not None else None,
            link.get("href") if link is not None else None,
            cells["write"].text(),
            cells["date"].text(),
        )


def _extract_board(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["fetch_id", "pos", "number_text", "subject_text", "link_text", "has_link",
            "data_id", "href", "write_text", "date_text"]
    yield from small_frames(((int(fid), *row) for pdf in batches for fid, html in zip(pdf["fetch_id"], pdf["html"])
                             for row in _board_rows(html)), cols)


def board_rows(pages: DataFrame) -> DataFrame:
    """Rows of the first ``table.bbsList`` under ``tbody`` that have all four cells."""
    src = pages.filter(F.col("error").isNull() & F.col("html").isNotNull()).select("fetch_id", "html")
    return src.mapInPandas(_extract_board, BOARD_ROWS_SCHEMA)


def _detail(html: str):
    root = parse_html(html)
    view = root.find(by_tag_class(None, "bbsView"))
    body = (view if view is not None else root).text()
    h = root.find(by_tag("h4")) or root.find(by_tag("h3"))
    links = []
    if view is not None:
        for pos, a in enumerate(view.find_all(by_tag("a"))):
            links.append({"pos": pos, "text": a.text(), "href": a.get("href")})
    return view is not None, body, (h.text() if h is not None else ""), links


def _extract_detail(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    yield from small_frames(((int(fid), *_detail(html)) for pdf in batches for fid, html in zip(pdf["fetch_id"], pdf["html"])),
                            ["fetch_id", "has_view", "body_text", "h_title", "links"])


def detail_parts(pages: DataFrame) -> DataFrame:
    """Visible text of ``.bbsView`` (else the page), first h4/h3 text and view links."""
    src = pages.filter(F.col("error").isNull() & F.col("html").isNotNull()).select("fetch_id", "html")
    return src.mapInPandas(_extract_detail, DETAIL_SCHEMA)


def _general_offers(html: str, limit: int):
    root = parse_html(html)
    items = root.find_all(by_tag_class("li", "prod_item"))[:limit]
    for pos, li in enumerate(items):
        title = li.find(lambda el: el.tag == "a" and el.has_ancestor(by_tag_class("p", "prod_name"), stop=li))
        price = li.find(lambda el: el.tag == "input" and (el.get("id") or "").startswith("min_price_"))
        yield (
            pos,
            title.text() if title is not None else None,
            title.get("href") if title is not None else None,
            price.get("value") if price is not None else None,
        )


def general_offer_cells(pages: DataFrame, limit: int = 5) -> DataFrame:
    """The first ``limit`` ``li.prod_item`` of each page: title link text, href, price value."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from small_frames(((int(fid), *offer) for pdf in batches for fid, body in zip(pdf["fetch_id"], pdf["body"])
                                 for offer in _general_offers(body, limit)),
                                ["fetch_id", "pos", "title_text", "href", "price_value"])

    src = pages.select("fetch_id", "body")
    return src.mapInPandas(run, GENERAL_OFFERS_SCHEMA)


ship_with_tasks(__name__)
