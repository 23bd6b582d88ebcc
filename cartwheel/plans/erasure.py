"""Erasing one customer from landed order files and from the order table."""

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.schemas import LAYOUT_JSON_LINES


def _not_json(word: str):
    raise ValueError(f"{word} is no JSON")


_JSON = json.JSONDecoder(parse_constant=_not_json)
_SPACE = re.compile(r"[ \t\r\n]*")


def _is_of(record, customer: str) -> bool:
    return isinstance(record, dict) and record.get("CustomerID") == customer


def erase_lines(body: str, customer: str) -> tuple[str, int]:
    """The text without the customer's lines, and their number.

    A line that is no JSON object can't be told apart, so it goes if it holds the id anywhere.
    """
    lines = [line + "\n" for line in body.split("\n")]
    lines[-1] = lines[-1][:-1]
    kept = []
    for line in lines:
        try:
            record = _JSON.decode(line.strip(" \t\r\n"))
        except (ValueError, RecursionError):
            record = None
        if not (_is_of(record, customer) if isinstance(record, dict) else customer in line):
            kept.append(line)
    return "".join(kept), len(lines) - len(kept)


def _elements(body: str) -> tuple[int, list[tuple[object, str]], int]:
    """Where the elements of a JSON array begin, each with its text and the space around it, and where they end."""
    if not isinstance(_JSON.decode(body.strip(" \t\r\n")), list):
        raise ValueError("not an array")
    begin = at = body.index("[") + 1
    found = []
    while body[start := _SPACE.match(body, at).end()] != "]":
        value, end = _JSON.raw_decode(body, start)
        end = _SPACE.match(body, end).end()
        found.append((value, body[at:end]))
        at = end + (body[end] == ",")
    return begin, found, at


def erase_elements(body: str, customer: str) -> tuple[str, int]:
    """The array without the customer's elements, and their number; the others stay as written.

    A text that is no array is emptied if it holds the id, which counts as one record.
    """
    try:
        begin, elements, end = _elements(body)
    except (ValueError, RecursionError):
        return ("", 1) if customer in body else (body, 0)
    kept = [text for value, text in elements if not _is_of(value, customer)]
    return body[:begin] + ",".join(kept) + body[end:], len(elements) - len(kept)


def erased_order_files(files: DataFrame, customer: str) -> DataFrame:
    """Landed order files without one customer's records, and how many each lost.  Files that lose none keep their text."""

    @F.pandas_udf("body string, Erased bigint")
    def erased(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for layouts, bodies in batches:
            found = [(erase_lines if layout == LAYOUT_JSON_LINES else erase_elements)(body or "", customer) for layout, body in zip(layouts, bodies)]
            yield pd.DataFrame(found, columns=["body", "Erased"])

    return files.select("path", "layout", "written_at", erased("layout", "body").alias("_e")).select("path", "layout", "written_at", "_e.body", "_e.Erased")


def orders_without(orders: DataFrame, customer: str) -> DataFrame:
    return orders.where(~F.col("CustomerID").eqNullSafe(F.lit(customer)))
