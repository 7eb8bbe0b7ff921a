"""Typing and cleaning of the warehouse action log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.lists import split_id_list
from shopstream.functions.times import parse_action_time

ID_LIST_COLUMNS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")


def with_action_ts(actions: DataFrame, out: str = "ts") -> DataFrame:
    """Add the parsed action time; rows whose text is not a real time get null."""
    return actions.withColumn(out, parse_action_time("action_time"))


def valid_actions(actions: DataFrame, out: str = "ts") -> DataFrame:
    """Only the rows whose action time parses, with the parsed time in ``out``."""
    return with_action_ts(actions, out).where(F.col(out).isNotNull())


def clean_keyword(col: str | Column = "search_keyword") -> Column:
    """Keyword with outer blanks trimmed; empty or blank becomes null; case kept."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t != "", t)


def filter_date_range(actions: DataFrame, start: str, end: str, closed: str = "both") -> DataFrame:
    """Actions whose ``date`` lies between two ``yyyy-MM-dd`` days.

    ``closed`` is ``both`` (the default), ``left``, ``right`` or ``neither``.  The test is on
    the string partition column, so it prunes partitions and pushes into the scan.
    """
    d = F.col("date")
    lo = d >= start if closed in ("both", "left") else d > start
    hi = d <= end if closed in ("both", "right") else d < end
    return actions.where(lo & hi)


def normalize_actions(actions: DataFrame) -> DataFrame:
    """Type a raw action log.

    ``date`` becomes a date and ``action_time`` a timestamp (null when it does not parse);
    ``-1`` ids become null; keywords are trimmed with blanks as null; the four comma lists
    become arrays of ids with blank pieces dropped.
    """
    cols = {
        "date": F.try_to_date("date", "yyyy-MM-dd"),
        "action_time": parse_action_time("action_time"),
        "click_category_id": F.when(F.col("click_category_id") != -1, F.col("click_category_id")),
        "click_product_id": F.when(F.col("click_product_id") != -1, F.col("click_product_id")),
        "search_keyword": clean_keyword("search_keyword"),
    }
    for name in ID_LIST_COLUMNS:
        cols[name] = split_id_list(name)
    return actions.withColumns(cols)


def count_unparsed_times(actions: DataFrame) -> Column:
    """Aggregate: rows whose action time does not parse."""
    return F.count_if(parse_action_time("action_time").isNull())
