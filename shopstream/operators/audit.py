"""Checks of the action log: rows that break its rules or point to things nobody knows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.times import parse_action_time

#: Checks of an id against a table of known ones: the log's column for each.
KNOWN_IDS = {"unknown_user": "user_id", "unknown_product": "click_product_id", "unknown_city": "city_id"}
CHECKS = ("bad_time", *KNOWN_IDS, "repeated_row", "mixed_visit", "mixed_kind")


def failing_ids(actions: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    """``check_name`` and ``id`` (as text) of unknown users, products and cities, and of visits with several users.

    ``known`` has a table for each check of ``KNOWN_IDS``, with the valid ids in its only column.
    """
    visits = actions.where("session_id is not null").groupBy("session_id").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high"))
    found = visits.where("low < high").select(F.lit("mixed_visit").alias("check_name"), F.col("session_id").alias("id"))
    for check, column in KNOWN_IDS.items():
        used = actions.select(F.col(column).alias("id")).where("id is not null").distinct()
        unknown = used.join(known[check].toDF("id"), "id", "left_anti")
        found = found.union(unknown.select(F.lit(check), F.col("id").cast("string")))
    return found


def failures(actions: DataFrame, ids: DataFrame) -> DataFrame:
    """Every failing row with the name of its check; ``failed_rows`` says how many equal rows fail.

    Equal rows are counted first, so the log is shuffled once.  ``ids`` come from ``failing_ids``; read
    from a stored table they are small enough for Spark to broadcast unless very many ids fail.
    A missing user, product or city is an unknown one.
    """
    rows = actions.groupBy(*actions.columns).agg(F.count("*").alias("copies"))
    kinds = [F.col("search_keyword").isNotNull(), ~F.col("click_category_id").eqNullSafe(-1), F.col("order_category_ids").isNotNull(), F.col("pay_category_ids").isNotNull()]
    fails = {
        "bad_time": parse_action_time("action_time").isNull(),
        "repeated_row": F.col("copies") > 1,
        "mixed_kind": sum(k.cast("int") for k in kinds) != 1,
    }
    for check, column in (KNOWN_IDS | {"mixed_visit": "session_id"}).items():
        listed = ids.where(F.col("check_name") == check).select(F.col("id").alias(f"{check}_id"))
        rows = rows.join(listed, F.col(column).cast("string") == F.col(f"{check}_id"), "left")
        fails[check] = F.col(f"{check}_id").isNotNull()
        if check in KNOWN_IDS:
            fails[check] |= F.col(column).isNull()
    # -1 stands for no click
    fails["unknown_product"] &= ~F.col("click_product_id").eqNullSafe(-1)
    names = F.filter(F.array(*[F.when(failed, F.lit(check)) for check, failed in fails.items()]), lambda name: name.isNotNull())
    found = rows.select(F.explode(names).alias("check_name"), "copies", *actions.columns)
    failed = F.when(F.col("check_name") == "repeated_row", F.col("copies") - 1).otherwise(F.col("copies"))
    return found.select("check_name", failed.alias("failed_rows"), *actions.columns)


def audit_report(actions: DataFrame, failed: DataFrame) -> DataFrame:
    """One row per check: the rows it looked at, and how many failed."""
    clicked = ~F.col("click_product_id").eqNullSafe(-1)
    looked_at = F.array(*[F.struct(F.lit(c).alias("check_name"), (F.count_if(clicked) if c == "unknown_product" else F.count("*")).alias("checked_rows")) for c in CHECKS])
    totals = actions.agg(looked_at.alias("checks")).select(F.inline("checks"))
    counts = failed.groupBy("check_name").agg(F.sum("failed_rows").alias("failed_rows"))
    return totals.join(counts, "check_name", "left").fillna(0, ["failed_rows"])
