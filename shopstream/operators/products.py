"""Regional product rankings and product attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.sources.json_feeds import whole_value

from shopstream.operators.actions import valid_actions

# Area tiers used by the regional report; every other area is D_Level.
AREA_LEVELS = {
    "North": "A_Level",
    "East": "A_Level",
    "Central": "B_Level",
    "South": "B_Level",
    "Southwest": "C_Level",
    "Northwest": "C_Level",
}
DEFAULT_AREA_LEVEL = "D_Level"

# Ownership labels: status 0 is the shop's own product, anything else a third party's.
SELF_LABEL = "Self"
THIRD_PARTY_LABEL = "Third Party"


def area_level(area: str | Column = "area") -> Column:
    a = F.col(area) if isinstance(area, str) else area
    expr = None
    for name, level in AREA_LEVELS.items():
        expr = F.when(a == name, level) if expr is None else expr.when(a == name, level)
    return expr.otherwise(DEFAULT_AREA_LEVEL)


def product_status(extend_info: str | Column = "extend_info") -> Column:
    """Integer ``product_status`` of the JSON attributes; null when absent or unreadable."""
    c = F.col(extend_info) if isinstance(extend_info, str) else extend_info
    return whole_value(c, "struct<product_status:int>").getField("product_status")


def status_label(status: Column) -> Column:
    return F.when(status == 0, SELF_LABEL).otherwise(THIRD_PARTY_LABEL)


def extract_product_status(products: DataFrame) -> DataFrame:
    """Each product with its ownership status code and label."""
    status = product_status("extend_info")
    return products.select(
        "product_id",
        "product_name",
        status.alias("product_status"),
        status_label(status).alias("status_label"),
    )


def area_top_products(actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` clicked products per area, with the clicking cities, tier and labels.

    Clicks are pre-aggregated per (city, product) before any join, so the joins see one row
    per pair instead of one per click; the per-area rank keeps only ``n`` rows per area
    before its shuffle (Spark plans a partial group limit for ``row_number <= n``).
    """
    per_city = (
        valid_actions(actions)
        .where(F.col("click_product_id") != -1)
        .groupBy("city_id", F.col("click_product_id").alias("product_id"))
        .agg(F.count("*").alias("clicks"))
    )
    per_area = (
        per_city.join(cities.select("city_id", "city_name", "area"), "city_id")
        .groupBy("area", "product_id")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.array_join(
                F.array_sort(F.collect_set(F.concat_ws(":", F.col("city_id").cast("string"), "city_name"))),
                ",",
            ).alias("city_infos"),
        )
    )
    status = product_status("extend_info")
    labelled = per_area.join(
        products.select("product_id", "product_name", status_label(status).alias("product_status")),
        "product_id",
    )
    w = Window.partitionBy("area").orderBy(F.col("click_count").desc(), F.col("product_id").asc())
    return (
        labelled.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .select(
            "area",
            area_level("area").alias("area_level"),
            "product_id",
            "city_infos",
            "click_count",
            "product_name",
            "product_status",
        )
    )
