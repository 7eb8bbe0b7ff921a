"""Regional product ranking and product attribute reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators.products import area_top_products, extract_product_status
from shopstream.plans.common import DEFAULT_RUN_ID, write_report
from shopstream.sources.tables import read_table

AREA_TOP_PRODUCTS_SQL = """
WITH clicks AS (
    SELECT city_id, click_product_id AS product_id
    FROM user_actions
    WHERE click_product_id <> -1
      AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
per_area AS (
    SELECT c.area, k.product_id, count(*) AS click_count,
           array_to_string(list_sort(list_distinct(list(CAST(c.city_id AS VARCHAR) || ':' || c.city_name))), ',') AS city_infos
    FROM clicks k JOIN city_info c ON k.city_id = c.city_id
    GROUP BY c.area, k.product_id
),
ranked AS (
    SELECT a.area, a.product_id, a.city_infos, a.click_count, p.product_name,
           CASE WHEN json_valid(p.extend_info)
                 AND try_cast(json_extract(p.extend_info, '$.product_status') AS INTEGER) = 0
                THEN 'Self' ELSE 'Third Party' END AS product_status,
           row_number() OVER (PARTITION BY a.area ORDER BY a.click_count DESC, a.product_id) AS rn
    FROM per_area a JOIN product_info p ON a.product_id = p.product_id
)
SELECT 'default' AS run_id, area,
       CASE WHEN area IN ('North', 'East') THEN 'A_Level'
            WHEN area IN ('Central', 'South') THEN 'B_Level'
            WHEN area IN ('Southwest', 'Northwest') THEN 'C_Level'
            ELSE 'D_Level' END AS area_level,
       product_id, city_infos, click_count, product_name, product_status
FROM ranked WHERE rn <= 10
"""

PRODUCT_STATUS_SQL = """
SELECT product_id, product_name,
       CASE WHEN json_valid(extend_info) THEN try_cast(json_extract(extend_info, '$.product_status') AS INTEGER) END AS product_status,
       CASE WHEN json_valid(extend_info)
             AND try_cast(json_extract(extend_info, '$.product_status') AS INTEGER) = 0
            THEN 'Self' ELSE 'Third Party' END AS status_label
FROM product_info
"""


def area_top_products_job(
    spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID, n: int = 10
) -> DataFrame:
    """Top ``n`` products per area over all days, stored under ``run_id``."""
    ranked = area_top_products(
        read_table(spark, base_dir, "user_actions"),
        read_table(spark, base_dir, "city_info"),
        read_table(spark, base_dir, "product_info"),
        n=n,
    )
    return write_report(ranked, "area_top_products", run_id)


def product_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product with its ownership status code and label."""
    return extract_product_status(read_table(spark, base_dir, "product_info"))
