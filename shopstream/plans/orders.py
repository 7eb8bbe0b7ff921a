"""Order-feed reports: the masked document feed, purges, scans and amount statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.sources import json_feeds
from shopstream.sources.tables import read_table, stream_table
from shopstream.streaming import feeds
from shopstream.streaming.store import BatchStore
from shopstream.workspace import job_folder

# Payment way whose documents the purge deletes.
PURGE_PAYMENT_WAY = "3"

_DOCS_CTE = """
WITH v AS (
    SELECT recv_ts, payload FROM order_messages
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_extract_string(payload, '$.id') IS NOT NULL
),
d AS (
    SELECT json_extract_string(payload, '$.id') AS id, arg_max(payload, (recv_ts, payload)) AS payload
    FROM v GROUP BY 1
),
docs AS (
    SELECT id, payload,
           CASE WHEN json_type(payload, '$.totalAmount') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(payload, '$.totalAmount') AS DOUBLE) END AS amount
    FROM d
)
"""

ORDER_FEED_SQL = _DOCS_CTE + """
SELECT id, json_extract_string(payload, '$.userId') AS user_id, json_extract_string(payload, '$.provinceId') AS province_id,
       json_extract_string(payload, '$.area') AS area, json_extract_string(payload, '$.consignee') AS consignee,
       CASE WHEN json_extract_string(payload, '$.consigneeTel') IS NOT NULL
            THEN substr(json_extract_string(payload, '$.consigneeTel'), 1, 4) || '*******' END AS consignee_tel,
       json_extract_string(payload, '$.orderStatus') AS order_status, json_extract_string(payload, '$.paymentWay') AS payment_way,
       amount AS total_amount,
       try_strptime(json_extract_string(payload, '$.createTime'), '%Y-%m-%d %H:%M:%S') AS create_time,
       strftime(try_strptime(json_extract_string(payload, '$.createTime'), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS create_date,
       strftime(try_strptime(json_extract_string(payload, '$.createTime'), '%Y-%m-%d %H:%M:%S'), '%H') AS create_hour,
       strftime(try_strptime(json_extract_string(payload, '$.createTime'), '%Y-%m-%d %H:%M:%S'), '%H:%M') AS create_hour_minute
FROM docs
"""

ORDER_AMOUNT_STATS_SQL = _DOCS_CTE + """
SELECT json_extract_string(payload, '$.provinceId') AS province_id, count(*) AS orders,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount_sum,
       avg(CAST(amount AS DECIMAL(18,2))) AS amount_mean,
       CAST(max(amount) AS DECIMAL(18,2)) AS amount_max
FROM docs GROUP BY 1
"""

ORDER_DOCUMENT_PURGE_SQL = _DOCS_CTE + """
SELECT id, json_extract_string(payload, '$.paymentWay') AS payment_way, json_extract_string(payload, '$.orderStatus') AS order_status
FROM docs WHERE json_extract_string(payload, '$.paymentWay') IS DISTINCT FROM '3'
"""

ORDER_DOCUMENTS_SCAN_SQL = _DOCS_CTE + """
SELECT id, json_extract_string(payload, '$.userId') AS user_id, json_extract_string(payload, '$.orderStatus') AS order_status,
       amount AS total_amount, (SELECT count(*) FROM docs) AS total_documents
FROM docs
"""


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    messages = read_table(spark, base_dir, "order_messages")
    docs = json_feeds.order_document(json_feeds.parse_orders(messages)).select(*feeds.ORDER_DOC.fieldNames())
    return feeds.newest_per_order(docs)


def order_feed_job(spark: SparkSession, base_dir: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming order feed into the document store; returns the stored documents."""
    messages = stream_table(spark, base_dir, "order_messages", max_files_per_trigger)
    documents = feeds.order_documents_stream(spark, messages, job_folder(spark, "order_feed", run_id))
    return documents.select(*[c for c in feeds.ORDER_DOC.fieldNames() if c not in ("recv_ts", "payload")])


SALE_DETAIL_SQL = _DOCS_CTE + """
, o AS (
    SELECT id AS order_id, payload, amount,
           CASE WHEN regexp_full_match(json_extract_string(payload, '$.userId'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(payload, '$.userId') AS BIGINT) END AS user_id
    FROM docs
)
SELECT order_id, o.user_id, u.age AS user_age, u.sex AS user_sex, u.city AS user_city, u.professional AS user_professional,
       json_extract_string(payload, '$.provinceId') AS province_id, json_extract_string(payload, '$.orderStatus') AS order_status,
       json_extract_string(payload, '$.paymentWay') AS payment_way, json_extract_string(payload, '$.tradeBody') AS trade_body,
       amount AS total_amount, strftime(try_strptime(json_extract_string(payload, '$.createTime'), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS create_date
FROM o LEFT JOIN user_profiles u ON o.user_id = u.user_id
"""


def sale_detail_job(spark: SparkSession, base_dir: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming sale details: each order with its buyer's profile, one document per order."""
    messages = stream_table(spark, base_dir, "order_messages", max_files_per_trigger)
    profiles = read_table(spark, base_dir, "user_profiles")
    return feeds.sale_details_stream(spark, messages, profiles, job_folder(spark, "sale_detail", run_id))


def order_amount_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province: orders and the sum, mean and maximum of their amounts."""
    amount = F.col("total_amount").cast("decimal(18,2)")
    return _documents(spark, base_dir).groupBy("province_id").agg(
        F.count("*").alias("orders"),
        F.sum(amount).cast("decimal(18,2)").alias("amount_sum"),
        F.try_divide(F.sum(amount).cast("double"), F.count(amount)).alias("amount_mean"),
        F.max(amount).alias("amount_max"),
    )


def _stored_documents(spark: SparkSession, base_dir: str) -> BatchStore:
    store = BatchStore(spark, f"{job_folder(spark, 'order_documents')}/documents", feeds.ORDER_DOC)
    store.write(_documents(spark, base_dir), 0)
    return store


def delete_where(store: BatchStore, keys: list[str], predicate, batch_id: int) -> None:
    """Delete the stored rows matching ``predicate`` by writing tombstones in a new batch."""
    current = store.latest(keys)
    store.write(current.where(F.coalesce(predicate, F.lit(False))), batch_id, deleted=True)


def order_document_purge(spark: SparkSession, base_dir: str, payment_way: str = PURGE_PAYMENT_WAY) -> DataFrame:
    """Store the order documents, delete those paid the given way, return the rest."""
    store = _stored_documents(spark, base_dir)
    delete_where(store, ["id"], F.col("payment_way") == payment_way, 1)
    return store.latest(["id"]).select("id", "payment_way", "order_status")


def order_documents_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read back every stored order document with chosen fields and the document total."""
    docs = _stored_documents(spark, base_dir).latest(["id"])
    total = docs.select(F.count("*")).scalar()
    return docs.select("id", "user_id", "order_status", "total_amount", total.alias("total_documents"))
