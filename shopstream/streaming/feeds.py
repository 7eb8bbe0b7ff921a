"""Streaming jobs over the collected feeds: log collection and routing, daily active
devices, the order document feed, and change capture.

Each job reads a file stream, writes through ``foreachBatch`` into folders keyed by batch
id (so a replayed batch rewrites, never duplicates), and keeps its progress in a
checkpoint, so a restart neither loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from shopstream.operators import activity, cdc
from shopstream.sources import json_feeds
from shopstream.streaming import sinks
from shopstream.streaming.runner import run_available
from shopstream.streaming.store import BatchStore


def _overwrite_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def collect_logs(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Route raw log lines into a ``startup`` and an ``event`` feed and archive the raw
    bodies, one partition per receive day.  Returns the routed rows as stored."""

    def process(batch: DataFrame, batch_id: int) -> None:
        routed = json_feeds.route_app_logs(batch).withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            _overwrite_partitions(routed, f"{folder}/feeds", "feed", "batch_id")
            _overwrite_partitions(routed.select("ts_date", "body", "batch_id"), f"{folder}/archive", "ts_date", "batch_id")
        finally:
            routed.unpersist()

    run_available(lines, f"{folder}/_checkpoint", process=process)
    stored = spark.read.parquet(f"{folder}/feeds")
    return stored.select("feed", "ts", F.col("ts_date").cast("string").alias("ts_date"), "body")


STARTUPS = StructType().add("mid", "string").add("log_date", "string").add("recv_ts", "timestamp").add("body", "string")
for _name in activity.FIRST_SEEN_FIELDS:
    STARTUPS = STARTUPS.add(_name, "string")


def daily_first_seen_stream(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Keep each device's first start-up per day in a stored table, laid out by day.

    Each batch adds its own earliest start-up per device and day, and readers take the earliest
    of all batches.  So a batch reads nothing back, and start-ups count however late or out of
    order they arrive.
    """
    store = BatchStore(spark, f"{folder}/first_seen", STARTUPS, partition_by=["log_date"])

    def process(batch: DataFrame, batch_id: int) -> None:
        store.write(activity.earliest_startups(activity.startups(batch)), batch_id)

    run_available(lines, f"{folder}/_checkpoint", process=process)
    return activity.first_seen(store.log())


ORDER_DOC = (
    StructType()
    .add("id", "string").add("user_id", "string").add("province_id", "string").add("area", "string")
    .add("consignee", "string").add("consignee_tel", "string").add("order_status", "string")
    .add("payment_way", "string").add("total_amount", "double").add("create_time", "timestamp")
    .add("create_date", "string").add("create_hour", "string").add("create_hour_minute", "string")
    .add("recv_ts", "timestamp").add("payload", "string")
)


def newest_per_order(docs: DataFrame) -> DataFrame:
    """One document per order id: the message received last (ties by payload, descending)."""
    fields = [c for c in ORDER_DOC.fieldNames() if c != "id"]
    newest = F.max_by(F.struct(*fields), F.struct("recv_ts", "payload"))
    return docs.groupBy("id").agg(newest.alias("_d")).select("id", *[F.col(f"_d.{c}").alias(c) for c in fields])


def order_documents_stream(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    """Parse and mask the order feed into stored documents, one per order id.

    Malformed messages are set aside in a quarantine folder.  Each batch adds its newest document
    per id and readers take the newest of all batches, so an older message that arrives late never
    replaces a newer document.
    """
    store = BatchStore(spark, f"{folder}/documents", ORDER_DOC)

    def process(batch: DataFrame, batch_id: int) -> None:
        json_feeds.malformed_orders(batch).write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}")
        store.write(newest_per_order(json_feeds.order_document(json_feeds.parse_orders(batch)).select(*ORDER_DOC.fieldNames())), batch_id)

    run_available(messages, f"{folder}/_checkpoint", process=process)
    return newest_per_order(store.log().select(*ORDER_DOC.fieldNames()))


SALE_DETAIL = (
    StructType()
    .add("order_id", "string").add("user_id", "long").add("user_age", "integer").add("user_sex", "string")
    .add("user_city", "string").add("user_professional", "string").add("province_id", "string")
    .add("order_status", "string").add("payment_way", "string").add("trade_body", "string")
    .add("total_amount", "double").add("create_date", "string").add("recv_ts", "timestamp").add("payload", "string")
)


def sale_details_stream(spark: SparkSession, messages: DataFrame, profiles: DataFrame, folder: str) -> DataFrame:
    """Orders with their buyer's profile, stored as one document per order id.

    Malformed messages are set aside.  Within a batch only the newest message of an order is joined
    to ``profiles``; how, is left to Spark, which knows the size of both.  Readers take the newest
    document of all batches.  Orders of unknown buyers stay, without a profile.
    """
    store = BatchStore(spark, f"{folder}/documents", SALE_DETAIL)
    buyers = profiles.select(
        "user_id", F.col("age").alias("user_age"), F.col("sex").alias("user_sex"), F.col("city").alias("user_city"),
        F.col("professional").alias("user_professional"),
    )
    newest = lambda orders: sinks.newest(orders, ["order_id"], ["recv_ts", "payload"])

    def process(batch: DataFrame, batch_id: int) -> None:
        json_feeds.malformed_orders(batch).write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}")
        orders = json_feeds.order_document(json_feeds.parse_orders(batch)).withColumnRenamed("id", "order_id")
        digits = F.when(F.col("user_id").rlike("^[0-9]+$"), F.col("user_id").try_cast("bigint"))
        orders = orders.withColumn("user_id", digits).select([c for c in SALE_DETAIL.fieldNames() if c == "user_id" or not c.startswith("user_")])
        store.write(newest(orders).join(buyers, "user_id", "left"), batch_id)

    run_available(messages, f"{folder}/_checkpoint", process=process)
    return newest(store.log().select(*SALE_DETAIL.fieldNames())).drop("recv_ts", "payload")


NORMALIZED = (
    StructType()
    .add("seq", "long").add("database", "string").add("table_name", "string")
    .add("before", MapType(StringType(), StringType())).add("after", MapType(StringType(), StringType()))
    .add("type", "string").add("ts_ms", "long")
)


#: Sequence numbers of one folder of captured changes.
SEQ_RANGE = 1_000_000


def capture_changes(spark: SparkSession, changes: DataFrame, folder: str) -> DataFrame:
    """Normalise change envelopes exactly once.  Writes the messages as keyed JSON (the output topic)
    and as a table; returns the table.

    A change that is delivered again adds nothing: each batch is compared with the stored changes of
    the ranges of sequence numbers it touches, so no state grows with the feed.
    """
    stored = BatchStore(spark, f"{folder}/changes", StructType(list(NORMALIZED.fields)).add("seq_range", "long"), ["seq_range"])

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = cdc.normalize_changes(batch).withColumn("seq_range", F.floor(F.col("seq") / SEQ_RANGE))
        fresh = stored.add_unseen(rows, batch_id, ["seq"])
        message = F.to_json(F.struct(*NORMALIZED.fieldNames())).alias("value")
        fresh.select(F.col("seq").cast("string").alias("key"), message).write.mode("overwrite").json(f"{folder}/topic/batch_id={batch_id}")

    run_available(changes, f"{folder}/_checkpoint", process=process)
    return stored.log().select(*NORMALIZED.fieldNames())
