"""JSON message feeds: collected app logs and the order feed.

A body is accepted when it parses as a JSON object.  Text fields are read through a
string map, so a field's JSON text survives whatever its type; numeric fields are read
with their own typed parse, so that a value of the wrong JSON type becomes null without
touching the other fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.times import ORDER_TIME_PATTERN, to_epoch_ms

APP_LOG_TEXT_FIELDS = ("type", "mid", "uid", "os", "appid", "area", "ch", "vs", "evid")
APP_LOG_INT_FIELDS = ("pgid", "npgid", "itemid")
STARTUP = "startup"

ORDER_TEXT_FIELDS = {
    "id": "id",
    "user_id": "userId",
    "province_id": "provinceId",
    "area": "area",
    "consignee": "consignee",
    "consignee_tel": "consigneeTel",
    "order_status": "orderStatus",
    "payment_way": "paymentWay",
    "trade_body": "tradeBody",
    "create_time_text": "createTime",
}
# Masked phone numbers keep this many leading characters, then this mask.
PHONE_KEEP = 4
PHONE_MASK = "*******"


# Only what the JSON standard allows counts.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def whole_value(c: Column, sql_type: str) -> Column:
    """The text as one JSON value of that type; null when it is not one value, or of another type.

    The parser stops after the first value and accepts whatever follows, so the text is read as
    the value of a field, and must also be the only element of an array.
    """
    alone = F.size(F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", STRICT)) == 1
    return F.when(alone, F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), f"v {sql_type}", STRICT).getField("v"))


def json_object(col: str | Column) -> Column:
    """The JSON object as a string map; null when the text is not a JSON object."""
    c = F.col(col) if isinstance(col, str) else col
    return whole_value(c, "map<string,string>")


def json_number(col: str | Column, field: str, sql_type: str) -> Column:
    """A numeric field, null when absent, null, or not a number of that type."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, f"`{field}` {sql_type}", STRICT).getField(field)


def parse_app_logs(lines: DataFrame, body: str = "body") -> DataFrame:
    """App log lines whose body is a JSON object, with their typed fields."""
    m = json_object(body)
    parsed = lines.withColumn("_m", m).where(F.col("_m").isNotNull())
    cols = {f: F.col("_m").getItem(f) for f in APP_LOG_TEXT_FIELDS}
    cols.update({f: json_number(body, f, "INT") for f in APP_LOG_INT_FIELDS})
    return parsed.withColumns(cols).drop("_m")


def malformed_app_logs(lines: DataFrame, body: str = "body") -> DataFrame:
    return lines.where(json_object(body).isNull())


def route_app_logs(lines: DataFrame, recv_ts: str = "recv_ts", body: str = "body") -> DataFrame:
    """Stamp each raw line with its receive time and route it: ``startup`` when the body is
    a JSON object whose type is exactly ``startup``, else ``event``."""
    kind = json_object(body).getItem("type")
    return lines.select(
        F.when(kind == STARTUP, "startup").otherwise("event").alias("feed"),
        to_epoch_ms(recv_ts).alias("ts"),
        F.date_format(recv_ts, "yyyy-MM-dd").alias("ts_date"),
        F.col(body).alias("body"),
    )


def parse_orders(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Order messages that are JSON objects with an id, with their fields."""
    m = json_object(payload)
    parsed = messages.withColumn("_m", m).where(F.col("_m").isNotNull() & F.col("_m").getItem("id").isNotNull())
    cols = {name: F.col("_m").getItem(field) for name, field in ORDER_TEXT_FIELDS.items()}
    cols["total_amount"] = json_number(payload, "totalAmount", "DOUBLE")
    return parsed.withColumns(cols).drop("_m")


def malformed_orders(messages: DataFrame, payload: str = "payload") -> DataFrame:
    m = json_object(payload)
    return messages.where(m.isNull() | m.getItem("id").isNull())


def mask_phone(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.concat(F.substring(c, 1, PHONE_KEEP), F.lit(PHONE_MASK)))


def order_document(orders: DataFrame) -> DataFrame:
    """Parsed orders as stored documents: masked phone and creation-time keys."""
    created = F.try_to_timestamp(F.col("create_time_text"), F.lit(ORDER_TIME_PATTERN))
    return orders.withColumns(
        {
            "consignee_tel": mask_phone("consignee_tel"),
            "create_time": created,
            "create_date": F.date_format(created, "yyyy-MM-dd"),
            "create_hour": F.date_format(created, "HH"),
            "create_hour_minute": F.date_format(created, "HH:mm"),
        }
    )
