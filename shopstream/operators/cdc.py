"""Database change capture: change envelopes to normalised messages, add/retract rows,
insert messages, and the table they describe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _empty_image() -> Column:
    return F.create_map().cast("map<string,string>")


def _part(col: str, n: int) -> Column:
    return F.split_part(F.col(col), F.lit("."), F.lit(n))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One envelope per change sequence number (redeliveries dropped)."""
    return changes.dropDuplicates(["seq"])


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Envelopes as ``(seq, database, table_name, before, after, type, ts_ms)``.

    Database and table are the second and third dot-separated parts of the topic; an absent
    image is an empty map; type is the lower-case op with ``create`` named ``insert``.
    """
    op = F.lower("op")
    return changes.select(
        "seq",
        _part("topic", 2).alias("database"),
        _part("topic", 3).alias("table_name"),
        F.coalesce("before", _empty_image()).alias("before"),
        F.coalesce("after", _empty_image()).alias("after"),
        F.when(op == "create", "insert").otherwise(op).alias("type"),
        "ts_ms",
    )


def retract_rows(changes: DataFrame, *also: str) -> DataFrame:
    """``(seq, is_add, table_name, row)``: read and create add the after image, delete
    retracts the before image, update does both.  Columns named in ``also`` are kept."""
    op = F.lower("op")
    before = F.coalesce("before", _empty_image())
    after = F.coalesce("after", _empty_image())
    add = F.struct(F.lit(True).alias("is_add"), after.alias("row"))
    retract = F.struct(F.lit(False).alias("is_add"), before.alias("row"))
    effects = (
        F.when(op.isin("read", "create"), F.array(add))
        .when(op == "update", F.array(retract, add))
        .when(op == "delete", F.array(retract))
        .otherwise(F.array().cast("array<struct<is_add:boolean,row:map<string,string>>>"))
    )
    return changes.select("seq", *also, _part("topic", 3).alias("table_name"), F.inline(effects)).select(
        "seq", "is_add", "table_name", "row", *also
    )


def camel_case(name: Column) -> Column:
    """``tm_name`` -> ``tmName``: each piece after an underscore starts upper-case."""
    parts = F.split(name, "_")
    rest = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    return F.aggregate(
        rest,
        F.get(parts, 0),
        lambda acc, p: F.concat(acc, F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)),
    )


def insert_messages(changes: DataFrame, table: str) -> DataFrame:
    """Created rows of one table as ``(seq, fields)`` with camelCase field names."""
    created = changes.where((_part("topic", 3) == table) & (F.lower("op") == "create"))
    return created.select("seq", F.transform_keys(F.coalesce("after", _empty_image()), lambda k, v: camel_case(k)).alias("fields"))


def apply_changes(changes: DataFrame, table: str, key: str = "id", snapshot: DataFrame | None = None) -> DataFrame:
    """The table's rows after applying every change, in sequence order, to ``snapshot``.

    Each change sets or removes one row per key (an update removes the old key, then sets
    the new one), so a key's final state is its last effect in ``(seq, is_add)`` order: a
    grouped ``max_by``, with no replay loop.  ``snapshot`` rows (``key`` plus an image
    map ``row``) count as effects before every change.
    """
    effects = retract_rows(changes.where(_part("topic", 3) == table)).select(
        F.col("row").getItem(key).alias("_key"), "seq", "is_add", "row"
    )
    if snapshot is not None:
        effects = snapshot.select(
            F.col(key).alias("_key"), F.lit(None).cast("bigint").alias("seq"), F.lit(True).alias("is_add"), "row"
        ).unionByName(effects)
    order = F.struct(F.coalesce("seq", F.lit(-(1 << 62))), "is_add")
    last = effects.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.max_by(F.struct("is_add", "row"), order).alias("_e"))
    return last.where("_e.is_add").select(F.col("_key").alias(key), F.col("_e.row").alias("row"))
