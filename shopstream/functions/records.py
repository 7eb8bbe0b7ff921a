"""Records packed as text, ``k1=v1|k2=v2``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_SEP = "|"
KV_SEP = "="


def _pairs(col: Column) -> Column:
    pieces = F.split(col, r"\|", -1)
    return F.transform(
        pieces,
        lambda p: F.struct(
            F.when(F.instr(p, KV_SEP) > 0, F.substring_index(p, KV_SEP, 1)).alias("k"),
            F.when(F.instr(p, KV_SEP) > 0, F.substring(p, F.instr(p, KV_SEP) + 1, F.lit(1 << 30))).alias("v"),
        ),
    )


def packed_field(col: str | Column, field: str) -> Column:
    """The value of ``field`` in a packed record: its first occurrence, null when missing,
    empty, or when no piece has that key."""
    c = F.col(col) if isinstance(col, str) else col
    hit = F.get(F.filter(_pairs(c), lambda p: p["k"] == field), F.lit(0))
    return F.nullif(hit["v"], F.lit(""))


def unpack_records(df: DataFrame, col: str, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One column per requested field of the packed text."""
    return df.select(*keep, *[packed_field(col, f).alias(f) for f in fields])


def patch_record(col: str | Column, updates: Mapping[str, str]) -> Column:
    """The packed text with the values of existing fields replaced; fields that are not
    present are never added, and other pieces are kept as they are."""
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(c, r"\|", -1)

    def patch(p: Column) -> Column:
        key = F.substring_index(p, KV_SEP, 1)
        has_kv = F.instr(p, KV_SEP) > 0
        out = p
        for k, v in updates.items():
            out = F.when(has_kv & (key == k), F.concat(F.lit(f"{k}{KV_SEP}"), F.lit(v))).otherwise(out)
        return out

    return F.when(c.isNotNull(), F.array_join(F.transform(pieces, patch), FIELD_SEP))


def pack_record(fields: Mapping[str, Column]) -> Column:
    """Pack named columns as ``k=v|...``; a null value packs as empty text."""
    return F.concat_ws(FIELD_SEP, *[F.concat(F.lit(f"{k}{KV_SEP}"), F.coalesce(v.cast("string"), F.lit(""))) for k, v in fields.items()])
