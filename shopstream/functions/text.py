"""String helpers: the classic 31-multiplier string hash and URL pieces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def java_string_hash(col: str | Column) -> Column:
    """``h = 31 * h + c`` over the UTF-16 code units of the text, as a signed 32-bit int.

    The text is encoded as UTF-16BE and read four hex digits (one code unit) at a time;
    the fold keeps ``h`` below 2^32, so 64-bit arithmetic never overflows.
    """
    c = F.col(col) if isinstance(col, str) else col
    hexed = F.hex(F.encode(c, "UTF-16BE"))
    n = (F.length(hexed) / 4).cast("int")
    units = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.conv(F.substring(hexed, i * 4 + 1, F.lit(4)), 16, 10).cast("bigint"),
    )
    h = F.aggregate(units, F.lit(0).cast("bigint"), lambda acc, u: F.pmod(acc * 31 + u, F.lit(_TWO_32)))
    h = F.when(n > 0, h).otherwise(F.lit(0).cast("bigint"))
    return F.when(c.isNotNull(), F.when(h >= _TWO_31, h - _TWO_32).otherwise(h).cast("int"))


def split_pieces(col: str | Column, sep: str = "?") -> Column:
    """Pieces of the text between separators; trailing empty pieces are dropped, other
    empty pieces kept, and text without a separator is one piece."""
    import re

    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, re.escape(sep), -1)
    last = F.aggregate(
        F.sequence(F.lit(1), F.size(parts)),
        F.lit(0),
        lambda acc, i: F.when(F.element_at(parts, i) != "", i).otherwise(acc),
    )
    return F.when(~c.contains(sep), F.array(c)).otherwise(F.slice(parts, F.lit(1), last))
