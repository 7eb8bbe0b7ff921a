"""Vectors as whole numbers: exact products, and Hilbert order, which keeps neighbours together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole components beyond this count as this, so that sums of their products fit 64 bits.
LARGEST = 1 << 27


def usable(vector: str) -> Column:
    """Whether the vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def shape(df: DataFrame, vector: str) -> tuple[int, float]:
    """The longest vector's length and the root mean square of all components."""
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    found = df.agg(F.max(F.size(vector)).alias("width"), F.sqrt(F.sum(squares) / F.sum(F.size(vector))).alias("spread")).first()
    return found["width"] or 1, found["spread"] or 1.0


def matrix(cells: pa.Array, width: int) -> np.ndarray:
    """A row for every list; shorter lists are filled up with zeros."""
    flat = cells.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = cells.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(cells), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def whole(rows: np.ndarray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down."""
    return np.clip(np.floor(rows * scale), -LARGEST, LARGEST).astype(np.int32)


def packed(rows: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in rows]


def unpacked(cells, kind: type, width: int | None = None) -> np.ndarray:
    """The numbers of all binary cells, one after the other, or in rows of ``width``."""
    flat = np.frombuffer(b"".join(cells), kind)
    return flat if width is None else flat.reshape(-1, width)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows, in the fastest type that holds them."""
    longest = [np.sqrt((np.square(rows, dtype=np.float64)).sum(1).max(initial=1)) for rows in (a, b)]
    bound = longest[0] * longest[1]
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def hilbert_keys(rows: np.ndarray, spread: float, bits: int) -> list[bytes]:
    """Each row's place on a Hilbert curve, as bytes that sort like it.

    Every dimension is cut into ``2**bits`` cells over two spreads to either side of zero.
    """
    cells = np.clip((rows / (4 * spread) + 0.5) * (1 << bits), 0, (1 << bits) - 1).astype(np.uint32)
    return packed(curve_places(cells, bits))


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Packed curve positions of grid cells, by Skilling's transform of all cells at once."""
    axes = np.ascontiguousarray(cells.T)
    for level in range(bits - 1, 0, -1):
        low = np.uint32((1 << level) - 1)
        for axis in axes:
            upper = (axis >> np.uint32(level)) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[-1])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> np.uint32(level)) & 1 == 1, np.uint32((1 << level) - 1), np.uint32(0))
    axes ^= turned
    levels = np.arange(bits - 1, -1, -1, dtype=np.uint32)
    digits = (axes[None] >> levels[:, None, None]) & 1
    return np.packbits(digits.reshape(-1, len(cells)).T.astype(np.uint8), axis=1)
