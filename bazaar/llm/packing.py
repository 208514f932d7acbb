"""Arrays of whole numbers as compressed bytes, to shuffle many in one row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def squeeze(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of whole numbers, byte by byte, compressed."""
    raw = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return pa.compress(raw, codec="zstd", asbytes=True)


def spread(data: bytes, count: int, width: int) -> np.ndarray:
    """``count`` numbers that ``squeeze`` has packed."""
    raw = pa.decompress(data, decompressed_size=count * width, codec="zstd", asbytes=True)
    out = np.zeros((count, 8), np.uint8)
    out[:, :width] = np.frombuffer(raw, np.uint8).reshape(width, count).T
    return out.reshape(-1).view("<u8")
