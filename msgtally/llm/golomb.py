"""Golomb-Rice coding of sorted hash values, vectorised over whole lists."""

from __future__ import annotations

import math
import struct

import numpy as np

_HEAD = struct.Struct("<IB")


def encode(values: np.ndarray) -> bytes:
    """Strictly increasing uint64 values as differences to the value before.

    The low bits of each difference are stored as they are, the rest in
    unary. With as many low bits as the mean difference asks for, the unary
    part takes one to two bits a value.
    """
    if not len(values):
        return _HEAD.pack(0, 0)
    gaps = np.diff(values, prepend=np.uint64(0))
    low = max(0, int(math.log2(max(1.0, 0.69 * float(values[-1]) / len(values)))))
    ends = np.cumsum((gaps >> np.uint64(low)).astype(np.int64) + 1)
    unary = np.ones(ends[-1], np.uint8)
    unary[ends - 1] = 0
    rest = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - low:]
    return _HEAD.pack(len(values), low) + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def decode(data: bytes) -> np.ndarray:
    count, low = _HEAD.unpack_from(data)
    if not count:
        return np.zeros(0, np.uint64)
    rest_bytes = (count * low + 7) // 8
    split = len(data) - rest_bytes
    unary = np.unpackbits(np.frombuffer(data, np.uint8, split - _HEAD.size, _HEAD.size))
    ends = np.flatnonzero(unary == 0)[:count]
    high = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    bits = np.zeros((count, 64), np.uint8)
    bits[:, 64 - low:] = np.unpackbits(np.frombuffer(data, np.uint8, rest_bytes, split),
                                       count=count * low).reshape(count, low)
    lows = np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64)
    return np.cumsum((high << np.uint64(low)) | lows, dtype=np.uint64)
