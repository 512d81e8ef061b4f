"""Pseudonyms: keyed hashes that only the holder of the secret can tie to a code."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  # bytes that SHA-256 works on at a time


def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of the text ``value`` as hex, from built-in functions; NULL for NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    pad = lambda byte: F.lit(bytearray(k ^ byte for k in key))
    inner = F.sha2(F.concat(pad(0x36), value.cast("binary")), 256)
    return F.sha2(F.concat(pad(0x5C), F.unhex(inner)), 256)
