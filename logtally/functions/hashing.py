"""Hash functions for pseudonymization, deterministic sampling and row fingerprints."""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    unix_micros,
)
from pyspark.sql.types import StructType, TimestampType

# Block size of SHA-256 and the two pad bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def sha256_hex(value: Column | str) -> Column:
    """Compute unsalted SHA-256 as 64 lowercase hex digits. Null input returns null."""
    return sha2(value, 256)


def sha256_bytes(value: Column | str) -> Column:
    """Compute SHA-256 as binary, half the size of the hex digest, for internal state."""
    return unhex(sha256_hex(value))


def hmac_sha256_hex(secret: bytes, message: Column) -> Column:
    """Compute HMAC-SHA-256 as 64 lowercase hex digits.

    The padded secret is a literal in the query plan, so treat plans and event logs as secrets too.
    """
    if len(secret) > _BLOCK_BYTES:
        secret = hashlib.sha256(secret).digest()
    key = secret.ljust(_BLOCK_BYTES, b"\0")

    def hash_with_key(pad: int, data: Column) -> Column:
        return sha256_hex(concat(lit(bytes(byte ^ pad for byte in key)), data))

    return hash_with_key(
        _OUTER_PAD, unhex(hash_with_key(_INNER_PAD, message.cast("binary")))
    )


def hex_slice_to_long(digest: Column | str, start: int, num_digits: int) -> Column:
    """Convert up to 15 hex digits of a digest to a long. `start` is 1-based."""
    return conv(substring(digest, start, num_digits), 16, 10).cast("long")


def in_hash_sample(digest: Column | str, fraction: float) -> Column:
    """Check whether a hex digest falls in the lowest `fraction` of the hash space.

    The result depends only on the digest, and smaller samples are subsets of larger ones.
    """
    return hex_slice_to_long(digest, 1, 8) < fraction * 2**32


def row_fingerprint(schema: StructType) -> Column:
    """Compute a null-safe, 32-byte hash of the values in the schema's columns.

    Values are length-prefixed, so a string cannot collide with a null or with two adjacent values.
    """
    parts = []
    for field in schema:
        is_timestamp = isinstance(field.dataType, TimestampType)
        text = (unix_micros(field.name) if is_timestamp else col(field.name)).cast(
            "string"
        )
        parts += [coalesce(octet_length(text), lit(-1)), text]
    return sha256_bytes(concat_ws(":", *parts))
