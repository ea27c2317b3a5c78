"""Tokens that stand for device addresses and can be made only with a secret key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BLOCK = 64


def keyed_token(spark: SparkSession, value: str, key: bytes) -> Column:
    """HMAC with SHA-256 of a text column, as hex digits.

    The key's two blocks are scalar subqueries, not literals, so plans and event logs don't show them.
    """
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")
    if len(key) > _BLOCK:
        raise ValueError(f"the key must have at most {_BLOCK} bytes")
    padded = key.ljust(_BLOCK, b"\0")
    blocks = spark.createDataFrame([(bytearray(b ^ 0x36 for b in padded), bytearray(b ^ 0x5C for b in padded))], "inside binary, outside binary")
    inside, outside = (blocks.select(c).scalar() for c in ("inside", "outside"))
    first = F.unhex(F.sha2(F.concat(inside, F.col(value).cast("binary")), 256))
    return F.sha2(F.concat(outside, first), 256)


def pseudonymous_visits(visits: DataFrame, brands: DataFrame, key: bytes) -> DataFrame:
    """Visits with a token and the maker's name instead of the device's address.

    ``brands(mac, brand)`` has each device once. The same key gives a device the same token in every shop and run.
    """
    return visits.join(brands, "mac").select(
        "shop_id", keyed_token(visits.sparkSession, "mac", key).alias("visitor"), "brand", "visit_start", "visit_end", "stay_ms")
