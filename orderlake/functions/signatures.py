"""Webhook signature verification (HMAC-SHA256, RFC 2104) without Python UDFs."""

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import base64, concat, lit, sha2, unhex

from orderlake.session import create_local_dataframe

# SHA-256 block size and the inner and outer pad bytes from RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


def has_valid_signature(
    spark: SparkSession, body: Column, signature: Column, secret: str
) -> Column:
    """Check whether ``signature`` is the padded base64 HMAC of the raw body bytes. The result is never null.

    An empty secret fails every signature. The key is passed as data rather than as a literal to keep it out of
    query plans and event logs. To prevent timing attacks, the HMACs of the two signatures are compared instead
    of the signatures themselves (double HMAC verification).
    """
    if not secret:
        return lit(False)
    inner_key, outer_key = (
        _padded_key(spark, secret, pad) for pad in (_INNER_PAD, _OUTER_PAD)
    )

    def hmac(message: Column) -> Column:
        return _sha256(outer_key, _sha256(inner_key, message.cast("binary")))

    return hmac(base64(hmac(body))).eqNullSafe(hmac(signature)) & signature.isNotNull()


def _padded_key(spark: SparkSession, secret: str, pad: int) -> Column:
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
    return create_local_dataframe(spark, [(padded,)], "padded_key binary").scalar()


def _sha256(*parts: Column) -> Column:
    return unhex(sha2(concat(*parts), 256))
