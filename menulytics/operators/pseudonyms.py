"""Landed tables for outside analysts: users stay distinguishable, but nobody can tell who they are."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulytics.plans.users import PLACEHOLDER_UID

#: Event types whose description names a menu, a device or a rating. User names and reviews aren't shared.
SHARED_TYPES = ("login", "create_profile", "menu_search", "order_food", "post_rating", "default")

_BLOCK = 64


def hmac_sha256(secret: str, message: Column) -> Column:
    """The keyed digest (RFC 2104) of a text's UTF-8 bytes, in hex.

    The secret becomes part of the query plan, so keep explained plans and event logs private too.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))), 256)


def pseudonym(uid: Column, secret: str) -> Column:
    """A text that stands for a user id: the same for ids that differ only in case or outer spaces.

    Ids are few enough to try them all against a plain digest; without the secret that gives
    nothing away. Null and the placeholder stay as they are.
    """
    plain = F.lower(F.trim(uid))
    return F.when(plain == PLACEHOLDER_UID, plain).otherwise(hmac_sha256(secret, plain))


def pseudonymous(landed: DataFrame, secret: str) -> DataFrame:
    """A landed table without ids, names, reviews, payloads and client headers. Tables without
    coupon and price get them as nulls."""
    described = F.when(F.col("event_type").isin(*SHARED_TYPES), F.col("description"))
    types = {"coupon": "string", "price": "int"}
    extra = [(F.col(c) if c in landed.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
    return landed.select(
        pseudonym(F.col("uid"), secret).alias("pseudonym"),
        "event_type",
        described.alias("description"),
        "event_timestamp",
        *extra,
    )
