"""Text and arithmetic helpers: ratios, user ids, form decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(num: Column, den: Column, scale: int = 3) -> Column:
    """``num / den`` for non-negative counts, rounded half away from zero.

    Uses exact integer arithmetic, ``floor((2 * 10^scale * num + den) /
    (2 * den))``, so 1001 / 2000 gives 0.501 as decimal rounding would.
    Null when ``den`` is 0 or null.
    """
    unit = 10**scale
    n = num.cast("bigint")
    d = den.cast("bigint")
    a = n * (2 * unit) + d
    b = d * 2
    q = ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("bigint")
    return F.when(d > 0, q / F.lit(float(unit)))


def format_uid(n: Column) -> Column:
    """User id ``A`` + number, zero-padded to at least five digits, never
    truncated: 7 gives A00007, 123456 gives A123456; null stays null."""
    digits = n.cast("string")
    return F.when(
        n.isNotNull(),
        F.concat(F.lit("A"), F.lpad(digits, F.greatest(F.length(digits), F.lit(5)), "0")),
    )


# A valid user id: 'A' followed by five or more ASCII digits, nothing else
# (\z, not $, which would also accept a trailing newline).
VALID_UID_PATTERN = r"^A[0-9]{5,}\z"


def uid_class(uid: Column) -> Column:
    """Classify a stored user id: null, na, valid or malformed."""
    return (
        F.when(uid.isNull(), "null")
        .when(uid == "na", "na")
        .when(uid.rlike(VALID_UID_PATTERN), "valid")
        .otherwise("malformed")
    )


def form_decode(text: Column) -> Column:
    """Decode form-encoded text: ``+`` is a space and ``%XX`` are UTF-8
    bytes. Null when the text holds an invalid escape."""
    return F.when(~text.rlike("%(?![0-9A-Fa-f]{2})"), F.try_url_decode(text))
