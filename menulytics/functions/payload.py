"""Routing and typing of event payloads.

A payload is parsed once into a VARIANT with ``try_parse_json``; every check
and field then reads that value, so each record's JSON is parsed one time.
A record is *routable* when its value is JSON text of an object that holds
the key ``event_type`` (whatever its value, even JSON null).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from menulytics.functions.timefn import offset_time_ok, parse_event_time, plain_time_ok

# Reasons a record cannot be routed, in the order they are checked.
REJECT_REASONS = ("empty", "not_json", "not_object", "no_event_type")


_END = "end of payload"


def parse_marked(text: Column) -> Column:
    """Parse JSON text as the first element of an array whose second is a mark.

    The parser stops after the first value of a text. Here anything after it
    makes the array invalid, moves the mark or adds to it.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def marked_payload(text: Column, parsed: Column) -> Column:
    """The payload in what ``parse_marked`` made of ``text``; null when the
    text is not valid JSON.

    Text that is not UTF-8 is treated as invalid JSON, and so are objects
    that repeat a key, unless the session allows them (see
    ``allow_repeated_keys``).
    """
    whole = (F.try_variant_get(parsed, "$[1]", "string") == _END) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(F.is_valid_utf8(text) & whole, F.try_variant_get(parsed, "$[0]", "variant"))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let this session's JSON parser keep the last value of a key that an object repeats."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _quote_numbers(text: Column) -> Column:
    """JSON text with every number turned into a string, so that a parser keeps it as written.

    Whole strings and numbers are matched in turn and a mark, which JSON can't hold, is put around
    the numbers; after strings there are two marks in a row, which go. Escapes are masked first, as
    only numbers are read from the result.
    """
    masked = F.regexp_replace(text, r"\\.", "?")
    marked = F.regexp_replace(masked, r'("[^"]*+")|(-?[0-9][0-9.eE+-]*+)', "$1\x01$2\x01")
    return F.translate(F.replace(marked, F.lit("\x01\x01"), F.lit("")), "\x01", '"')


def _path(key: str) -> str:
    # Bracket syntax so keys such as User-Agent can be addressed; key lookup
    # is exact (case-sensitive).
    return '$["' + key.replace('"', '\\"') + '"]'


def json_value(payload: Column, key: str) -> Column:
    """The VARIANT value of ``key``; SQL null when absent or not an object."""
    return F.try_variant_get(payload, _path(key), "variant")


def json_string(payload: Column, key: str) -> Column:
    """The value of ``key`` when it is a JSON string, else null."""
    v = json_value(payload, key)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_text(payload: Column, key: str, text: Column) -> Column:
    """The value of ``key`` as text: strings as they are, anything else as
    written in ``text``, the JSON text of the payload; null when absent or
    JSON null.

    A VARIANT keeps a number's value but not how it was written (7.00, -0,
    1e2), so the few values that are numbers are read from the text again.
    """
    v = json_value(payload, key)
    kind = F.schema_of_variant(v)

    def written(source: Column) -> Column:
        return F.from_json(source, StructType([StructField(key, StringType())]))[key]

    return (
        F.when(kind.isin("STRING", "BOOLEAN", "VOID"), F.try_variant_get(v, "$", "string"))
        .when(kind.rlike("^(OBJECT|ARRAY)"), written(text))
        .when(v.isNotNull(), F.coalesce(written(_quote_numbers(text)), F.try_variant_get(v, "$", "string")))
    )


def json_int(payload: Column, key: str) -> Column:
    """The value of ``key`` when it is a JSON integer within int range, else
    null, so ``"12"`` and ``12.5`` give null."""
    v = json_value(payload, key)
    return F.when(
        F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "int")
    )


def reject_reason(value: Column, payload: Column) -> Column:
    """Why a record cannot be routed, or null when it can.

    ``empty``: value null or zero bytes; ``not_json``: not valid JSON text;
    ``not_object``: JSON but not an object; ``no_event_type``: an object
    without the key ``event_type``.
    """
    has_type = json_value(payload, "event_type").isNotNull()
    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
        .when(payload.isNull(), F.lit("not_json"))
        .when(has_type, F.lit(None).cast("string"))
        .when(F.schema_of_variant(payload).startswith("OBJECT"), F.lit("no_event_type"))
        .otherwise(F.lit("not_object"))
    )


def event_time(payload: Column) -> Column:
    """The payload's event time as an instant (see ``parse_event_time``)."""
    v = json_value(payload, "event_timestamp")
    return F.when(
        F.schema_of_variant(v) == "STRING",
        parse_event_time(F.try_variant_get(v, "$", "string")),
    )


def event_time_kind(payload: Column) -> Column:
    """Classify the event-time field: missing, bad, offset or plain.

    ``missing``: absent or JSON null. ``bad``: present but not a string,
    unparseable, or not a real calendar date. ``offset``: valid ISO text with
    an explicit offset. ``plain``: valid zoneless ``y-M-d H:m:s`` text.
    """
    v = json_value(payload, "event_timestamp")
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit("missing"))
        .when(F.schema_of_variant(v) != "STRING", F.lit("bad"))
        .when(plain_time_ok(text), F.lit("plain"))
        .when(offset_time_ok(text), F.lit("offset"))
        .otherwise(F.lit("bad"))
    )
