"""Message bytes to JSON text: UTF-8 and strict-JSON checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def message_text(value: Column | str) -> Column:
    """The message bytes as a string (invalid UTF-8 bytes are kept as they are)."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


# A JSON string holding U+0001, appended as a second array element after the text.
SENTINEL_JSON = '"\\u0001"'
SENTINEL_VALUE = "\u0001"


def _two_wrap_check(text: Column) -> Column:
    """Exact for any text: trailing text breaks the array or the object embedding."""
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return as_element.isNotNull() & as_member.isNotNull()


def is_strict_json(text: Column) -> Column:
    """True when the whole text is exactly one strict JSON value.

    Spark's JSON parser stops after the first complete value, so trailing text such
    as ``{"a": 1} x`` would pass a plain parse.  The text is parsed once as
    ``[text, "\u0001"]``: it is one value exactly when element 1 of that array is
    the appended string.  U+0001 can only be written as the escape ``\u0001`` and
    the text holds none, so that element is the appended one; the comma before it is
    then the appended comma, and the ``]`` after it closes the array.  (The parsed
    array is looked up once: Spark does not share subexpressions across conditional
    branches.)  Texts that do hold that escape get the exact two-parse check
    (after the value, an array accepts only ``,`` or ``]`` and an object member only
    ``,`` or ``}``; no continuation satisfies both).  Single quotes and NaN
    are rejected by the parser itself; of a repeated key the last value counts.
    """
    probe = F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + SENTINEL_JSON + "]")))
    sentinel_ok = F.try_variant_get(probe, "$[1]", "string") == F.lit(SENTINEL_VALUE)
    return F.coalesce(
        F.when(text.contains("\\u0001"), _two_wrap_check(text)).otherwise(sentinel_ok), F.lit(False)
    )


def decode_reason(value: Column) -> Column:
    """Null for a decodable message, else ``'utf8'`` or ``'json'``."""
    text = message_text(value)
    return (
        F.when(~F.coalesce(F.is_valid_utf8(text), F.lit(False)), F.lit("utf8"))
        .when(~is_strict_json(text), F.lit("json"))
    )


def is_json_object_text(text: Column) -> Column:
    """True when strict-JSON text holds an object (``{`` follows the blanks that JSON allows)."""
    return text.rlike(r"^[ \t\n\r]*\{")


def strict_variant(text: Column) -> Column:
    """The text as a VARIANT; null unless the whole text is exactly one strict JSON value."""
    return F.when(is_strict_json(text), F.try_parse_json(text))
