"""Typed transactions from JSON payloads, with a reason for every reject.

Acceptance rules (applied per message with built-in functions; no Python on
the data path):

* The UTF-8 value, apart from surrounding white space, must be exactly one
  JSON object; a null or empty value, invalid UTF-8, unparsable or trailing
  text and any other JSON value (also the literal ``null``) are ``malformed``.
* Keys, after unescaping and compared case-sensitively, must be among the six
  payload fields; anything else is ``unknown_key``.  Of a repeated key the
  last value counts.
* Integer fields (card_id, user_id, transaction_value, spend_limit): an
  integer stays; a number with fraction or exponent is truncated toward zero;
  a string of an optional minus sign and ASCII digits gives its integer;
  missing or null gives 0.  Coordinates: a number stays; missing or null
  gives null.  Any other value, or an integer beyond 64 bits, is
  ``bad_value``.

Only an object without nested values can be accepted, and its grammar is a
regular expression, so accepted payloads are read by one.  Numbers stay text
until their digits have been cut, so none is rounded on the way.  All
repetitions are possessive: they run in constant stack space on any payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.schemas import COORDINATE_FIELDS, INTEGER_FIELDS, PAYLOAD_FIELDS

MALFORMED = "malformed"
UNKNOWN_KEY = "unknown_key"
BAD_VALUE = "bad_value"

# JSON grammar: white space, string, number, and one member of a flat object.
_WS = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_MEMBER = f"{_WS}({_STRING}){_WS}:{_WS}({_STRING}|{_NUMBER}|true|false|null){_WS}"
_FLAT_OBJECT = rf"^\{{{_WS}(?:{_MEMBER}(?:,{_MEMBER})*+)?+\}}\z"

# Digits that a number can hold beyond its own before it exceeds 64 bits.
_LONG_DIGITS = 20


def _is_nested_object(text: Column) -> Column:
    """Whether text that is no flat object is one JSON object all the same.

    Spark's parsers stop after the first complete value.  Followed by its own
    hash in an array, the text is a single value only if the hash is found
    right behind it.  They also take single quotes and raw control characters;
    outside of proper strings neither may be left.
    """
    digest = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    bare = F.regexp_replace(text, _STRING, "0")
    return (text.startswith("{") & bare.rlike(r"^[\[\]{},: \t\n\r0-9a-zE.+-]*+\z")
            & F.coalesce(F.get_json_object(wrapped, "$[1]") == digest, F.lit(False)))


def _unescaped(strings: Column) -> Column:
    """The texts of an array of JSON string literals."""
    return F.from_json(F.concat(F.lit("["), F.array_join(strings, ","), F.lit("]")), "array<string>")


def _whole_part(number: Column) -> Column:
    """A JSON number truncated toward zero; null beyond 64 bits."""
    part = lambda group: F.regexp_extract(number, r"^-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z", group)
    digits = F.concat(part(1), part(2))
    exponent = F.when(part(3) == "", F.lit(0)).otherwise(F.coalesce(
        part(3).try_cast("int"), F.when(part(3).startswith("-"), F.lit(-10 ** 9)).otherwise(F.lit(10 ** 9))))
    # The point stands behind this many digits, zeros being added as needed.
    point = F.least(F.length(part(1)).cast("bigint") + exponent, F.length(digits).cast("bigint") + _LONG_DIGITS)
    whole = F.rpad(digits, F.greatest(point, F.lit(0)).cast("int"), F.lit("0"))
    sign = F.when(number.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.when(point <= 0, F.lit(0).cast("bigint")).otherwise(F.concat(sign, whole).try_cast("bigint"))


def _integer(token: Column) -> Column:
    """Value of an integer field from its JSON text; null if it has none."""
    is_digits = token.rlike(r'^"-?[0-9]+"\z')
    return (
        F.when(token.isNull() | (token == "null"), F.lit(0).cast("bigint"))
        .when(is_digits, F.regexp_replace(token, '"', "").try_cast("bigint"))
        .when(token.rlike("^[-0-9]"), _whole_part(token))
    )


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Add the typed payload fields and ``reason`` (null when accepted).

    Keeps every input column; the payload fields are null on rejected rows.
    """
    valid = F.try_validate_utf8(F.col("value").cast("string"))
    text, flat, keys, values = F.col("_text"), F.col("_flat"), F.col("_keys"), F.col("_values")
    d = messages.withColumn("_text", F.regexp_replace(valid, r"^[ \t\n\r]++|[ \t\n\r]++\z", ""))
    d = d.withColumn("_flat", F.coalesce(text.rlike(_FLAT_OBJECT), F.lit(False)))
    member = lambda group: F.when(flat, F.regexp_extract_all(text, F.lit(_MEMBER), F.lit(group)))
    d = d.withColumn("_keys", F.when(flat, _unescaped(member(1))).otherwise(F.json_object_keys(text)))
    # Escaped digits in a string are digits too.
    d = d.withColumn("_values", F.transform(member(2), lambda v: F.when(
        v.startswith('"') & v.contains("\\"), F.concat(F.lit('"'), _unescaped(F.array(v))[0], F.lit('"'))).otherwise(v)))
    last = lambda name: F.get(F.reverse(values), F.array_position(F.reverse(keys), name).cast("int") - 1)
    d = d.withColumn("_integers", F.transform(F.array(*[last(f) for f in INTEGER_FIELDS]), _integer))
    d = d.withColumn("_places", F.array(*[last(f) for f in COORDINATE_FIELDS]))
    good = F.forall("_integers", lambda v: v.isNotNull()) & F.forall(
        "_places", lambda t: t.isNull() | (t == "null") | t.rlike("^[-0-9]"))
    known = F.size(F.array_except(keys, F.array(*[F.lit(f) for f in PAYLOAD_FIELDS]))) == 0
    d = d.withColumn("reason", (
        F.when(text.isNull() | ~(flat | _is_nested_object(text)), F.lit(MALFORMED))
        .when(~known, F.lit(UNKNOWN_KEY))
        .when(~flat | ~good, F.lit(BAD_VALUE))))
    fields = {f: F.col("_integers")[i] for i, f in enumerate(INTEGER_FIELDS)}
    fields |= {f: F.col("_places")[i].try_cast("double") for i, f in enumerate(COORDINATE_FIELDS)}
    accepted = F.col("reason").isNull()
    parsed = F.struct("reason", *[F.when(accepted, fields[f]).alias(f) for f in PAYLOAD_FIELDS])
    # A filter on the result does not pass a generator; pushed below, it would
    # repeat the whole parsing for each of its terms.
    return d.select(*messages.columns, F.inline(F.array(parsed)))


class RejectedPayload(Exception):
    """Raised in strict mode when a message is rejected."""
