"""Outcomes of classifier attempts, read from the stored attempt log.

An attempt is ``ok`` when the service answered 200 with a JSON object whose
``processed_data`` is an array (its length is the number of items) or is
absent (no items). Any other 200 is ``bad_body``. 401 is ``auth``, 429
``rate_limit``, 500 and above ``server``, any other status ``bad_status``.
With no status, the error ``timeout`` is ``timeout`` and anything else is
``error``.

Bodies are parsed once into variants, whose types tell an array from text that
looks like one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
BAD_BODY = "bad_body"
AUTH = "auth"
RATE_LIMIT = "rate_limit"
SERVER = "server"
BAD_STATUS = "bad_status"
TIMEOUT = "timeout"
ERROR = "error"

# outcomes after which the same batch is sent again
RETRYABLE = (RATE_LIMIT, SERVER, TIMEOUT)

ITEMS_FIELD = "processed_data"


def parsed_body(body: Column) -> Column:
    """The body as a variant, null unless it is exactly one JSON value.

    Inside brackets, text after the value is an error instead of being ignored.
    """
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def json_type(value: Column) -> Column:
    """``OBJECT``, ``ARRAY``, ``VOID`` for JSON null, or the name of a simple type."""
    return F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)


def items_value(body: Column) -> Column:
    """``processed_data`` of a JSON object as a variant, null when absent."""
    parsed = parsed_body(body)
    return F.when(json_type(parsed) == "OBJECT", F.try_variant_get(parsed, f"$.{ITEMS_FIELD}", "variant"))


def items_length(body: Column) -> Column:
    """Length of ``processed_data`` when it is an array, else null."""
    items = items_value(body)
    return F.when(json_type(items) == "ARRAY", F.size(F.try_variant_get(items, "$", "array<variant>")))


def is_usable_answer(status: Column, body: Column) -> Column:
    """Status 200 with a JSON object body whose ``processed_data`` is an array."""
    return (status == 200) & items_length(body).isNotNull()


def attempt_outcome(status: Column, error: Column, body: Column) -> Column:
    """The outcome name of one attempt."""
    is_object = F.coalesce(json_type(parsed_body(body)) == "OBJECT", F.lit(False))
    ok_body = is_object & (items_value(body).isNull() | items_length(body).isNotNull())
    return (
        F.when(status.isNull(), F.when(error == F.lit("timeout"), F.lit(TIMEOUT)).otherwise(F.lit(ERROR)))
        .when(status == 200, F.when(ok_body, F.lit(OK)).otherwise(F.lit(BAD_BODY)))
        .when(status == 401, F.lit(AUTH))
        .when(status == 429, F.lit(RATE_LIMIT))
        .when(status >= 500, F.lit(SERVER))
        .otherwise(F.lit(BAD_STATUS))
    )


def processed_items(body: Column) -> Column:
    """``processed_data`` as an array of field maps, null for unusable bodies.

    Each element becomes a ``map<string,string>``: strings as they are, JSON
    null as null, numbers and nested values as compact JSON text. An element
    that is not an object becomes null.
    """
    raw = F.from_json(body, f"struct<{ITEMS_FIELD}: array<string>>").getField(ITEMS_FIELD)
    items = F.try_variant_get(items_value(body), "$", "array<variant>")
    return F.zip_with(raw, items, lambda text, item: F.when(json_type(item) == "OBJECT", F.from_json(text, "map<string,string>")))
