"""Strict parsing of landed response bodies.

Spark's JSON functions stop at the end of the first value, so they would accept trailing content such as a second
document or an error page. Each body is therefore parsed inside an envelope, as the first of exactly two array
elements. The second is a sentinel derived from the body's hash, which a body that escapes the envelope cannot forge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineledger.schemas import Fields, to_ddl

OK = 200
NOT_FOUND = 404
RESPONSE_ORDER = ("fetched_at", "response_id")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}


def with_payload(responses: DataFrame, fields: Fields) -> DataFrame:
    """Parse ``fields`` from ``body`` into ``payload``, which is null unless the body is a single JSON object."""
    return _with_parsed_body(responses, fields).drop("is_json")


def classify_payload_shape(responses: DataFrame, expected_key: str | None) -> DataFrame:
    """Add ``verdict``: ``not_json``, ``not_object``, ``missing_key`` or ``ok``. A null value counts as present."""
    verdict = (
        F.when(~F.col("is_json"), "not_json")
        .when(~F.col("body").rlike(r"\A\s*\{"), "not_object")
        .when(~has_key(expected_key) if expected_key else F.lit(False), "missing_key")
        .otherwise("ok")
    )
    return _with_parsed_body(responses, None).select(
        *responses.columns, verdict.alias("verdict")
    )


def has_key(key: str) -> Column:
    """Check whether the JSON object in ``body`` has the top-level ``key``, even if its value is null."""
    return F.array_contains(F.json_object_keys("body"), key)


def _with_parsed_body(responses: DataFrame, fields: Fields | None) -> DataFrame:
    """Add ``is_json`` and ``payload``. The body must be an object if ``fields`` is given, otherwise any JSON value."""
    sentinel = F.xxhash64("body").cast("string")
    body_element = F.get("_values", 0)
    sentinel_element = F.get("_values", 1)
    if fields is None:
        element_type = "string"
        sentinel_format = '"%s"'
        payload = body_element
        parsed_sentinel = sentinel_element
    else:
        element_type = f"struct<{to_ddl({**fields, '_seal': 'string'})}>"
        sentinel_format = '{"_seal":"%s"}'
        payload = F.struct(*(body_element[name].alias(name) for name in fields))
        parsed_sentinel = sentinel_element["_seal"]
    envelope_json = F.concat(
        F.lit('{"_values":['),
        "body",
        F.format_string(f',{sentinel_format}],"_complete":true}}', "_seal"),
    )
    envelope = F.from_json(
        envelope_json,
        f"_values array<{element_type}>, _complete boolean, _malformed string",
        _STRICT_JSON_OPTIONS,
    )
    sentinel_matches = parsed_sentinel == F.col("_seal")
    is_json = (
        F.col("_complete")
        & F.col("_malformed").isNull()
        & (F.array_size("_values") == 2)
        & sentinel_matches
    )
    # Unpacking through a generator prevents predicate pushdown, which would parse each body again.
    return (
        responses.withColumn("_seal", sentinel)
        .select("*", F.inline(F.array(envelope)))
        .select(
            *responses.columns,
            is_json.eqNullSafe(True).alias("is_json"),
            F.when(is_json & body_element.isNotNull(), payload).alias("payload"),
        )
    )
