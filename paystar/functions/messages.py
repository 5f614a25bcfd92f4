"""Transaction messages: JSON encoding, UTF-8 payloads and strict decoding.

Decoding is done with the built-in variant functions: ``try_parse_json``
gives NULL for text that is not JSON, and ``schema_of_variant`` reports each
value's JSON type, so an integer key holding ``1.0``, ``1e3`` or ``"1"`` is
told apart from ``1`` without leaving the JVM.

Producers that write JSON with Python's encoder emit non-finite numbers as
bare ``NaN``, ``Infinity`` and ``-Infinity`` tokens, which Python's parser
reads back as numbers. Payloads that fail to parse are parsed a second time
with such tokens (in value positions) turned into marked strings; a double
key accepts the mark as the non-finite number, other keys reject it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.functions.parsing import format_timestamp
from paystar.schemas import LANDING_SCHEMA, RAW_FIELDS

REASON_ENCODING = "encoding"
REASON_SYNTAX = "syntax"
REASON_TYPE = "type"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_object(df: DataFrame) -> Column:
    """The JSON text of one transaction: all 13 keys in producer order.

    NULL is written as null (never omitted), NaN as null, infinite numbers as
    the bare tokens that the decoder reads, and the time as
    'yyyy-MM-dd HH:mm:ss' text.
    """
    fields = []
    infinite = F.lit(False)
    for name, dtype in RAW_FIELDS:
        c = F.col(name)
        if isinstance(dtype, T.DoubleType):
            infinite = infinite | F.coalesce(F.abs(c) == float("inf"), F.lit(False))
            c = F.when(~F.isnan(c), c)
        elif isinstance(dtype, T.TimestampNTZType):
            c = format_timestamp(c)
        fields.append(c.alias(name))
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    # Quotes inside values are escaped, so the pattern only matches whole fields.
    doubles = "|".join(name for name, dtype in RAW_FIELDS if isinstance(dtype, T.DoubleType))
    unquoted = F.regexp_replace(text, rf'"({doubles})":"(-?Infinity)"', '"$1":$2')
    return F.when(infinite, unquoted).otherwise(text)


def utf8_text(data: Column | str) -> Column:
    """Bytes decoded as UTF-8 text; NULL when the bytes are not valid UTF-8."""
    text = _col(data).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def utf8_bytes(text: Column | str) -> Column:
    """Text encoded as UTF-8 bytes."""
    return F.encode(_col(text), "UTF-8")


# A bare non-finite number in a value position, and the JSON string it becomes
# on the second parse: the token behind a U+0001 mark.
NON_FINITE_TOKEN = r"([:\[,]\s*)(NaN|Infinity|-Infinity)(?=\s*[,\]}])"
NON_FINITE_AS_STRING = r'$1"\\u0001$2"'
NON_FINITE_MARK = "\u0001"

# Stand-ins for an escaped backslash and an escaped quote while a payload is
# split at its other quotes. JSON text never holds these characters as they are.
ESCAPED_BACKSLASH, ESCAPED_QUOTE = "\u0002", "\u0003"


def _non_finite_marked(text: Column) -> Column:
    """JSON text with its bare non-finite numbers as marked strings; the text
    inside quotes stays as it is."""
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit(ESCAPED_BACKSLASH)), F.lit('\\"'), F.lit(ESCAPED_QUOTE))
    parts = F.transform(
        F.split(plain, '"'),
        lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, NON_FINITE_TOKEN, NON_FINITE_AS_STRING)).otherwise(part),
    )
    marked = F.array_join(parts, '"')
    marked = F.replace(F.replace(marked, F.lit(ESCAPED_QUOTE), F.lit('\\"')), F.lit(ESCAPED_BACKSLASH), F.lit("\\\\"))
    return F.when(~text.rlike(f"[{ESCAPED_BACKSLASH}{ESCAPED_QUOTE}]"), marked)


def parse_payload(text: Column) -> Column:
    """The payload as a variant: NULL unless it is JSON, bare non-finite number
    tokens allowed (see the module notes)."""
    return F.coalesce(
        F.try_parse_json(text),
        F.try_parse_json(_non_finite_marked(text)),
    )


def _is_marked(kind: Column, text_value: Column) -> Column:
    return (kind == F.lit("STRING")) & F.coalesce(text_value.startswith(NON_FINITE_MARK), F.lit(False))


def _json_type_ok(kind: Column, dtype: T.DataType, text_value: Column) -> Column:
    if isinstance(dtype, T.LongType):
        return kind == F.lit("BIGINT")
    if isinstance(dtype, T.DoubleType):
        number = (kind == F.lit("BIGINT")) | (kind == F.lit("DOUBLE")) | kind.startswith("DECIMAL")
        return number | _is_marked(kind, text_value)
    return (kind == F.lit("STRING")) & ~_is_marked(kind, text_value)


def _read_fields(text: Column, variant: Column) -> list[Column]:
    """Why the payload is bad (NULL: it is good), and its value for each landing column."""
    valid_utf8 = F.is_valid_utf8(text)
    is_object = F.coalesce(F.schema_of_variant(variant).startswith("OBJECT<"), F.lit(False))
    values = []
    type_checks = []
    for field in LANDING_SCHEMA.fields:
        path = f"$.{field.name}"
        element = F.variant_get(variant, path, "variant")
        present = element.isNotNull() & ~F.is_variant_null(element)
        kind = F.schema_of_variant(element)
        text_value = F.variant_get(variant, path, "string")
        type_checks.append(~present | _json_type_ok(kind, field.dataType, text_value))
        value = F.try_variant_get(variant, path, field.dataType.simpleString())
        if isinstance(field.dataType, T.DoubleType):
            marked = _is_marked(kind, text_value)
            value = F.when(marked, F.substring(text_value, 2, 16).cast("double")).otherwise(
                F.when(~marked, value)
            )
        values.append((field.name, F.when(present, value)))
    all_types_ok = type_checks[0]
    for check in type_checks[1:]:
        all_types_ok = all_types_ok & check
    reason = (
        F.when(~valid_utf8, F.lit(REASON_ENCODING))
        .when(~is_object, F.lit(REASON_SYNTAX))
        .when(~all_types_ok, F.lit(REASON_TYPE))
    )
    return [reason.alias("reason"), *[v.alias(n) for n, v in values]]


def _decoded_fields(row: str) -> list[Column]:
    """The decoder's columns from a struct of ``_read_fields``; bad payloads keep no values."""
    reason = F.col(f"{row}reason")
    values = [F.when(reason.isNull(), F.col(f"{row}{name}")).alias(name) for name in LANDING_SCHEMA.fieldNames()]
    return [reason.isNull().alias("good"), reason.alias("reason"), *values]


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``good``, ``reason`` and the 13 landing columns to each message row.

    A payload is good when it is valid UTF-8 holding one JSON object whose
    present, non-null keys among the 13 have the declared JSON type: integer
    (no fraction or exponent) for the four integer keys, any number for the
    five doubles and string for the text keys and the time. Missing keys and
    JSON null give NULL; other keys are ignored. Otherwise ``good`` is false,
    the columns are NULL and ``reason`` is 'encoding', 'syntax' or 'type'.

    The payload is parsed once, in its own projection; Catalyst keeps that
    projection apart because the parse is not cheap to repeat. The fields leave
    through a generator, which later filters on them are not pushed below: a
    pushed filter would repeat the parse for every field it reads.
    """
    keep = keep if keep is not None else list(messages.columns)
    text = F.col("data").cast("string")
    parsed = messages.select(
        *keep,
        text.alias("_text"),
        parse_payload(F.when(F.is_valid_utf8(text), text)).alias("_variant"),
    )
    read = parsed.select(*keep, F.struct(*_read_fields(F.col("_text"), F.col("_variant"))).alias("_read"))
    return read.select(*keep, F.explode(F.array("_read")).alias("_read")).select(*keep, *_decoded_fields("_read."))


def _decoded_messages_sql() -> str:
    kinds, checks, values = [], [], []
    for field in LANDING_SCHEMA.fields:
        n = field.name
        kinds.append(f"try(json_type(t, '$.{n}')) AS k_{n}")
        present = f"(k_{n} IS NOT NULL AND k_{n} <> 'NULL')"
        if isinstance(field.dataType, T.LongType):
            ok = f"(k_{n} IN ('UBIGINT', 'BIGINT') AND try_cast(json_extract_string(t, '$.{n}') AS BIGINT) IS NOT NULL)"
            value = f"try_cast(json_extract_string(t, '$.{n}') AS BIGINT)"
        elif isinstance(field.dataType, T.DoubleType):
            ok = f"(k_{n} IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE'))"
            value = f"CAST(json_extract_string(t, '$.{n}') AS DOUBLE)"
        else:
            ok = f"(k_{n} = 'VARCHAR')"
            value = f"json_extract_string(t, '$.{n}')"
        checks.append(f"(NOT {present} OR {ok})")
        values.append(f"CASE WHEN good AND {present} THEN {value} END AS {n}")
    kinds_sql = ",\n       ".join(kinds)
    checks_sql = "\n        AND ".join(checks)
    values_sql = ",\n       ".join(values)
    return f"""
WITH m AS (SELECT message_id, try(decode(data)) AS t FROM fraud_messages),
p AS (SELECT message_id, t, t IS NOT NULL AS utf8_ok,
             coalesce(t IS NOT NULL AND try(json_valid(t)) AND try(json_type(t)) = 'OBJECT', false) AS obj_ok
      FROM m),
k AS (SELECT *,
       {kinds_sql}
      FROM p),
r AS (SELECT *,
       CASE WHEN NOT utf8_ok THEN 'encoding'
            WHEN NOT obj_ok THEN 'syntax'
            WHEN NOT coalesce({checks_sql}, false) THEN 'type' END AS reason
      FROM k),
g AS (SELECT *, reason IS NULL AS good FROM r)
SELECT message_id, good, reason,
       {values_sql}
FROM g
"""


# Reference SQL (DuckDB, over fraud_messages) for ``decode_messages`` with the
# message id kept; DuckDB's JSON reader also takes bare non-finite numbers.
DECODED_MESSAGES_SQL = _decoded_messages_sql()
