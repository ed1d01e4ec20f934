"""Payload decoding and typed extraction from JSON text.

JSON is parsed once per row into a ``VARIANT`` (``try_parse_json``) and values
are read with ``variant_get``, which matches keys case-sensitively: the kline
payload has keys differing only by case (``e``/``E``, ``t``/``T``...), which
struct field access cannot tell apart in a case-insensitive session.

Strict validity (RFC 8259: exactly one JSON value, only white space around it)
is tested by parsing the text wrapped in ``[`` ``]`` and requiring exactly one
element, since the parser alone tolerates trailing text after the value.
Repeated object keys are valid; the session setting
``spark.sql.variant.allowDuplicateKeys`` (see :mod:`tickflow.session`) keeps
the last one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def utf8_text(value: Column) -> Column:
    """Bytes -> text, byte for byte; NULL when NULL or not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def utf8_valid(value: Column) -> Column:
    """True for valid UTF-8, false for undecodable bytes, NULL for NULL."""
    return F.is_valid_utf8(value.cast("string"))


def parse_wrapped(text: Column) -> Column:
    """Text -> VARIANT array holding the parsed value; NULL if unparsable.

    Trailing text after a value makes the wrapped array invalid, or gives it
    a second element (see :func:`is_single_value`).
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def is_single_value(wrapped: Column) -> Column:
    """True when a :func:`parse_wrapped` result holds exactly one JSON value."""
    return F.coalesce(F.array_size(wrapped.try_cast("array<variant>")) == 1, F.lit(False))


def closes_itself(text: Column) -> Column:
    """False for text such as ``1]`` whose own bracket would end the wrapping array early."""
    return ~text.contains("]") | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()


def json_value(text: Column) -> Column:
    """Text -> VARIANT of its single JSON value; NULL unless strictly valid JSON."""
    wrapped = parse_wrapped(text)
    return F.when(is_single_value(wrapped) & closes_itself(text), F.variant_get(wrapped, "$[0]", "variant"))


def is_valid_json(text: Column) -> Column:
    """Strict RFC 8259 validity of a text (NULL text is not valid)."""
    return F.coalesce(is_single_value(parse_wrapped(text)) & closes_itself(text), F.lit(False))


def vtype(v: Column, path: str = "$") -> Column:
    """Type name of a scalar VARIANT value at path (BIGINT, STRING, ...); NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_number(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _is_integer(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")


def get_long(v: Column, path: str, raw: Column | None = None, key: str | None = None) -> Column:
    """A JSON integer or integer text as long; other values give NULL.

    The parser stores integral numbers such as ``8.0`` as integers; when the
    raw text and key are given, a number literal with a fraction or exponent
    is rejected.
    """
    t = vtype(v, path)
    text = F.try_variant_get(v, path, "string")
    integer = _is_integer(t)
    if raw is not None and key is not None:
        literal = number_literal(raw, key)
        integer = integer & ((literal == "") | literal.rlike(r"^-?[0-9]+$"))
    return (F.when(integer, F.try_variant_get(v, path, "bigint"))
            .when((t == "STRING") & text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint")))


def get_bool(v: Column, path: str) -> Column:
    """JSON true/false only; anything else gives NULL."""
    return F.when(vtype(v, path) == "BOOLEAN", F.try_variant_get(v, path, "boolean"))


def number_pattern(key: str) -> str:
    """Pattern of the number under ``"key":`` in raw JSON text; its group 1 is the literal."""
    return '"' + key + r'"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)'


def number_literal(raw: Column, key: str) -> Column:
    """Literal text of the JSON number under ``"key":`` in raw JSON text.

    In valid JSON, ``"key"`` followed by a colon can only be an object key,
    so the match is exact for payloads where the key occurs once.
    """
    return F.regexp_extract(raw, number_pattern(key), 1)


def get_text(v: Column, path: str, raw: Column | None = None, key: str | None = None) -> Column:
    """A JSON string as given, or the literal text of a JSON number.

    VARIANT keeps numbers as decimals or doubles, which loses the literal
    form (``43000.00000000`` or ``1e-05``).  When the raw text and the key
    name are given, the number's literal is recovered from the raw text and
    kept when it denotes the same value.  Other types give NULL.
    """
    t = vtype(v, path)
    as_text = F.try_variant_get(v, path, "string")
    number = as_text
    if raw is not None and key is not None:
        literal = number_literal(raw, key)
        same = literal.try_cast("double") == F.try_variant_get(v, path, "double")
        number = F.when(F.coalesce(same, F.lit(False)), literal).otherwise(as_text)
    return F.when(t == "STRING", as_text).when(_is_number(t), number)


def get_double(v: Column, path: str) -> Column:
    """A JSON number, or numeric text, as double; other values give NULL."""
    t = vtype(v, path)
    return (F.when(_is_number(t), F.try_variant_get(v, path, "double"))
            .when(t == "STRING", F.try_variant_get(v, path, "string").try_cast("double")))


def get_raw_text(v: Column, path: str) -> Column:
    """Any scalar as its text (strings unquoted, numbers as parsed)."""
    t = vtype(v, path)
    return F.when(t != "VOID", F.try_variant_get(v, path, "string"))


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(F.schema_of_variant(F.try_variant_get(v, path, "variant")).startswith("OBJECT"), F.lit(False))


def is_array(v: Column, path: str = "$") -> Column:
    return F.coalesce(F.schema_of_variant(F.try_variant_get(v, path, "variant")).startswith("ARRAY"), F.lit(False))


def is_number_type(t: Column) -> Column:
    """Whether a :func:`vtype` name is a number type."""
    return _is_number(t)


def typed_value(e: Column, t: Column, literal: Column, kind: str) -> Column:
    """A scalar VARIANT ``e`` of type name ``t`` read as ``kind``.

    kind ``long``: a JSON integer (its number ``literal``, when found, has no
    fraction or exponent) or integer text; ``bool``: JSON true/false only;
    ``text``: a JSON string as given, or the literal text of a JSON number.
    Other values give NULL.
    """
    as_text = F.try_variant_get(e, "$", "string")
    if kind == "long":
        plain = F.coalesce(literal, F.lit("")).rlike(r"^(-?[0-9]+)?$")
        return (F.when(_is_integer(t) & plain, F.try_variant_get(e, "$", "bigint"))
                .when((t == "STRING") & as_text.rlike(r"^-?[0-9]+$"), as_text.try_cast("bigint")))
    if kind == "bool":
        return F.when(t == "BOOLEAN", F.try_variant_get(e, "$", "boolean"))
    same = F.coalesce(literal.try_cast("double") == F.try_variant_get(e, "$", "double"), F.lit(False))
    number = F.when(same, literal).otherwise(as_text)
    return F.when(t == "STRING", as_text).when(_is_number(t), number)
