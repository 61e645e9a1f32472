"""Column expressions that read one line of a JSON feed and check its field types.

A line is parsed once into Spark's variant type. The variant keeps each value's JSON type, so
the checks can tell the string "4" from the number 4, which a typed JSON reader would coerce.
Everything stays a Catalyst expression; no line goes through Python. Lines holding one object
(the common case) are checked without higher-order functions, which Spark cannot compile.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewscope.functions.text import is_blank

# Outcome of a feed line.
BLANK, GOOD, MALFORMED, NOT_OBJECT, WRONG_TYPE = "blank", "good", "malformed", "not_object", "wrong_type"

_INTEGRAL = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_VALUE_TYPE = {"string": "string", "number": "double", "integer": "bigint"}
# White space allowed around a JSON text.
JSON_SPACE = " \t\r\n"
_END_OF_LINE = "end-of-line-5f1c"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _type_name(obj: Column, name: str) -> Column:
    """Variant type name of field ``name`` of an object: 'STRING', 'BIGINT', 'DECIMAL(2,1)',
    'VOID' for JSON null, or null when the field is missing."""
    return F.schema_of_variant(F.variant_get(obj, f"$.{name}", "variant"))


def field_has_kind(obj: Column, name: str, kind: str) -> Column:
    """True when field ``name`` is missing, JSON null, or of JSON kind ``kind``."""
    return _kind_ok(_type_name(obj, name), kind)


def fields_have_kinds(obj: Column, fields) -> Column:
    """True when every field of ``fields`` is missing, null, or of its JSON kind."""
    out = F.lit(True)
    for name, kind in fields:
        out = out & field_has_kind(obj, name, kind)
    return out


def field_value(obj: Column, name: str, kind: str) -> Column:
    """Typed value of field ``name``; null when missing or JSON null. An integer read as a
    number gives a double (5 gives 5.0)."""
    return F.try_variant_get(obj, f"$.{name}", _VALUE_TYPE[kind])


def object_struct(obj: Column, fields, outcome: Column | None = None) -> Column:
    """A struct of the typed fields of one object, led by an ``outcome`` field when given."""
    lead = [outcome.alias("outcome")] if outcome is not None else []
    return F.struct(*lead, *[field_value(obj, name, kind).alias(name) for name, kind in fields])


def first_char(text) -> Column:
    """First character after JSON white space."""
    return F.substring(F.btrim(_col(text), F.lit(JSON_SPACE)), 1, 1)


def parse_whole(text) -> Column:
    """The text as one JSON value (a variant), null when it is anything else.

    The parser stops after the first value, so the text is parsed as the first of two elements of
    an array: text after the value breaks the array or moves the second element.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_END_OF_LINE}"]')))
    ends = F.try_variant_get(pair, "$[1]", "string") == _END_OF_LINE
    return F.when(ends, F.try_variant_get(pair, "$[0]", "variant"))


def array_elements(parsed) -> Column:
    """Elements of a parsed JSON array as variants; null when it is not an array."""
    return F.try_variant_get(_col(parsed), "$", "array<variant>")


def type_names(parsed, head, fields) -> dict:
    """Variant type name of every field of a one-object line, keyed by field name; null for
    other lines. Computed once per line and then reused by the checks."""
    parsed, head = _col(parsed), _col(head)
    return {name: F.when(head == "{", _type_name(parsed, name)) for name, _ in fields}


def kinds_match(types: dict, fields) -> Column:
    """True when every field's type name (from :func:`type_names`) fits its JSON kind."""
    out = F.lit(True)
    for name, kind in fields:
        out = out & _kind_ok(_col(types[name]), kind)
    return out


def _kind_ok(t: Column, kind: str) -> Column:
    """True when a variant type name ``t`` is missing (null), JSON null, or of JSON kind ``kind``."""
    if kind == "string":
        ok = t == "STRING"
    elif kind == "integer":
        ok = t.isin(_INTEGRAL)
    elif kind == "number":
        ok = t.isin(_INTEGRAL + ["DOUBLE", "FLOAT"]) | t.startswith("DECIMAL")
    else:
        raise ValueError(f"unknown JSON kind {kind!r}")
    return t.isNull() | (t == "VOID") | ok


def array_checks(head, elements, fields) -> tuple[Column, Column]:
    """(all elements are objects, all fields of all elements fit their kinds) for array lines;
    null for other lines. These use higher-order functions, evaluated only for arrays."""
    head, elems = _col(head), _col(elements)
    is_array = head == "["
    all_objects = F.when(is_array, (F.size(elems) > 0) & F.forall(
        elems, lambda o: F.schema_of_variant(o).startswith("OBJECT")))
    all_fit = F.when(is_array, F.forall(elems, lambda o: fields_have_kinds(o, fields)))
    return all_objects, all_fit


def outcome_of(text, parsed, head, single_fits, array_objects=None, array_fits=None) -> Column:
    """Outcome of a feed line from precomputed parts.

    'blank' for empty or white-space text; 'malformed' when it is not one valid JSON value
    (text after the value included); 'not_object' when it is JSON but not an object or a
    non-empty array of objects (arrays only when ``array_objects`` is given); 'wrong_type' when
    a checked field has the wrong JSON kind in any object; 'good' otherwise.
    """
    text, parsed, head = _col(text), _col(parsed), _col(head)
    out = (F.when(text.isNull() | is_blank(text), F.lit(BLANK))
           .when(parsed.isNull(), F.lit(MALFORMED))
           .when((head == "{") & _col(single_fits), F.lit(GOOD))
           .when(head == "{", F.lit(WRONG_TYPE)))
    if array_objects is not None:
        is_objects = (head == "[") & F.coalesce(_col(array_objects), F.lit(False))
        out = (out.when(is_objects & _col(array_fits), F.lit(GOOD))
               .when(is_objects, F.lit(WRONG_TYPE)))
    return out.otherwise(F.lit(NOT_OBJECT))


def objects_of(parsed, head, elements, fields, allow_arrays: bool = True) -> Column:
    """Array of typed structs, one per object of a good line in array order, each led by
    ``outcome`` = 'good'."""
    parsed, head = _col(parsed), _col(head)
    good = F.lit(GOOD)
    one = F.array(object_struct(parsed, fields, good))
    if not allow_arrays:
        return one
    return F.when(head == "{", one).otherwise(
        F.transform(_col(elements), lambda o: object_struct(o, fields, good)))
