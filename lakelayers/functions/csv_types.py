"""Type rules for text fields read from CSV files.

A column is typed from all of its non-empty values:

* ``int`` when every value is a 32-bit integer,
* else ``bigint`` when every value is a 64-bit integer,
* else ``double`` when every value is a number,
* else ``timestamp`` when every value reads as ``yyyy-MM-dd HH:mm:ss`` (UTC),
* else ``string``.

A column with no values at all carries no evidence; on its own it is typed
``string``. The same tests decide both inference and the later cast, so a
column typed ``int`` never loses a value when it is cast.

Everything is a Spark SQL expression: inference is one ordinary aggregation
(partial aggregation per task, one tiny exchange) and casts stay inside
whole-stage code generation. Expressions are written as SQL text so that a
wide table's plan is built in a few calls rather than thousands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT = "int"
BIGINT = "bigint"
DOUBLE = "double"
TIMESTAMP = "timestamp"
STRING = "string"

TYPES = (INT, BIGINT, DOUBLE, TIMESTAMP, STRING)

# Each non-empty value falls in exactly one class, the narrowest type that
# holds it. A column's classes are gathered as a bit mask with ``bit_or``, so
# inference costs one aggregate per column, and masks of tasks or files
# merge by OR.
CLASS_BITS = {INT: 1, BIGINT: 2, DOUBLE: 4, TIMESTAMP: 8, STRING: 16}

_DIGITS = r"^[+-]?[0-9]+$"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Every text that reads as a double holds a digit or spells infinity or NaN;
# testing this first spares the failing parse of ordinary words.
_MAY_BE_NUMBER = r"(?i)[0-9]|inf|nan"


def _ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _starts_numeric(c: str) -> str:
    # First character is a digit, a sign or a dot; byte comparisons only.
    return (
        f"(left({c}, 1) BETWEEN '0' AND '9' OR startswith({c}, '-') "
        f"OR startswith({c}, '+') OR startswith({c}, '.'))"
    )


def _no_fraction(c: str) -> str:
    # Integer casts fail, at a cost, on text with a fraction or an exponent;
    # such text goes straight to the double cast.
    return f"(NOT contains({c}, '.') AND NOT contains({c}, 'e') AND NOT contains({c}, 'E'))"


def _timestamp_shaped(c: str) -> str:
    return f"(length({c}) = 19 AND substring({c}, 5, 1) = '-')"


def _is_digits(c: str) -> str:
    return f"{c} RLIKE {_lit(_DIGITS)}"


def _is_timestamp(c: str) -> str:
    return (
        f"({_timestamp_shaped(c)} AND {c} RLIKE {_lit(_TIMESTAMP_TEXT)} AND "
        f"try_cast(concat({c}, 'Z') AS TIMESTAMP) IS NOT NULL)"
    )


def _as_double(c: str) -> str:
    """SQL for text as a double. Spark also reads ``12D`` and ``14F`` as numbers; these are codes."""
    return f"CASE WHEN NOT {c} RLIKE '[0-9.][dDfF][\\\\x00-\\\\x20]*$' THEN try_cast({c} AS DOUBLE) END"


def value_class_sql(name: str) -> str:
    """SQL for the class bit of one text value (0 for NULL).

    The tests are ordered so that no cast is tried where it would fail by
    throwing (costly in Spark's checked casts): values starting like a
    number are tested for the timestamp shape, then for an integer only when
    they hold no fraction or exponent, then as a double; other text is
    matched with a regular expression before any number parse.
    """
    c = _ref(name)
    b = CLASS_BITS
    integer = (
        f"CASE WHEN NOT right({c}, 1) BETWEEN '0' AND '9' THEN {b[DOUBLE]} "
        f"WHEN try_cast({c} AS INT) IS NOT NULL THEN {b[INT]} ELSE {b[BIGINT]} END"
    )
    return (
        f"CASE WHEN {c} IS NULL THEN 0 "
        f"WHEN {_starts_numeric(c)} THEN CASE "
        f"WHEN {_timestamp_shaped(c)} THEN CASE WHEN {_is_timestamp(c)} THEN {b[TIMESTAMP]} "
        f"WHEN {_as_double(c)} IS NOT NULL THEN {b[DOUBLE]} ELSE {b[STRING]} END "
        f"WHEN {_no_fraction(c)} AND try_cast({c} AS BIGINT) IS NOT NULL THEN {integer} "
        f"WHEN {_as_double(c)} IS NOT NULL THEN {b[DOUBLE]} "
        f"ELSE {b[STRING]} END "
        f"WHEN {c} RLIKE {_lit(_MAY_BE_NUMBER)} AND {_as_double(c)} IS NOT NULL THEN {b[DOUBLE]} "
        f"ELSE {b[STRING]} END"
    )


def value_class(name: str) -> Column:
    return F.expr(value_class_sql(name))


def class_mask(name: str) -> Column:
    """Aggregate: the OR of the class bits of a text column's values."""
    return F.expr(f"bit_or({value_class_sql(name)})")


def type_from_mask(mask: int) -> str | None:
    """The column type for a class mask, or None when the column had no values.

    Numbers take the widest numeric class present; timestamps stay
    timestamps only when nothing else is present; any other mix is text.
    """
    if not mask:
        return None
    if mask & CLASS_BITS[STRING]:
        return STRING
    if mask & CLASS_BITS[TIMESTAMP]:
        return TIMESTAMP if mask == CLASS_BITS[TIMESTAMP] else STRING
    for t in (DOUBLE, BIGINT, INT):
        if mask & CLASS_BITS[t]:
            return t
    return STRING


def cast_sql(name: str, type_name: str, checked: bool = True) -> str:
    """SQL converting text to ``type_name``; a value that does not parse is NULL.

    ``checked=False`` is for types inferred from the same values: every value
    already passed the type's test, so the plain cast is exact. Declared
    types keep the checks that make a value of another kind NULL without a
    failing parse.
    """
    c = _ref(name)
    if type_name == STRING:
        return c
    if type_name == TIMESTAMP:
        if not checked:
            return f"try_cast(concat({c}, 'Z') AS TIMESTAMP)"
        return (
            f"CASE WHEN {_timestamp_shaped(c)} AND {c} RLIKE {_lit(_TIMESTAMP_TEXT)} "
            f"THEN try_cast(concat({c}, 'Z') AS TIMESTAMP) END"
        )
    if type_name in (INT, BIGINT):
        if not checked:
            return f"try_cast({c} AS {type_name.upper()})"
        return f"CASE WHEN {_is_digits(c)} THEN try_cast({c} AS {type_name.upper()}) END"
    if type_name == DOUBLE:
        if not checked:
            return f"try_cast({c} AS DOUBLE)"
        return f"CASE WHEN {c} RLIKE {_lit(_MAY_BE_NUMBER)} THEN {_as_double(c)} END"
    return f"try_cast({c} AS {type_name})"


def cast_text(name: str, type_name: str, checked: bool = True) -> Column:
    return F.expr(cast_sql(name, type_name, checked))


def combine(a: str | None, b: str | None) -> str | None:
    """The common type of two columns' types, for matching columns across files.

    ``int`` with ``bigint`` gives ``bigint``, any numbers with ``double`` give
    ``double``, and anything else that differs gives ``string``. A column
    without values (None) takes the other side's type. This is the type of
    the OR of the two columns' class masks.
    """
    if a is None:
        return b
    if b is None:
        return a
    return type_from_mask(CLASS_BITS[a] | CLASS_BITS[b])


def resolved(t: str | None) -> str:
    """A column that never held a value is read as text."""
    return STRING if t is None else t
