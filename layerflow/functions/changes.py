"""Column expressions that parse change-feed lines.

A change line is one JSON object per line. Lines are parsed once into a
``VARIANT`` with ``try_parse_json`` so JSON types stay visible: an ``id``
given as a number is not a valid key, and a numeric ``operation_date`` is
reported apart from unparseable text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Operations a change may carry, after trimming and upper-casing.
OPERATIONS = ("INSERT", "UPDATE", "DELETE")

#: Default day-first pattern of ``operation_date``.
DAY_FIRST = "dd-MM-yyyy HH:mm:ss"

#: Person fields carried by a change.
PERSON_FIELDS = ("firstname", "lastname", "email", "address")


def parse_json(line: Column) -> Column:
    """Parse a line into a variant; invalid JSON gives null."""
    return F.try_parse_json(line)


def json_type(value: Column) -> Column:
    """JSON type name of a variant value: string, number, boolean, null, object, array."""
    s = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def field(v: Column, name: str) -> Column:
    """The variant value of a top-level field, or null when absent."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def string_field(v: Column, name: str) -> Column:
    """A top-level field's value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(field(v, name)) == "STRING", F.try_variant_get(v, f"$['{name}']", "string"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def parse_day_first(text: Column, pattern: str = DAY_FIRST) -> Column:
    """Parse a date-time string strictly by ``pattern`` into ``timestamp_ntz``; invalid gives null.

    The text is read as UTC and counted from the epoch, so the session's time zone plays no part.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{pattern} xx"))
    since = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.unix_micros(instant) / 1_000_000).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def change_struct(v: Column, pattern: str = DAY_FIRST) -> Column:
    """Read a parsed change (a variant) into a struct of key, operation, date and person fields.

    ``valid`` is true for a JSON object with a string ``id``, a string
    ``operation`` that is INSERT, UPDATE or DELETE after trim and upper-case,
    and a string ``operation_date`` valid under ``pattern``. Parse the line
    once into a column first (:func:`parse_json`) and pass that column, so
    the JSON text is not parsed again for every field.
    """
    op = F.upper(F.trim(string_field(v, "operation")))
    ts = parse_day_first(string_field(v, "operation_date"), pattern)
    cid = string_field(v, "id")
    valid = F.coalesce(is_object(v) & cid.isNotNull() & op.isin(*OPERATIONS) & ts.isNotNull(), F.lit(False))
    return F.struct(
        valid.alias("valid"),
        cid.alias("id"),
        op.alias("operation"),
        ts.alias("operation_date"),
        *[string_field(v, f).alias(f) for f in PERSON_FIELDS],
    )
