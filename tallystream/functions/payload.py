"""Column functions over JSON record values.

Values are parsed once into Spark's VARIANT type, which keeps every field with
its JSON type (numbers stay numbers, nested objects and nulls are kept).  All
functions here are JVM-side expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON white space is space, tab, line feed and carriage return.
_OBJECT_START = r"^[ \t\n\r]*\{"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_parsed(df: DataFrame, value: str = "value", name: str = "_parsed") -> DataFrame:
    """Add the value as VARIANT, or NULL when it is NULL or not valid JSON text.

    The parser stops after one value, whatever follows.  Wrapped in an array
    before a marker, a value with more text behind it no longer passes.  A field
    name may repeat in an object; the last one counts, which is a setting of
    the session.  Each parsed value leaves a one-element array: later
    columns and filters then read the result, where the optimizer would
    otherwise write the parser into each of them.  The value is a plain column
    before it is unpacked, since only so does Spark's size estimate grow by it.
    Otherwise what is selected later looks some forty times smaller than it is,
    and a join would broadcast millions of rows.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    kept = [F.col(f"`{c}`") for c in df.columns if c != name]
    text = F.concat(F.lit("["), F.col(value), F.lit(',"end-of-value"]'))
    wrapped = df.select(*kept, F.try_parse_json(text).alias("_wrapped")).select(*kept, F.explode(F.array("_wrapped")).alias("_wrapped"))
    alone = (F.try_variant_get("_wrapped", "$[1]", "string") == "end-of-value") & F.try_variant_get("_wrapped", "$[2]", "variant").isNull()
    value = F.when(alone, F.try_variant_get("_wrapped", "$[0]", "variant"))
    return wrapped.select(*kept, value.alias(name)).select(*kept, F.explode(F.array(F.col(name))).alias(name))


def value_kind(value: Column | str, parsed: Column | str) -> Column:
    """'null_value', 'not_json', 'not_object' or 'object' for a record value.

    Valid JSON text whose first non-blank character is '{' is an object, so the
    kind needs no walk over the parsed value.
    """
    v, p = _c(value), _c(parsed)
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(p.isNull(), F.lit("not_json"))
        .when(v.rlike(_OBJECT_START), F.lit("object"))
        .otherwise(F.lit("not_object"))
    )


def json_type(variant: Column) -> Column:
    """JSON type name of a VARIANT: string, number, boolean, object, array, null; NULL when absent."""
    s = F.schema_of_variant(variant)
    return (
        F.when(variant.isNull(), F.lit(None).cast("string"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def field(parsed: Column | str, name: str) -> Column:
    """A top-level field of a parsed object as VARIANT (NULL when missing)."""
    return F.try_variant_get(_c(parsed), f"$['{name}']", "variant")


def field_type(parsed: Column | str, name: str) -> Column:
    """JSON type of a top-level field, or 'missing'."""
    return F.coalesce(json_type(field(parsed, name)), F.lit("missing"))


def string_field(parsed: Column | str, name: str) -> Column:
    """A top-level field when it is a JSON string, copied exactly; else NULL (numbers are never turned into text)."""
    f = field(parsed, name)
    return F.when(F.schema_of_variant(f) == "STRING", F.variant_get(f, "$", "string"))


def as_map(parsed: Column | str) -> Column:
    """A parsed object as MAP<STRING, VARIANT>, keeping field order."""
    return F.variant_get(_c(parsed), "$", "map<string,variant>")


def put_field(parsed: Column | str, name: str, text: Column) -> Column:
    """JSON text of an object with one field set to a JSON string (JSON null for NULL).

    An existing field of that name is replaced; every other field keeps its
    name, value and JSON type.
    """
    kept = F.map_filter(as_map(parsed), lambda k, v: k != F.lit(name))
    new = F.coalesce(text.cast("variant"), F.parse_json(F.lit("null")))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit(name), new)))


def compact(parsed: Column | str) -> Column:
    """Compact JSON text of a parsed value: no white space outside strings."""
    return F.to_json(_c(parsed))


def field_names(value: Column | str) -> Column:
    """Top-level field names of a JSON object, sorted by code point."""
    return F.sort_array(F.array_distinct(F.json_object_keys(_c(value))))


def array_field(parsed: Column | str, name: str) -> Column:
    """A top-level field as ARRAY<VARIANT> when it is a JSON array, else NULL."""
    return F.try_variant_get(_c(parsed), f"$['{name}']", "array<variant>")
