"""JSON message codec.

Parsing is permissive, as a consumer of a dirty topic must be: a field that is
missing, JSON null or of the wrong type (a quoted number, a fraction, a value
beyond 32 bits) becomes null without touching the other fields, and a payload
that is not a JSON object gives a row of nulls instead of an error. Field names
match case-sensitively. A text field that holds a number keeps its JSON text.

Encoding writes compact JSON with the columns in order and leaves null fields
out, so decoding an encoded row with the same schema gives the row back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How the parser writes a number with a fraction or an exponent, or -0, into a text field.
FRACTION = r"^(0|-?[0-9]+([.][0-9]+(E-?[0-9]+)?|E-?[0-9]+))\z"


def _as_written(value: Column, text: Column, name: str) -> Column:
    """The text field's ``value``, with a number as ``text`` has it. The parser
    turns 12.50 into 12.5 and 1e3 into 1000.0, but keeps whole numbers. For those and
    for nulls the text is not searched, which takes longer than parsing it."""
    written = F.regexp_extract(text, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    same = written.try_cast("double") == value.try_cast("double")
    return F.when(F.coalesce(value.rlike(FRACTION), F.lit(False)) & same, written).otherwise(value)


def parse_json(df: DataFrame, column: str, schema: T.StructType, keep: list[str] | None = None,
               is_object: str | None = None) -> DataFrame:
    """Parse ``column`` against ``schema`` and flatten the fields into columns,
    followed by whether the text is one JSON object if ``is_object`` names a
    column for that.

    The text is parsed as an element of an array, followed by an end mark with the
    text's own hash. Anything but white space after the object either fails to parse
    or, if it closes the array, keeps the mark from being read. The parse is expanded with
    ``inline_outer`` so the optimizer cannot copy it: a filter on the parsed
    fields would otherwise be rewritten into one ``from_json`` call per field
    reference. The fields are taken from it in a step of their own, which Spark
    compiles, unlike functions on the elements of an array. Every input row gives
    exactly one output row.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    mark = F.xxhash64(column)
    text = F.concat(F.lit("["), F.col(column), F.lit(',{"_end":'), mark.cast("string"), F.lit("}]"))
    parsed = F.from_json(text, T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.LongType())])), strict)
    once = df.select(*(keep or []), F.col(column).alias("_text"),
                     F.inline_outer(F.array(F.struct(parsed.alias("_parsed"), mark.alias("_mark")))))

    ended = (F.size("_parsed") == 2) & (F.get("_parsed", F.lit(1))["_end"] == F.col("_mark"))
    only = F.when(ended, F.get("_parsed", F.lit(0)))
    values = [_as_written(only[f.name], F.col("_text"), f.name) if f.dataType == T.StringType() else only[f.name] for f in schema]
    flag = [] if is_object is None else [F.coalesce(only.isNotNull(), F.lit(False)).alias(is_object)]
    return once.select(*(keep or []), *(v.alias(f) for v, f in zip(values, schema.names)), *flag)


def encode_json(columns: list[str] | tuple[str, ...]) -> Column:
    """Compact JSON text of the given columns, in order, nulls left out."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))
