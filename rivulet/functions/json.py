"""JSON payload parsing and packing."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def parse_json(text: Column, schema: StructType | str) -> Column:
    """Parse JSON text into a struct with a declared schema.

    Absent, null or ill-typed fields are null; text that is not a JSON object
    (null, truncated, an array, a bare value) gives null fields rather than a
    dropped row.
    """
    return F.from_json(text, schema)


def text_fields(text: Column, parsed: Column, schema: StructType) -> dict[str, Column]:
    """The fields of a parsed payload; a text field that isn't text in the message is null.

    The parser turns numbers and objects into text. A pattern finds the few
    messages where a text field's name is followed by such a value, and only
    those are looked at again.
    """
    names = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    odd = text.rlike(r'"(?:' + "|".join(map(re.escape, names)) + r')"\s*:\s*[^"\sn]') if names else F.lit(False)

    def checked(name: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$['{name}']", "variant"))
        return F.when(odd & (F.coalesce(kind, F.lit("VOID")) != "STRING"), None).otherwise(parsed[name])

    return {f.name: checked(f.name) if f.name in names else parsed[f.name] for f in schema.fields}


def parse_payload(df: DataFrame, schema: StructType, col: str = "value",
                  keep: tuple[str, ...] | list[str] = (),
                  fields: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Decode a text payload column and lift its fields next to ``keep``.

    ``fields`` restricts the parse to the payload fields a job reads, so large
    unused parts of a message (nested arrays, maps) are skipped by the parser.
    A field whose JSON type doesn't fit is null, text fields included.
    """
    if fields is not None:
        schema = StructType([f for f in schema.fields if f.name in set(fields)])
    parsed = df.select(*keep, F.col(col).alias("_text"), parse_json(F.col(col), schema).alias("_p"))
    lifted = text_fields(F.col("_text"), F.col("_p"), schema)
    return parsed.select(*keep, *(c.alias(name) for name, c in lifted.items()))


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object (null for null text)."""
    return F.json_object_keys(text).isNotNull()


def to_json_message(df: DataFrame, key: str | None = None) -> DataFrame:
    """Pack every row into a JSON ``value`` (null fields omitted, timestamps in
    ISO-8601 with milliseconds, UTC), keeping a ``key`` column if named."""
    cols = [c for c in df.columns if c != key]
    value = F.to_json(F.struct(*cols),
                      {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}).alias("value")
    if key:
        return df.select(F.col(key).cast("string").alias("key"), value)
    return df.select(value)
