"""Schema evolution: mixed-version reads, conformance, validation and drift."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_versions(spark: SparkSession, paths: Sequence[str],
                  schema: StructType | None = None) -> DataFrame:
    """Read Parquet written before and after fields were added or removed.

    With a reader schema every file is read as that schema (missing columns
    are null); without one the file schemas are merged.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("mergeSchema", "true")
    return reader.parquet(*paths)


def union_versions(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames of different versions by column name; absent columns are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def conform(recs: DataFrame, reader: Mapping[str, tuple[str, str]], col: str = "value",
            keep: Sequence[str] = ()) -> DataFrame:
    """Map JSON payloads of any version to a reader schema.

    ``reader`` maps an output name to ``(source field, type)``.  Each source
    field is read as text (a JSON number or a numeric string alike) and cast
    with ``try_cast``: a value that does not cast, or an absent field, is null.
    Fields not in the reader schema are dropped.
    """
    sources = sorted({src for src, _ in reader.values()})
    schema = ", ".join(f"`{s}` string" for s in sources)
    parsed = recs.select(*keep, F.from_json(F.col(col), schema).alias("_p"))
    return parsed.select(*keep, *[
        (F.col(f"_p.`{src}`") if typ == "string" else F.col(f"_p.`{src}`").try_cast(typ)).alias(out)
        for out, (src, typ) in reader.items()])


_INTEGER = re.compile(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$")


def _matches(json_type, expected: str):
    if expected == "integer":
        return json_type.rlike(_INTEGER.pattern)
    if expected == "string":
        return json_type == "STRING"
    if expected == "number":
        return json_type.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|DOUBLE|FLOAT)$")
    if expected == "boolean":
        return json_type == "BOOLEAN"
    raise ValueError(f"unknown type {expected!r}")


def schema_drift(recs: DataFrame, col: str, registered: Mapping[str, str]) -> DataFrame:
    """Count payloads per (field, status) against a registered schema.

    ``added``: a key the schema lacks (non-breaking); ``retyped``: a known key
    whose JSON value is neither null nor of the registered type; ``missing``:
    a schema field absent from the payload.  Each payload is parsed once into
    a map of variants, so the JSON type of every key comes from one pass.
    """
    m = F.from_json(F.col(col), "map<string,variant>")
    entries = recs.select(m.alias("_m")).filter(F.col("_m").isNotNull())
    per_key = entries.select(F.explode("_m").alias("field", "_v"))
    jtype = F.schema_of_variant("_v")
    known = F.col("field").isin(*registered.keys())
    type_ok = None
    for name, typ in registered.items():
        c = (F.col("field") == name) & _matches(jtype, typ)
        type_ok = c if type_ok is None else type_ok | c
    status = (F.when(~known, "added")
              .when(~F.is_variant_null("_v") & ~type_ok, "retyped"))
    present = per_key.select("field", status.alias("status")).filter(F.col("status").isNotNull())
    names = F.array(*[F.lit(n) for n in registered])
    absent = entries.select(F.explode(F.array_except(names, F.map_keys("_m"))).alias("field"),
                            F.lit("missing").alias("status"))
    return (present.unionByName(absent).groupBy("field", "status")
            .agg(F.count(F.lit(1)).alias("records"))
            .withColumn("breaking", F.col("status") != "added"))


def validate(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected) by required non-null fields; the
    rejected rows carry ``reason`` = ``missing:<fields>``."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    tagged = df.withColumn("reason", F.when(missing != "", F.concat(F.lit("missing:"), missing)))
    return (tagged.filter(F.col("reason").isNull()).drop("reason"),
            tagged.filter(F.col("reason").isNotNull()))
