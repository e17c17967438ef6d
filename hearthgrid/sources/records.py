"""Record exports: catalogue, home and design records as typed JSON lines.

The platform keeps these records in a key-value store whose table
export writes one JSON object per line, ``{"Item": {attribute: value}}``,
each value wrapped in its type: ``{"S": text}``, ``{"N": "number"}``,
``{"BOOL": true}``, ``{"L": [...]}`` or ``{"NULL": true}``. Timestamps
are ISO 8601 text. Every kind of record has a fixed schema; reading
applies it with ``from_json`` in the JVM, so a scan never infers
anything and lines that do not parse or lack a key are quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fixed schemas of the exported record kinds, with their key attributes.
RECORD_SCHEMAS = {
    "catalog_item": (
        "item_id string, title string, version string, description string, "
        "compatible_classes array<string>, region string, standards array<string>, "
        "is_actor boolean, is_sensor boolean, is_controller boolean",
        ["item_id"]),
    "home": (
        "tenant_id string, home_id string, iri string, name string, "
        "preferred_language string, country string, postal_code string, "
        "street_name string, street_number string, locality string, "
        "latitude decimal(10,7), longitude decimal(10,7), place_id string, "
        "place_id_provider string, geocode_verified boolean, is_demo boolean, "
        "creation_status string, created_at timestamp, updated_at timestamp, "
        "created_by string, description string",
        ["tenant_id", "home_id"]),
    "design": (
        "tenant_id string, home_id string, design_version bigint, saved_at timestamp, "
        "saved_by string",
        ["tenant_id", "home_id"]),
}

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
WRAPPED = "struct<S:string,N:string,BOOL:boolean,NULL:boolean,L:array<struct<S:string>>>"


def _schema(kind: str) -> T.StructType:
    return T._parse_datatype_string(RECORD_SCHEMAS[kind][0])


def _wrap(col: Column, dtype: T.DataType) -> Column:
    """One attribute value as JSON text in its type wrapper; null becomes
    ``{"NULL":true}``."""
    if isinstance(dtype, T.BooleanType):
        value = F.struct(col.alias("BOOL"))
    elif isinstance(dtype, (T.DecimalType, T.IntegralType, T.FractionalType)):
        value = F.struct(col.cast("string").alias("N"))
    elif isinstance(dtype, T.TimestampType):
        utc = F.to_utc_timestamp(col, F.current_timezone())
        value = F.struct(F.date_format(utc, ISO_MICROS).alias("S"))
    elif isinstance(dtype, T.ArrayType):
        value = F.struct(F.transform(col, lambda x: F.struct(x.cast("string").alias("S")))
                         .alias("L"))
    else:
        value = F.struct(col.cast("string").alias("S"))
    return F.when(col.isNull(), F.lit('{"NULL":true}')).otherwise(F.to_json(value))


def record_lines(records: DataFrame, kind: str) -> DataFrame:
    """One ``value`` line per record of ``kind``, in the export format."""
    parts = []
    for field in _schema(kind).fields:
        parts += [F.lit(("," if parts else "") + f'"{field.name}":'),
                  _wrap(F.col(field.name), field.dataType)]
    return records.select(F.concat(F.lit('{"Item":{'), *parts, F.lit("}}")).alias("value"))


def export_records(records: DataFrame, kind: str, out: str) -> None:
    """Writes gzip-compressed JSON-line part files under ``out``."""
    record_lines(records, kind).write.option("compression", "gzip").text(out)


def _unwrap(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return col["BOOL"]
    if isinstance(dtype, (T.DecimalType, T.IntegralType, T.FractionalType)):
        return col["N"].cast(dtype)
    if isinstance(dtype, T.TimestampType):
        return F.from_utc_timestamp(F.to_timestamp(col["S"], ISO_MICROS),
                                    F.current_timezone())
    if isinstance(dtype, T.ArrayType):
        return F.transform(col["L"], lambda x: x["S"].cast(dtype.elementType))
    return col["S"]


def scan_records(spark: SparkSession, path: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of one record kind from the export under ``path``."""
    schema = _schema(kind)
    keys = RECORD_SCHEMAS[kind][1]
    item = ", ".join(f"`{f.name}` {WRAPPED}" for f in schema.fields)
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select(F.col("_metadata.file_path").alias("path"), "value")
             .filter(F.trim("value") != ""))
    parsed = lines.select("path", "value", F.from_json(
        "value", f"Item struct<{item}>", {"mode": "PERMISSIVE"}).alias("r"))
    bad = F.col("r.Item").isNull()
    for k in keys:
        bad = bad | (F.col(f"r.Item.{k}.S").isNull() & F.col(f"r.Item.{k}.N").isNull())
    typed = parsed.select("path", "value", bad.alias("bad"), *[
        _unwrap(F.col("r.Item")[f.name], f.dataType).alias(f.name) for f in schema.fields])
    typed = typed.cache()
    rejects = typed.filter("bad").select("path", F.col("value").alias("line"))
    records = typed.filter(~F.col("bad")).drop("path", "value", "bad")
    return records, rejects
