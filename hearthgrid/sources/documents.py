"""Home, role and manifest documents: export to tenant folders and scans.

Each home gets ``{tenant}/{home}/home.jsonld``, ``roles.jsonld`` and
``manifest.json``; demo homes live under ``demo/``. Scans read those
files back: manifests alone for listings, and the JSON-LD documents as
statements with datatype coercion and ``@id`` references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthgrid import HK
from hearthgrid.operators.homes import build_manifests
from hearthgrid.sources.files import (iso_utc, json_text, packed_files, reference, text_files,
                                      write_files)

# The JSON-LD context the documents name.
CONTEXT_URL = "urn:hearthgrid:context:1.2.0"
VOCAB = "urn:hearthgrid:vocab#"
#: Prefix that names of the vocabulary may carry in documents.
PREFIX = "^dhc:"

# JSON-LD term, expanded predicate and how its value is read.
CONTEXT = [
    ("smartHomeId", "smartHomeId", "string"), ("name", "name", "string"),
    ("preferredLanguage", "preferredLanguage", "string"), ("country", "country", "string"),
    ("postalCode", "postalCode", "string"), ("streetName", "streetName", "string"),
    ("streetNumber", "streetNumber", "string"), ("locality", "locality", "string"),
    ("adminRegion", "adminRegion", "string"),
    ("formattedAddress", "formattedAddress", "string"),
    ("latitude", "latitude", "decimal"), ("longitude", "longitude", "decimal"),
    ("placeId", "placeId", "string"), ("placeIdProvider", "placeIdProvider", "string"),
    ("geocodeVerified", "geocodeVerified", "boolean"), ("isDemo", "isDemo", "boolean"),
    ("creationStatus", "creationStatus", "string"), ("createdAt", "createdAt", "dateTime"),
    ("updatedAt", "updatedAt", "dateTime"), ("createdBy", "createdBy", "@id"),
    ("assignedAgent", "assignedAgent", "@id"), ("assignedRole", "assignedRole", "@id"),
    ("assignmentContext", "assignmentContext", "@id"),
    ("assignmentStatus", "assignmentStatus", "string"),
    ("validFrom", "validFrom", "dateTime"), ("validTo", "validTo", "dateTime"),
]


def latest_home_rows(homes: DataFrame) -> DataFrame:
    """One row per home key: the one with the latest ``updated_at``."""
    w = Window.partitionBy(*HK).orderBy(F.col("updated_at").desc_nulls_last(),
                                        F.col("created_at").desc_nulls_last())
    return homes.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def folder_of(homes: DataFrame) -> DataFrame:
    tenant_dir = F.when(F.coalesce(F.col("is_demo"), F.lit(False)), F.lit("demo")) \
        .otherwise(F.col("tenant_id"))
    return homes.withColumn("folder", F.concat_ws("/", tenant_dir, F.col("home_id")))


def home_documents(homes: DataFrame) -> DataFrame:
    h = folder_of(homes)
    doc = json_text(
        F.lit(CONTEXT_URL).alias("@context"), F.col("iri").alias("@id"),
        F.lit("RealEstate").alias("@type"), F.col("home_id").alias("smartHomeId"),
        F.col("name"), F.col("preferred_language").alias("preferredLanguage"), F.col("country"),
        F.col("postal_code").alias("postalCode"), F.col("street_name").alias("streetName"),
        F.col("street_number").alias("streetNumber"), F.col("locality"),
        F.col("latitude"), F.col("longitude"),
        F.nullif(F.col("place_id"), F.lit("")).alias("placeId"),
        F.col("place_id_provider").alias("placeIdProvider"),
        F.col("geocode_verified").alias("geocodeVerified"), F.col("is_demo").alias("isDemo"),
        F.col("creation_status").alias("creationStatus"),
        iso_utc(F.col("created_at")).alias("createdAt"),
        iso_utc(F.col("updated_at")).alias("updatedAt"),
        reference(F.col("created_by")).alias("createdBy"))
    return h.select(*HK, F.concat(F.col("folder"), F.lit("/home.jsonld")).alias("path"),
                    doc.alias("content"))


def role_documents(homes: DataFrame, role_assignments: DataFrame) -> DataFrame:
    """One document per home with its assignments as a sorted ``@graph``."""
    ra = role_assignments.select(
        *HK, F.col("iri"),
        F.struct(F.col("iri").alias("@id"), F.lit("RoleAssignment").alias("@type"),
                 reference(F.col("agent")).alias("assignedAgent"),
                 reference(F.concat(F.lit("Role_"), F.col("role"))).alias("assignedRole"),
                 reference(F.col("context")).alias("assignmentContext"),
                 F.col("status").alias("assignmentStatus"),
                 iso_utc(F.col("valid_from")).alias("validFrom"),
                 iso_utc(F.col("valid_to")).alias("validTo")).alias("node"))
    graphs = (ra.groupBy(*HK)
              .agg(F.sort_array(F.collect_list(F.struct("iri", "node"))).alias("g"))
              .select(*HK, F.transform("g", lambda x: x["node"]).alias("graph")))
    h = folder_of(homes).select(*HK, "folder").join(graphs, list(HK), "left")
    empty = F.array().cast(graphs.schema["graph"].dataType)
    doc = json_text(F.lit(CONTEXT_URL).alias("@context"),
                    F.coalesce(F.col("graph"), empty).alias("@graph"))
    return h.select(*HK, F.concat(F.col("folder"), F.lit("/roles.jsonld")).alias("path"),
                    doc.alias("content"))


def manifest_documents(homes: DataFrame) -> DataFrame:
    m = folder_of(build_manifests(homes))
    doc = json_text(
        F.col("home_id").alias("smartHomeId"), F.col("name"), F.col("locality"),
        F.col("country"), F.col("latitude"), F.col("longitude"), F.col("is_demo").alias("isDemo"),
        F.col("creation_status").alias("creationStatus"), F.col("tier"), F.col("storage"),
        iso_utc(F.col("created_at")).alias("createdAt"),
        iso_utc(F.col("updated_at")).alias("updatedAt"),
        F.col("owner_sub").alias("ownerSub"), F.col("abox_version").alias("aboxVersion"))
    return m.select(*HK, F.concat(F.col("folder"), F.lit("/manifest.json")).alias("path"),
                    doc.alias("content"))


def export_home_documents(homes: DataFrame, role_assignments: DataFrame, out: str,
                          write=write_files) -> DataFrame:
    """Writes the three documents of every home; returns (HK, path, bytes)."""
    latest = latest_home_rows(homes)
    files = (home_documents(latest).unionByName(role_documents(latest, role_assignments))
             .unionByName(manifest_documents(latest)))
    return write(files, out, extra=list(HK))


MANIFEST_SCHEMA = (
    "smartHomeId string, name string, locality string, country string, "
    "latitude decimal(10,7), longitude decimal(10,7), isDemo boolean, creationStatus string, "
    "tier string, storage string, createdAt timestamp, updatedAt timestamp, ownerSub string, "
    "aboxVersion string")


def scan_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows from manifest files alone; the tenant comes from the
    folder, so ``demo`` and legacy folders need no lookup."""
    df = (spark.read.schema(MANIFEST_SCHEMA).option("multiLine", "true")
          .option("recursiveFileLookup", "true").option("pathGlobFilter", "manifest.json")
          .json(root).select("*", F.col("_metadata.file_path").alias("path")))
    packed = packed_files(spark, root, "manifest.json")
    if packed is not None:
        df = df.unionByName(packed.select(
            F.from_json(F.col("content").cast("string"), MANIFEST_SCHEMA).alias("m"), "path")
            .select("m.*", "path"))
    path = F.col("path")
    return df.select(
        F.regexp_extract(path, r"/([^/]+)/([^/]+)/manifest\.json$", 1).alias("tenant_id"),
        F.col("smartHomeId").alias("home_id"), "name", "locality", "country", "latitude",
        "longitude", F.col("isDemo").alias("is_demo"),
        F.col("creationStatus").alias("creation_status"), "tier", "storage",
        F.col("createdAt").alias("created_at"), F.col("updatedAt").alias("updated_at"),
        F.col("ownerSub").alias("owner_sub"), F.col("aboxVersion").alias("abox_version"),
        path)


def scan_jsonld(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(statements, rejects) from every home and role document.

    Each document is a node object or a ``@graph`` of them. Terms expand
    through the context table; ``@id`` objects become IRI references,
    other values typed literals; nulls give no statement. Documents that
    do not parse are rejected with their path.
    """
    text = text_files(spark, root, "*.jsonld").withColumnRenamed("value", "text")
    parsed = text.select(
        "path",
        F.from_json("text", "struct<`@graph`:array<map<string,string>>>").alias("g"),
        F.from_json("text", "map<string,string>").alias("top"))
    ok = F.col("top").isNotNull()
    rejects = parsed.filter(~ok).select("path", F.lit("not a JSON object").alias("error"))
    node_objects = F.when(F.col("g.`@graph`").isNotNull(), F.col("g.`@graph`")) \
        .otherwise(F.array(F.col("top")))
    objects = parsed.filter(ok).select(
        "path",
        F.regexp_extract("path", r"/([^/]+)/([^/]+)/[^/]+$", 1).alias("tenant_id"),
        F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1).alias("home_id"),
        F.explode(node_objects).alias("obj"))
    pairs = objects.select(*HK, "path", F.col("obj")["@id"].alias("subject"),
                           F.col("obj")["@type"].alias("type"),
                           F.explode("obj").alias("name", "value")) \
        .withColumn("term", F.regexp_replace("name", PREFIX, ""))
    ctx = spark.createDataFrame(CONTEXT, "term string, predicate string, coerce string")
    typed = (pairs.join(F.broadcast(ctx), "term")
             .filter(F.col("value").isNotNull()))
    is_ref = F.col("coerce") == "@id"
    target = F.get_json_object("value", "$['@id']")
    obj = F.when(is_ref, F.regexp_replace(target, PREFIX, VOCAB)).otherwise(F.col("value"))
    statements = typed.select(
        *HK, "subject", F.concat(F.lit(VOCAB), F.col("predicate")).alias("predicate"),
        obj.alias("object"),
        F.when(is_ref, F.lit("iri")).otherwise(F.lit("literal")).alias("object_kind"),
        F.when(is_ref, F.lit(None)).otherwise(F.concat(F.lit("xsd:"), F.col("coerce")))
        .alias("datatype"))
    types = (pairs.select(*HK, "subject", "type").distinct()
             .filter(F.col("type").isNotNull())
             .select(*HK, "subject", F.lit("rdf:type").alias("predicate"),
                     F.concat(F.lit(VOCAB), F.regexp_replace("type", PREFIX, "")).alias("object"),
                     F.lit("iri").alias("object_kind"), F.lit(None).cast("string")
                     .alias("datatype")))
    return statements.filter(F.col("object").isNotNull()).unionByName(types), rejects
