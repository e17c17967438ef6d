"""Home bundles: one ZIP per home with its documents and a metadata member.

Member contents and checksums are built with Spark, as one row per home from
joins on the home key, so that no document is ever shuffled; only packing and
unpacking an archive runs in Python, one row at a time, never extracting to
disk. Unpacking streams each member into a digest,
keeps the content of the home's documents alone, and rejects absolute or
``..`` member paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid import HK
from hearthgrid.functions import homeid
from hearthgrid.operators.lifecycle import rewrite_iri
from hearthgrid.sources import documents as D
from hearthgrid.sources import graphfiles as GF
from hearthgrid.sources.files import iso_utc, json_text, packed_files, write_files

BUNDLE_FORMAT = "1"
BUNDLE_META = "bundle.json"
MIN_ABOX_VERSION = [1, 2, 0]
#: Members whose content is read; of others only a digest is kept.
DOCUMENTS = (BUNDLE_META, "manifest.json", "home.jsonld", "abox.json", "roles.jsonld")

MEMBERS = "array<struct<member:string,digest:string,content:binary>>"


def fingerprint(members: Column) -> Column:
    """SHA-256 over the sorted ``member:digest`` pairs of an archive, leaving
    out the bundle metadata member."""
    pairs = F.transform(F.filter(members, lambda m: m["member"] != BUNDLE_META),
                        lambda m: F.concat_ws(":", m["member"], m["digest"]))
    return F.sha2(F.array_join(F.sort_array(pairs), "\n"), 256)


def _member(name: Column, content: Column) -> Column:
    data = F.encode(content, "UTF-8")
    return F.struct(name.alias("member"), F.sha2(data, 256).alias("digest"), data.alias("content"))


def version_array(v: Column) -> Column:
    """X.Y.Z as an integer array, for numeric comparison."""
    return F.transform(F.split(v, r"\."), lambda p: p.try_cast("int"))


def bundle_members(homes: DataFrame, nodes: DataFrame, links: DataFrame,
                   role_assignments: DataFrame, exported_at, tier: Column | None = None
                   ) -> DataFrame:
    """(HK, members): the members of every home's bundle, metadata included."""
    tier = F.lit(None).cast("string") if tier is None else tier
    latest = D.latest_home_rows(homes.withColumn("exported_by_tier", tier))
    out = latest.select(*HK, "exported_by_tier")
    documents = (D.home_documents(latest), D.role_documents(latest, role_assignments),
                 D.manifest_documents(latest), GF.graph_documents(nodes, links, latest))
    # All are grouped by home already: these joins move nothing.
    for k, docs in enumerate(documents):
        out = out.join(docs.select(*HK, F.substring_index("path", "/", -1).alias(f"name{k}"),
                                   F.col("content").alias(f"content{k}")), list(HK))
    members = F.array(*[_member(F.col(f"name{k}"), F.col(f"content{k}")) for k in range(len(documents))])
    meta = json_text(F.lit(BUNDLE_FORMAT).alias("bundleFormat"), F.col("home_id").alias("smartHomeId"),
                     F.lit(".".join(map(str, MIN_ABOX_VERSION))).alias("aboxVersion"),
                     iso_utc(F.lit(exported_at).cast("timestamp")).alias("exportedAt"),
                     F.col("exported_by_tier").alias("exportedByTier"),
                     fingerprint(F.col("members")).alias("checksum"))
    return (out.select(*HK, "exported_by_tier", members.alias("members"))
            .select(*HK, F.array_append("members", _member(F.lit(BUNDLE_META), meta)).alias("members")))


def pack(bundles: DataFrame) -> DataFrame:
    """(HK, path, content) with one ZIP archive per row of (HK, members)."""

    # Defined here so that it is shipped to executors by value.
    def zip_homes(batches):
        import io
        import zipfile

        import pyarrow as pa

        def zipped(members):
            buf = io.BytesIO()
            with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as archive:
                for m in sorted(members, key=lambda m: m["member"]):
                    info = zipfile.ZipInfo(m["member"], date_time=(2024, 1, 1, 0, 0, 0))
                    info.compress_type = zipfile.ZIP_DEFLATED
                    archive.writestr(info, m["content"])
            return buf.getvalue()

        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("tenant_id", "home_id", "path")),
                 pa.array([zipped(m.as_py()) for m in batch.column("members")], pa.binary())],
                ["tenant_id", "home_id", "path", "content"])

    path = F.concat("tenant_id", F.lit("/"), "home_id", F.lit(".zip"))
    return bundles.select(*HK, path.alias("path"), "members").mapInArrow(
        zip_homes, "tenant_id string, home_id string, path string, content binary")


def export_bundles(homes: DataFrame, nodes: DataFrame, links: DataFrame,
                   role_assignments: DataFrame, out: str, exported_at) -> DataFrame:
    """Writes ``{tenant}/{home}.zip`` per home; returns (HK, path, bytes)."""
    zips = pack(bundle_members(homes, nodes, links, role_assignments, exported_at))
    return write_files(zips, out, extra=list(HK))


def unpack(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(archives, rejects) of every ``*.zip`` under ``root``, loose or packed:
    the path, size and members of each archive, and the errors of others."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.zip").load(root).select("path", "content"))
    packed = packed_files(spark, root, "*.zip")
    if packed is not None:
        files = files.unionByName(packed)

    # Defined here so that it is shipped to executors by value.
    def open_archives(batches):
        import hashlib
        import io
        import zipfile
        import zlib

        import pyarrow as pa

        def member(archive, info):
            """Digest of a member, read in pieces; content of documents."""
            digest, kept = hashlib.sha256(), []
            with archive.open(info) as stream:
                while piece := stream.read(1 << 20):
                    digest.update(piece)
                    if info.filename in DOCUMENTS:
                        kept.append(piece)
            return {"member": info.filename, "digest": digest.hexdigest(),
                    "content": b"".join(kept) if info.filename in DOCUMENTS else None}

        def opened(data):
            """(members, error) of an archive."""
            try:
                with zipfile.ZipFile(io.BytesIO(data)) as archive:
                    infos = [i for i in archive.infolist() if not i.is_dir()]
                    if any(i.filename.startswith("/") or ".." in i.filename.split("/") for i in infos):
                        return None, "unsafe member path"
                    return [member(archive, i) for i in infos], None
            except (zipfile.BadZipFile, zlib.error, EOFError, ValueError, RuntimeError,
                    NotImplementedError) as exc:
                return None, f"not a readable ZIP archive: {exc}"

        kind = pa.list_(pa.struct([("member", pa.string()), ("digest", pa.string()), ("content", pa.binary())]))
        for batch in batches:
            # A few archives at a time, as their members are far larger.
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                members, errors = zip(*[opened(data.as_py()) for data in part.column("content")])
                yield pa.RecordBatch.from_arrays(
                    [part.column("bundle_path"), part.column("bundle_bytes"), pa.array(members, kind),
                     pa.array(errors, pa.string())], ["bundle_path", "bundle_bytes", "members", "error"])

    archives = files.select(F.col("path").alias("bundle_path"),
                            F.octet_length("content").cast("bigint").alias("bundle_bytes"),
                            "content").mapInArrow(
        open_archives, f"bundle_path string, bundle_bytes bigint, members {MEMBERS}, error string")
    return (archives.filter("error is null and size(members) > 0").drop("error"),
            archives.filter("error is not null").select("bundle_path", "error"))


META_SCHEMA = ("bundleFormat string, smartHomeId string, aboxVersion string, "
               "exportedAt string, exportedByTier string, checksum string")
HOME_DOC_SCHEMA = ("smartHomeId string, country string, postalCode string, streetName string, "
                   "streetNumber string, name string, locality string, "
                   "creationStatus string, isDemo boolean")


def _document(member: str) -> Column:
    """Text of a named member; null without one and for bytes that are not
    UTF-8."""
    found = F.transform(F.filter("members", lambda m: m["member"] == member),
                        lambda m: F.try_validate_utf8(m["content"].cast("string")))
    return F.array_max(found)


def validate_bundles(members: DataFrame, unpack_rejects: DataFrame,
                     tier_quotas: DataFrame) -> DataFrame:
    """One row per bundle with each check and the overall verdict.

    Checks: manifest present; metadata version at least 1.2.0; home and
    graph documents parse; the IDs of metadata, manifest and home agree
    and recompute from the home's address and own suffix; the checksum
    matches; the archive fits the exporting tier's import quota.
    """
    per = members.select(
        "bundle_path", "bundle_bytes", _document("manifest.json").alias("manifest"),
        _document(BUNDLE_META).alias("meta"), _document("home.jsonld").alias("home"),
        _document("abox.json").alias("graph"), fingerprint(F.col("members")).alias("computed"))
    meta = F.from_json("meta", META_SCHEMA)
    home = F.from_json("home", HOME_DOC_SCHEMA)
    manifest_id = F.get_json_object("manifest", "$.smartHomeId")
    graph_ok = F.from_json("graph", GF.GRAPH_DOC_SCHEMA.replace(", _corrupt_record string", ""))
    quotas = (tier_quotas.filter(F.col("quota_key") == "maxImportMB")
              .select(F.col("tier").alias("q_tier"), F.col("quota").alias("max_mb")).distinct())
    v = per.select("*", meta.alias("m"), home.alias("h"), graph_ok.alias("g"))
    own_suffix = homeid.id_suffix_text(F.col("h.smartHomeId")).try_cast("int")
    recomputed = homeid.home_id(F.col("h.country"), F.col("h.postalCode"),
                                F.col("h.streetName"), F.col("h.streetNumber"), own_suffix)
    v = v.join(F.broadcast(quotas), F.col("m.exportedByTier") == F.col("q_tier"), "left")
    checks = {
        "has_manifest": F.col("manifest").isNotNull(),
        "version_ok": F.coalesce(version_array(F.col("m.aboxVersion"))
                                 >= F.array(*[F.lit(x) for x in MIN_ABOX_VERSION]), F.lit(False)),
        "documents_parse": F.col("h").isNotNull() & F.col("h.smartHomeId").isNotNull()
        & F.col("g").isNotNull(),
        "ids_agree": F.coalesce((F.col("m.smartHomeId") == manifest_id)
                                & (manifest_id == F.col("h.smartHomeId"))
                                & (recomputed == F.col("h.smartHomeId")), F.lit(False)),
        "checksum_ok": F.coalesce(F.regexp_replace("m.checksum", "^sha256:", "") == F.col("computed"),
                                  F.lit(False)),
        "size_ok": F.col("max_mb").isNull() | (F.col("max_mb") < 0)
        | (F.col("bundle_bytes") <= F.col("max_mb") * 1024 * 1024),
    }
    names = list(checks)
    verdicts = v.select(
        "bundle_path", "bundle_bytes",
        F.regexp_extract("bundle_path", r"/([^/]+)/[^/]+\.zip$", 1).alias("tenant_id"),
        F.col("h.smartHomeId").alias("home_id"),
        *[c.alias(n) for n, c in checks.items()])
    failed = F.filter(F.array(*[F.when(~F.col(n), F.lit(n)) for n in names]),
                      lambda x: x.isNotNull())
    valid = verdicts.select("*", failed.alias("failed")).withColumn(
        "valid", F.size("failed") == 0)
    broken = unpack_rejects.select(
        "bundle_path", F.lit(None).cast("bigint").alias("bundle_bytes"),
        F.regexp_extract("bundle_path", r"/([^/]+)/[^/]+\.zip$", 1).alias("tenant_id"),
        F.lit(None).cast("string").alias("home_id"),
        *[F.lit(False).alias(n) for n in names],
        F.array(F.col("error")).alias("failed"), F.lit(False).alias("valid"))
    return valid.unionByName(broken)


def imported_homes(members: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Home rows decoded from the home documents of valid bundles."""
    ok = verdicts.filter("valid").select("bundle_path", "tenant_id")
    docs = (members.select("bundle_path", _document("home.jsonld").alias("home"))
            .join(ok, "bundle_path")
            .select("bundle_path", "tenant_id",
                    F.from_json("home",
                                "`@id` string, smartHomeId string, name string, "
                                "preferredLanguage string, country string, postalCode string, "
                                "streetName string, streetNumber string, locality string, "
                                "latitude decimal(10,7), longitude decimal(10,7), "
                                "placeId string, placeIdProvider string, "
                                "geocodeVerified boolean, creationStatus string, isDemo boolean, "
                                "createdAt timestamp, updatedAt timestamp, "
                                "createdBy struct<`@id`:string>").alias("d")))
    return docs.select("bundle_path", "tenant_id", F.col("d.smartHomeId").alias("home_id"),
                       F.col("d.`@id`").alias("iri"), F.col("d.name").alias("name"),
                       F.col("d.preferredLanguage").alias("preferred_language"),
                       F.col("d.country").alias("country"),
                       F.col("d.postalCode").alias("postal_code"),
                       F.col("d.streetName").alias("street_name"),
                       F.col("d.streetNumber").alias("street_number"),
                       F.col("d.locality").alias("locality"),
                       F.col("d.latitude").alias("latitude"),
                       F.col("d.longitude").alias("longitude"),
                       F.col("d.placeId").alias("place_id"),
                       F.col("d.placeIdProvider").alias("place_id_provider"),
                       F.col("d.geocodeVerified").alias("geocode_verified"),
                       F.col("d.creationStatus").alias("creation_status"),
                       F.col("d.createdAt").alias("created_at"),
                       F.col("d.updatedAt").alias("updated_at"),
                       F.col("d.createdBy.`@id`").alias("created_by"),
                       F.coalesce(F.col("d.isDemo"), F.lit(False)).alias("is_demo"))


ROLES_SCHEMA = ("struct<`@graph`:array<struct<`@id`:string,assignedAgent:struct<`@id`:string>,"
                "assignedRole:struct<`@id`:string>,assignmentContext:struct<`@id`:string>,"
                "assignmentStatus:string,validFrom:timestamp,validTo:timestamp>>>")


def imported_graphs(members: DataFrame, loaded: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(nodes, links, role assignments) of imported homes, under their new
    IDs. ``loaded`` has ``bundle_path``, ``tenant_id``, ``incoming_home_id``
    and ``home_id``; IRIs that name the old home name the new one."""
    def documents(member: str, schema: str) -> DataFrame:
        return (members.select("bundle_path", _document(member).alias("text")).join(loaded, "bundle_path")
                .select(*HK, "incoming_home_id", F.from_json("text", schema).alias("d")))

    def moved(rows: DataFrame, *iris: str) -> DataFrame:
        return rows.withColumns({c: rewrite_iri(F.col(c), F.col("incoming_home_id"), F.col("home_id"))
                                 for c in iris}).drop("incoming_home_id")

    graph = documents("abox.json", f"struct<nodes:array<{GF.NODE_STRUCT}>,links:array<{GF.LINK_STRUCT}>>")
    nodes = moved(graph.select(*HK, "incoming_home_id", F.inline("d.nodes")), "node_id")
    links = moved(graph.select(*HK, "incoming_home_id", F.inline("d.links")), "source", "target")
    role = F.col("r")
    roles = documents("roles.jsonld", ROLES_SCHEMA).select(
        *HK, "incoming_home_id", F.explode("d.`@graph`").alias("r")).select(
        *HK, "incoming_home_id", role["@id"].alias("iri"), role["assignedAgent"]["@id"].alias("agent"),
        F.regexp_replace(role["assignedRole"]["@id"], "^(dhc:)?Role_", "").alias("role"),
        role["assignmentContext"]["@id"].alias("context"), role["assignmentStatus"].alias("status"),
        role["validFrom"].alias("valid_from"), role["validTo"].alias("valid_to"))
    return nodes, links, moved(roles, "iri", "context")
