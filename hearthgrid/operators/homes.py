"""Home documents: home records, owner assignments and listing manifests.

One clock reading (``now``) fills every timestamp of a run, as the
single-home generator does with one ``Date`` per call.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.homeid import WHITESPACE_CLASS

COGNITO_PREFIX = "urn:agent:cognito:sub:"
HOME_IRI_PREFIX = "urn:home:"
ABOX_VERSION = "1.2.0"
OWNER_ASSIGNMENT_SUFFIX = ":roleassign:owner:01"


def owner_sub(col: Column) -> Column:
    """The agent with its first ``urn:agent:cognito:sub:`` removed."""
    pos = F.instr(col, COGNITO_PREFIX)
    return F.when(pos > 0, F.overlay(col, F.lit(""), pos, F.lit(len(COGNITO_PREFIX)))) \
        .otherwise(col)


def home_name(name: Column, street: Column, number: Column, hid: Column, both: bool = True) -> Column:
    """Given name, else street and number, else the ID. With ``both``, street
    and number only count when neither is blank."""
    def trimmed(c: Column) -> Column:
        return F.nullif(F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", ""), F.lit(""))

    fallback = F.concat(trimmed(street), F.lit(" "), trimmed(number)) if both else trimmed(
        F.concat(F.coalesce(street, F.lit("")), F.lit(" "), F.coalesce(number, F.lit(""))))
    return F.coalesce(F.nullif(name, F.lit("")), fallback, hid)


def build_homes(requests: DataFrame, now: _dt.datetime, whole_address: bool = False) -> DataFrame:
    """Draft home records from keyed requests, with the generator defaults.

    ``requests`` carries an allocated ``home_id`` and the address columns;
    requests name no creator, so ``created_by`` is null. With
    ``whole_address`` a home is named after its address only when that has
    both street and number.
    """
    ts = F.lit(now).cast("timestamp")
    r = requests
    name = home_name(F.col("name") if "name" in r.columns else F.lit(None).cast("string"),
                     F.col("street_name"), F.col("street_number"), F.col("home_id"), whole_address)
    lang = (F.coalesce(F.col("preferred_language"), F.lit("en"))
            if "preferred_language" in r.columns else F.lit("en"))
    extra = ["base_id"] if "base_id" in r.columns else []
    return r.select(
        "request_id", "tenant_id", *extra, "home_id",
        F.concat(F.lit(HOME_IRI_PREFIX), F.col("home_id")).alias("iri"),
        name.alias("name"), lang.alias("preferred_language"),
        "country", "postal_code", "street_name", "street_number", "locality",
        "admin_region", "formatted_address", "latitude", "longitude",
        F.nullif(F.col("place_id"), F.lit("")).alias("place_id"),
        F.coalesce(F.col("place_id_provider"), F.lit("manual")).alias("place_id_provider"),
        F.lit(False).alias("geocode_verified"), F.lit(False).alias("is_demo"),
        F.lit("draft").alias("creation_status"),
        ts.alias("created_at"), ts.alias("updated_at"),
        F.lit(None).cast("string").alias("created_by"),
        F.lit(None).cast("string").alias("description"))


def build_owner_assignments(homes: DataFrame) -> DataFrame:
    """One active Owner assignment per home row, even with no agent."""
    return homes.select(
        "tenant_id", "home_id",
        F.concat(F.col("iri"), F.lit(OWNER_ASSIGNMENT_SUFFIX)).alias("iri"),
        F.nullif(F.col("created_by"), F.lit("")).alias("agent"),
        F.lit("Owner").alias("role"), F.col("iri").alias("context"),
        F.lit("active").alias("status"), F.col("created_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"))


def build_manifests(homes: DataFrame) -> DataFrame:
    """Listing summaries: null tier and storage, document version 1.2.0."""
    return homes.select(
        "tenant_id", "home_id", "name", "locality", "country", "latitude", "longitude",
        "is_demo", "creation_status",
        F.lit(None).cast("string").alias("tier"), F.lit(None).cast("string").alias("storage"),
        "created_at", "updated_at",
        owner_sub(F.col("created_by")).alias("owner_sub"),
        F.lit(ABOX_VERSION).alias("abox_version"))
