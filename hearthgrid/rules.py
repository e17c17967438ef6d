"""Rule and vocabulary data: norm profiles, bounds, limits, tiers, views.

These are vocabulary-sized constants (tens of rows), so they become
local relations that Catalyst broadcasts; thresholds live here as rows,
never as constants inside the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Norm profiles in manifest order: (norm_id, country, required norms).
PROFILES = [
    ("nfc14100", "FR", []),
    ("nfc15100", "FR", ["nfc14100"]),
    ("din-vde-0100", "DE", []),
    ("arei-rgie", "BE", []),
    ("bs7671", "GB", []),
]

# The version of the rule format this engine evaluates.
ENGINE_RULES_MAJOR = 2


@dataclass(frozen=True)
class RuleSet:
    """A released set of norm bounds and defaults."""

    version: str
    # (norm_id, circuit_type, path, bound_kind, bound)
    bounds: list = field(default_factory=list)
    # (norm_id, circuit_type, rated_current, cross_section, wiring)
    defaults: list = field(default_factory=list)

    @property
    def major(self) -> int:
        return int(self.version.split(".")[0])


# Rule set v2 shape bounds: inclusive maxima and minima per norm and type.
V2_BOUNDS = [
    ("nfc15100", "Lighting", "maxPoints", "max", "8"),
    ("nfc15100", "Lighting", "ratedCurrent", "max", "10"),
    ("nfc15100", "Lighting", "crossSection", "min", "1.5"),
    ("nfc15100", "Socket", "maxPoints", "max", "8"),
    ("nfc15100", "Socket", "ratedCurrent", "max", "16"),
    ("nfc15100", "Socket", "crossSection", "min", "1.5"),
    ("din-vde-0100", "Lighting", "ratedCurrent", "max", "10"),
    ("din-vde-0100", "Lighting", "crossSection", "min", "1.5"),
]

# Rule set v2 defaults for new designs: amperes, mm², wiring.
V2_DEFAULTS = [
    ("nfc15100", "Lighting", "10", "1.5", "3G1.5"),
    ("nfc15100", "Socket", "16", "1.5", "3G1.5"),
    ("din-vde-0100", "Lighting", "10", "1.5", "NYM 3x1.5"),
]

RULES_V2 = RuleSet("2.0.0", V2_BOUNDS, V2_DEFAULTS)

# A later release: French socket circuits may take 20 A and 12 points.
RULES_V2_1 = RuleSet(
    "2.1.0",
    [b for b in V2_BOUNDS if not (b[0] == "nfc15100" and b[1] == "Socket"
                                  and b[2] in ("maxPoints", "ratedCurrent"))]
    + [("nfc15100", "Socket", "maxPoints", "max", "12"),
       ("nfc15100", "Socket", "ratedCurrent", "max", "20")],
    V2_DEFAULTS,
)

# The columns each shape path reads.
PATH_COLUMNS = {
    "maxPoints": "max_points",
    "ratedCurrent": "rated_current",
    "crossSection": "cross_section",
}

# Conditional shapes: (norm_id, country, class, conditions, path, bound_kind,
# inclusive bound). They cover any class of the vocabulary.
SHAPES = [
    ("nfc15100", "FR", "Circuit", {"circuitType": "Lighting"}, "maxPoints", "max", "8"),
    ("nfc15100", "FR", "Circuit", {"circuitType": "Lighting"}, "crossSection", "min", "1.5"),
    ("nfc15100", "FR", "Circuit", {"circuitType": "Lighting"}, "ratedCurrent", "max", "10"),
    ("nfc15100", "FR", "Circuit", {"circuitType": "Socket"}, "maxPoints", "max", "8"),
    ("nfc15100", "FR", "Circuit", {"circuitType": "Socket"}, "crossSection", "min", "1.5"),
    ("nfc15100", "FR", "Circuit", {"circuitType": "Socket"}, "ratedCurrent", "max", "16"),
    ("din-vde-0100", "DE", "Circuit", {"circuitType": "Lighting"}, "crossSection", "min", "1.5"),
    ("din-vde-0100", "DE", "Circuit", {"circuitType": "Lighting"}, "ratedCurrent", "max", "10"),
    ("site-rules", "FR", "Space", {}, "surface", "min", "9"),
    ("site-rules", "FR", "Equipment", {}, "powerRating", "max", "3500"),
]

# Link predicates of the released vocabulary: (predicate, domain, range).
RELEASED_PROPERTIES = [
    ("contains", None, None),
    ("owns", None, None),
    ("hasCircuit", "DistributionBoard", "Circuit"),
    ("hasProtection", "Circuit", "ProtectionDevice"),
    ("feedsEquipment", "Circuit", "Equipment"),
]
# Those that the next release adds.
ADDED_PROPERTIES = [("feeds", None, None), ("locatedIn", None, "Space")]
# Design views of link predicates; others have none.
PROPERTY_VIEWS = {"feeds": "electrical", "locatedIn": "electrical"}
# Norms that govern a class.
GOVERNING_NORMS = {
    "Meter": ["nfc14100"], "Disconnect": ["nfc14100"], "Delivery": ["nfc14100"],
    "Circuit": ["din-vde-0100", "nfc15100"], "DistributionBoard": ["nfc15100"],
    "TechnicalSpace": ["nfc15100"],
}

# The eight circuit types of the v2 vocabulary.
CIRCUIT_TYPES = ["Lighting", "Socket", "DedicatedAppliance", "WaterHeater", "Cooking",
                 "Heating", "FloorHeating", "IRVE"]

# Rule set v1 (NF C 15-100 module): point limits by subclass.
V1_POINTS_BY_CLASS = {
    "CircuitLighting": 8,
    "CircuitSocket16A": 8,
    "CircuitSocket20A": 12,
    "CircuitKitchenSocket": 6,
}
# Subclasses with no point limit; every other subclass has one point.
V1_POINTS_UNLIMITED = ["CircuitWallEmitters3500W"]
V1_POINTS_DEDICATED = 1
# Point limits of the generic Circuit class by circuit type.
V1_POINTS_BY_TYPE = {"Lighting": 8, "Socket": 8, "DedicatedAppliance": 1}

# Rule set v1: allowed breaker ratings (A) of the generic class by type.
V1_AMPS_BY_TYPE = {"Lighting": [10], "Socket": [16], "DedicatedAppliance": [20, 32]}
# Allowed breaker ratings by subclass; these override the type rule.
V1_AMPS_BY_CLASS = {
    "CircuitLighting": [16],
    "CircuitSocket16A": [16],
    "CircuitSocket20A": [20],
    "CircuitSpecializedAppliance": [20],
    "CircuitWaterHeater": [20],
    "CircuitCookingSinglePhase": [32],
    "CircuitCookingThreePhase": [20],
    "CircuitWallEmitters4500W": [20],
    "CircuitFloorHeating3400W": [25],
    "CircuitIRVESinglePhase": [40],
}

# Rule set v1: minimum wire section (mm²) by subclass.
V1_SECTION_BY_CLASS = {
    "CircuitLighting": "1.5",
    "CircuitSocket16A": "1.5",
    "CircuitSocket20A": "2.5",
    "CircuitSpecializedAppliance": "2.5",
    "CircuitWaterHeater": "2.5",
    "CircuitCookingSinglePhase": "6",
    "CircuitCookingThreePhase": "2.5",
}
# Minimum section of the generic class by breaker rating (A).
V1_SECTION_BY_AMPS = {"10": "1.5", "16": "2.5", "20": "2.5", "32": "6"}

# v1 subclass name prefixes and the v2 circuit type they migrate to.
V1_CLASS_PREFIX_TO_TYPE = [
    ("CircuitLighting", "Lighting"),
    ("CircuitSocket", "Socket"),
    ("CircuitKitchenSocket", "Socket"),
    ("CircuitSpecializedAppliance", "DedicatedAppliance"),
    ("CircuitWaterHeater", "WaterHeater"),
    ("CircuitCooking", "Cooking"),
    ("CircuitWallEmitters", "Heating"),
    ("CircuitFloorHeating", "FloorHeating"),
    ("CircuitIRVE", "IRVE"),
]
V1_GOVERNING_NORM = "nfc15100"

# Direct superclass of each class. Any other class starting with
# "Circuit" is a subclass of Circuit.
CLASS_PARENT = {
    "GTL": "TechnicalSpace",
    "TechnicalSpace": "Space",
    "RCD": "ProtectionDevice",
    "Light": "Equipment", "Switch": "Equipment", "Dimmer": "Equipment",
    "Socket": "Equipment", "SmartPlug": "Equipment", "Heater": "Equipment",
    "FloorHeater": "Equipment", "WaterHeater": "Equipment", "Oven": "Equipment",
    "Hob": "Equipment", "Dishwasher": "Equipment", "WashingMachine": "Equipment",
    "Dryer": "Equipment", "EVCharger": "Equipment",
    "PresenceSensor": "Sensor", "Thermostat": "Sensor",
    "Sensor": "Equipment",
}
CIRCUIT_ROOT = "Circuit"


def strict_ancestors(cls: str) -> list[tuple[str, int]]:
    """(ancestor, depth) pairs of a class, nearest first, excluding itself."""
    out, depth, cur = [], 0, cls
    seen = {cls}
    while True:
        if cur in CLASS_PARENT:
            parent = CLASS_PARENT[cur]
        elif cur != CIRCUIT_ROOT and cur.startswith(CIRCUIT_ROOT):
            parent = CIRCUIT_ROOT
        else:
            return out
        if parent in seen:
            return out
        depth += 1
        out.append((parent, depth))
        seen.add(parent)
        cur = parent


# Allowed parent classes, most specific class first.
ALLOWED_PARENTS = [
    ("GTL", ["Floor", "Area", "Space"]),
    ("TechnicalSpace", ["Floor", "Area", "Space"]),
    ("Space", ["Floor", "Area"]),
    ("Area", ["RealEstate"]),
    ("Equipment", ["Space", "Circuit"]),
    ("ProtectionDevice", ["Circuit"]),
    ("Circuit", ["DistributionBoard"]),
]

# The supply chain NF C 14-100 requires, in order.
DELIVERY_CHAIN = ["Delivery", "Meter", "Disconnect", "DistributionBoard"]

# Plan tiers in ascending order, and the group that grants each.
TIERS = ["guest", "welcome", "standard", "professional"]
TIER_GROUPS = {"welcome": "grp-welcome", "standard": "grp-standard",
               "professional": "grp-professional"}
ADMIN_GROUP = "grp-admins"
MODELER_GROUP = "grp-modelers"

# Design views in their fixed display order.
VIEW_ORDER = ["spatial", "building", "electrical", "lighting", "hvac", "plumbing",
              "network", "automation", "equipment"]
# Views whose capability is not named "design." + view.
VIEW_CAPABILITY_OVERRIDES = {"heating": "design.hvac"}

# Countries the address provider covers.
GEOCODED_COUNTRIES = ["FR", "DE", "BE", "CH", "GB"]

# Retired vehicle classes folded into ElectricVehicle, with their type.
RETIRED_VEHICLE_CLASSES = {
    "ElectricCar": "car",
    "ElectricBicycle": "bicycle",
    "ElectricScooter": "scooter",
}
VEHICLE_CLASS = "ElectricVehicle"


def norm_closure() -> list[tuple[str, str]]:
    """(norm_id, implied norm_id) pairs: reflexive and transitive ``requires``."""
    requires = {n: list(r) for n, _, r in PROFILES}
    pairs = []
    for norm in requires:
        seen, stack = {norm}, [norm]
        while stack:
            for nxt in requires.get(stack.pop(), []):
                if nxt not in seen:
                    seen.add(nxt)
                    stack.append(nxt)
        pairs.extend((norm, implied) for implied in sorted(seen))
    return pairs


def shapes_df(spark: SparkSession, shapes: list = SHAPES) -> DataFrame:
    """``shapes`` as a table; its numbers are exact decimals."""
    text = spark.createDataFrame(shapes, "norm_id string, country string, class string, "
                                         "conditions map<string,string>, path string, bound_kind string, "
                                         "bound string")
    return text.withColumn("bound", text["bound"].cast("decimal(18,6)"))


def profiles_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(n, c) for n, c, _ in PROFILES], "norm_id string, country string")


def norm_closure_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(norm_closure(), "norm_id string, implied string")


def bounds_df(spark: SparkSession, rules: RuleSet = RULES_V2) -> DataFrame:
    rows = [(n, t, p, k, b) for n, t, p, k, b in rules.bounds]
    return spark.createDataFrame(rows, "norm_id string, circuit_type string, path string, "
                                       "bound_kind string, bound_text string") \
        .selectExpr("norm_id", "circuit_type", "path", "bound_kind",
                    "cast(bound_text as decimal(18,6)) as bound")


def defaults_df(spark: SparkSession, rules: RuleSet = RULES_V2) -> DataFrame:
    priority = {n: i for i, (n, _, _) in enumerate(PROFILES)}
    rows = [(n, t, a, s, w, priority.get(n, len(PROFILES))) for n, t, a, s, w in rules.defaults]
    return spark.createDataFrame(
        rows, "norm_id string, circuit_type string, a string, s string, "
              "default_wiring string, priority int") \
        .selectExpr("norm_id", "circuit_type",
                    "cast(a as decimal(18,6)) as default_current",
                    "cast(s as decimal(18,6)) as default_section",
                    "default_wiring", "priority")


def check_rules_version(rules: RuleSet) -> None:
    """Refuse a rule set whose major version this engine does not evaluate."""
    if rules.major != ENGINE_RULES_MAJOR:
        raise ValueError(
            f"rule set {rules.version} has major version {rules.major}; "
            f"this engine evaluates major version {ENGINE_RULES_MAJOR}")


def sql_values(rows, names: list[str]) -> str:
    """A ``(VALUES ...) AS t(names)`` clause for SQL over literal rows."""
    def lit(v):
        if v is None:
            return "NULL"
        if isinstance(v, (int, float)):
            return str(v)
        return "'" + str(v).replace("'", "''") + "'"
    body = ", ".join("(" + ", ".join(lit(v) for v in row) + ")" for row in rows)
    return f"(VALUES {body}) AS t({', '.join(names)})"
