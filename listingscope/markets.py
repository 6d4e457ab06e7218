"""Declarative description of each market.

A market names its raw tables, the raw columns the version history tracks,
the cleaned columns of its current listings and history, and the host that is
put in front of listing paths.  Operators take a ``MarketSpec`` so each one is
written once for both markets.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw listing columns of a flattened result-page item, in landing order, with
# their Spark types.  Cars and motorcycles share one item layout; fields a
# market lacks are NULL there.
RAW_ITEM_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("creationDate", T.StringType()),
    ("title", T.StringType()),
    ("url", T.StringType()),
    ("km", T.IntegerType()),
    ("year", T.IntegerType()),
    ("cubicCapacity", T.IntegerType()),
    ("provinceIds", T.ArrayType(T.IntegerType())),
    ("mainProvince", T.StringType()),
    ("resources", T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))),
    ("fuelTypeId", T.IntegerType()),
    ("fuelType", T.StringType()),
    ("bodyTypeId", T.IntegerType()),
    ("isFinanced", T.BooleanType()),
    ("isCertified", T.BooleanType()),
    ("isProfessional", T.BooleanType()),
    ("publishedDate", T.StringType()),
    ("hasUrge", T.BooleanType()),
    ("phone", T.StringType()),
    ("environmentalLabel", T.StringType()),
    ("drivenWheelsId", T.IntegerType()),
    ("price_amount", T.DoubleType()),
    ("price_financedAmount", T.DoubleType()),
    ("price_taxTypeId", T.IntegerType()),
    ("price_hasTaxes", T.BooleanType()),
    ("location_provinceIds", T.ArrayType(T.IntegerType())),
    ("location_mainProvince", T.StringType()),
    ("location_mainProvinceId", T.IntegerType()),
    ("warranty_id", T.IntegerType()),
    ("warranty_months", T.IntegerType()),
    ("offerType_id", T.IntegerType()),
    ("offerType_literal", T.StringType()),
    ("hasStock", T.BooleanType()),
    ("warranty_literal", T.StringType()),
]
RAW_TYPES = dict(RAW_ITEM_COLUMNS)

# Nested item objects and their fields, as a result page carries them.
NESTED_ITEM_OBJECTS: dict[str, list[tuple[str, T.DataType]]] = {
    "price": [
        ("amount", T.DoubleType()),
        ("financedAmount", T.DoubleType()),
        ("taxTypeId", T.IntegerType()),
        ("hasTaxes", T.BooleanType()),
    ],
    "location": [
        ("provinceIds", T.ArrayType(T.IntegerType())),
        ("mainProvince", T.StringType()),
        ("mainProvinceId", T.IntegerType()),
    ],
    "warranty": [("id", T.IntegerType()), ("months", T.IntegerType()), ("literal", T.StringType())],
    "offerType": [("id", T.IntegerType()), ("literal", T.StringType())],
}

# Crawl bookkeeping columns that precede the listing columns in a sightings log.
LOG_COLUMNS: list[tuple[str, T.DataType]] = [
    ("crawl_id", T.LongType()),
    ("crawl_ts", T.TimestampNTZType()),
    ("page", T.IntegerType()),
    ("position", T.IntegerType()),
    ("fetched_at", T.TimestampNTZType()),
]

# Version bookkeeping columns of a stored snapshot, after the tracked columns.
SNAPSHOT_META_COLUMNS: list[tuple[str, T.DataType]] = [
    ("updated_at", T.TimestampNTZType()),
    ("valid_from", T.TimestampNTZType()),
    ("valid_to", T.TimestampNTZType()),
]

# Cleaned columns shared by current listings and histories, in order.
COMMON_CLEAN = [
    "id", "creation_date", "title", "url", "km", "year", "cubic_capacity",
    "main_province", "fuel_type", "is_financed", "is_certified",
    "is_professional", "published_date", "price",
]


@dataclass(frozen=True)
class MarketSpec:
    """Everything that differs between the two markets."""

    name: str
    sightings_table: str
    snapshot_table: str
    host: str
    log_columns: tuple[str, ...]
    tracked_columns: tuple[str, ...]
    current_extra: tuple[str, ...]
    history_extra: tuple[str, ...]
    raw_types: dict = field(default_factory=lambda: RAW_TYPES)

    @property
    def current_columns(self) -> list[str]:
        return COMMON_CLEAN + list(self.current_extra)

    @property
    def history_columns(self) -> list[str]:
        return (["scd_id"] + COMMON_CLEAN + list(self.history_extra)
                + ["updated_at", "is_current_version", "version", "valid_from", "valid_to"])

    @property
    def snapshot_columns(self) -> list[str]:
        return ["scd_id"] + list(self.tracked_columns) + [c for c, _ in SNAPSHOT_META_COLUMNS]

    def tracked_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, self.raw_types[c]) for c in self.tracked_columns])

    def snapshot_schema(self) -> T.StructType:
        fields = [T.StructField("scd_id", T.StringType())]
        fields += [T.StructField(c, self.raw_types[c]) for c in self.tracked_columns]
        fields += [T.StructField(c, t) for c, t in SNAPSHOT_META_COLUMNS]
        return T.StructType(fields)


_CAR_LOG = tuple(c for c, _ in RAW_ITEM_COLUMNS if c != "warranty_literal")
_MOTO_LOG = (
    "id", "creationDate", "title", "url", "km", "year", "cubicCapacity", "provinceIds",
    "mainProvince", "resources", "fuelTypeId", "fuelType", "bodyTypeId", "isFinanced",
    "isCertified", "isProfessional", "publishedDate", "hasUrge", "phone", "price_amount",
    "location_provinceIds", "location_mainProvince", "location_mainProvinceId",
    "warranty_literal", "offerType_id", "offerType_literal",
)

# Raw columns whose change opens a new version of a car listing.
CAR_TRACKED = (
    "id", "creationDate", "title", "url", "km", "year", "cubicCapacity", "mainProvince",
    "fuelType", "isFinanced", "isCertified", "isProfessional", "publishedDate", "hasUrge",
    "environmentalLabel", "price_amount", "price_financedAmount", "price_taxTypeId",
    "price_hasTaxes", "location_mainProvince", "warranty_id", "warranty_months",
    "offerType_literal", "hasStock",
)

# Raw columns whose change opens a new version of a motorcycle listing.
MOTO_TRACKED = (
    "id", "creationDate", "title", "url", "km", "year", "cubicCapacity", "mainProvince",
    "fuelType", "isFinanced", "isCertified", "isProfessional", "publishedDate",
    "price_amount", "location_mainProvince", "warranty_literal", "offerType_literal",
)

CARS = MarketSpec(
    name="cars",
    sightings_table="car_sightings",
    snapshot_table="car_snapshot",
    host="www.cars.example",
    log_columns=_CAR_LOG,
    tracked_columns=CAR_TRACKED,
    current_extra=("financed_price", "price_has_taxes", "warranty_months", "offer_type",
                   "has_stock", "environmental_label", "resources"),
    history_extra=("financed_price", "price_has_taxes", "warranty_months", "offer_type",
                   "has_stock"),
)

MOTORCYCLES = MarketSpec(
    name="motorcycles",
    sightings_table="moto_sightings",
    snapshot_table="moto_snapshot",
    host="www.motorcycles.example",
    log_columns=_MOTO_LOG,
    tracked_columns=MOTO_TRACKED,
    current_extra=("warranty", "offer_type", "resources"),
    history_extra=("warranty", "offer_type"),
)

MARKETS = {"cars": CARS, "motorcycles": MOTORCYCLES}


def market_spec(market: str | MarketSpec) -> MarketSpec:
    """Look a market up by name; an unknown name is an error, never a default."""
    if isinstance(market, MarketSpec):
        return market
    try:
        return MARKETS[market]
    except KeyError:
        raise ValueError(f"unknown market {market!r}; expected one of {sorted(MARKETS)}") from None
