"""Column expressions that turn raw listing values into cleaned ones.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listingscope.markets import MarketSpec

# ISO 8601 date-time: date, 'T', time with optional fraction, optional zone
# designator 'Z' or a +hh:mm / -hh:mm offset.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

# The open end of a validity interval, written in place of NULL in histories.
DISTANT_FUTURE = "2040-01-01 00:00:00"


def iso_instant(text: Column | str) -> Column:
    """Parse ISO 8601 text to a UTC ``timestamp_ntz``; NULL when unreadable.

    The offset is applied explicitly (local time minus offset), so the result
    is the same in every session time zone.  Text without a zone is UTC.
    """
    s = F.col(text) if isinstance(text, str) else text
    ok = s.rlike(ISO_DATETIME_PATTERN)
    local = F.regexp_replace(s, r"(Z|[+-]\d{2}:\d{2})$", "").try_cast("timestamp_ntz")
    offset = F.regexp_extract(s, r"([+-])(\d{2}):(\d{2})$", 0)
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.when(
        offset == "", F.lit(0)
    ).otherwise(
        sign * (F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int"))
    )
    shifted = local - F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.lit(0))
    return F.when(ok, shifted)


def is_iso_datetime(text: Column | str) -> Column:
    """True when the text is a readable ISO 8601 date-time."""
    s = F.col(text) if isinstance(text, str) else text
    return F.coalesce(iso_instant(s).isNotNull(), F.lit(False))


def with_host(path: Column | str, host: str) -> Column:
    """Host text followed by the listing path; NULL path stays NULL."""
    p = F.col(path) if isinstance(path, str) else path
    return F.concat(F.lit(host), p)


def clean_expressions(market: MarketSpec, host: str | None = None) -> dict[str, Column]:
    """Cleaned column name -> expression over the raw columns."""
    h = market.host if host is None else host
    return {
        "id": F.col("id"),
        "creation_date": iso_instant("creationDate"),
        "title": F.col("title"),
        "url": with_host("url", h),
        "km": F.coalesce(F.col("km"), F.lit(0)).cast("int"),
        "year": F.col("year").cast("int"),
        "cubic_capacity": F.col("cubicCapacity").cast("int"),
        "main_province": F.col("location_mainProvince"),
        "fuel_type": F.col("fuelType"),
        "is_financed": F.col("isFinanced").cast("boolean"),
        "is_certified": F.col("isCertified").cast("boolean"),
        "is_professional": F.col("isProfessional").cast("boolean"),
        "published_date": iso_instant("publishedDate"),
        "price": F.col("price_amount").cast("double"),
        "financed_price": F.col("price_financedAmount").cast("double") if "price_financedAmount" in market.tracked_columns else None,
        "price_has_taxes": F.col("price_hasTaxes").cast("boolean") if "price_hasTaxes" in market.tracked_columns else None,
        "warranty_months": F.col("warranty_months").cast("int") if "warranty_months" in market.tracked_columns else None,
        "warranty": F.col("warranty_literal") if "warranty_literal" in market.tracked_columns else None,
        "offer_type": F.col("offerType_literal"),
        "has_stock": F.col("hasStock").cast("boolean") if "hasStock" in market.tracked_columns else None,
        "environmental_label": F.col("environmentalLabel") if "environmentalLabel" in market.tracked_columns else None,
        "resources": F.col("resources"),
    }


def clean_columns(market: MarketSpec, names: list[str], host: str | None = None) -> list[Column]:
    """The named cleaned columns, aliased, in the given order."""
    exprs = clean_expressions(market, host)
    out = []
    for n in names:
        e = exprs.get(n)
        if e is None:
            raise ValueError(f"{n!r} is not a cleaned column of market {market.name}")
        out.append(e.alias(n))
    return out
