"""Column helpers shared by the operators: rounding, status text, IDs and payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: str | Column) -> Column:
    """Round half away from zero to two places (``2.675`` gives ``2.68``)."""
    return F.round(col_of(c).cast("double"), 2)


def status_is(c: str | Column, *values: str) -> Column:
    """Status comparison that ignores case and surrounding blanks."""
    return F.lower(F.trim(col_of(c))).isin(*[v.lower() for v in values])


def safe_ratio(num: str | Column, den: str | Column, default: float | None = 0.0) -> Column:
    """``num / den`` as a double, or ``default`` when the denominator is 0 or NULL."""
    ratio = F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(default))


def stable_id(prefix: str, *parts: str | Column) -> Column:
    """Deterministic record ID: ``prefix`` plus 32 hex digits of SHA-256 of the natural key.

    Reruns of a job produce the same IDs, so a rewrite replaces rather than
    duplicates.  32 hex digits keep collisions negligible at billions of rows.
    """
    key = F.concat_ws("|", *[F.coalesce(col_of(p).cast("string"), F.lit("␀")) for p in parts])
    return F.concat(F.lit(prefix), F.substring(F.sha2(key, 256), 1, 32))


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_lit(value: str | dt.date) -> Column:
    return F.lit(as_date(value))


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal without time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.to_timestamp_ntz(F.lit(text))


# Payload fields read from a decision's JSON text.  Every field is read as text
# (a JSON number comes back as its literal) and converted afterwards, so one
# field of an unexpected type does not blank out the others.
PAYLOAD_SCHEMA = (
    "product_id string, supplier_id string, quantity string, unit_price string, total_value string, "
    "source_warehouse string, source_warehouse_id string, destination_warehouse string, "
    "destination_warehouse_id string, factors map<string,string>"
)


def readable_name(c: Column) -> Column:
    """``source_inventory`` becomes ``Source Inventory``."""
    return F.initcap(F.regexp_replace(c, "_", " "))


def _factors(raw: Column) -> Column:
    """Numeric factors under their readable names; of names that read alike the first counts."""
    named = F.transform(F.map_entries(raw), lambda e: F.struct(readable_name(e["key"]).alias("name"), e["value"].try_cast("double").alias("value")))
    names = F.array_distinct(F.transform(named, lambda e: e["name"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.filter(named, lambda e: e["name"] == n)[0]["value"]))


def payload_fields(data: str | Column) -> dict[str, Column]:
    """Typed fields of a decision payload, with defaults for missing or unreadable values.

    ``parsed`` is true only for a complete JSON object.  Text fields default to
    ``'N/A'``, numbers to 0 and factors to an empty map.
    """
    text = col_of(data)
    parsed = F.json_object_keys(text).isNotNull()
    p = F.when(parsed, F.from_json(text, PAYLOAD_SCHEMA))
    na = F.lit("N/A")
    empty = F.create_map().cast("map<string,double>")
    return {
        "parsed": parsed,
        "product_id": F.coalesce(p["product_id"], na),
        "quantity": F.coalesce(p["quantity"].try_cast("double").try_cast("bigint"), F.lit(0).cast("bigint")),
        "source_warehouse": F.coalesce(p["source_warehouse"], na),
        "destination_warehouse": F.coalesce(p["destination_warehouse"], na),
        "source_warehouse_id": F.coalesce(p["source_warehouse_id"], na),
        "destination_warehouse_id": F.coalesce(p["destination_warehouse_id"], na),
        "supplier_id": F.coalesce(p["supplier_id"], na),
        "unit_price": F.coalesce(p["unit_price"].try_cast("double"), F.lit(0.0)),
        "total_value": F.coalesce(p["total_value"].try_cast("double"), F.lit(0.0)),
        "factors": F.coalesce(_factors(p["factors"]), empty),
    }
