"""Record-shape operations: provenance, field projection, key renaming, unions and order.

Records are flat string structs.  These helpers give a DataFrame the exact
field list an export or a history file expects, merge record generations
whose fields differ, and put rows in the order a capture run produced them.
All of them are plain projections and unions, so they stay inside whole-stage
code generation and add no shuffle (except the explicit sort and ``distinct``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.functions.columns import camel_case, iso_timestamp

# Arrival order of rows within a registry: search, then page, then row.
ARRIVAL_ORDER = ["run_id", "search_key", "page_no", "row_pos"]

# Field aliases of the twelve-column profile CSV preset (older export layout):
# its name, city and state columns hold the card's fullName, city and state.
PROFILE_CSV12_ALIASES = {"licenseeName": "fullName", "cityDetail": "city", "stateDetail": "state"}


def with_provenance(df: DataFrame, page_url: str = "url", captured_at: str = "captured_at") -> DataFrame:
    """Add ``sourceUrl`` (the registry), ``currentPageUrl`` and ``scrapedAt`` (UTC ISO text)."""
    return (df.withColumn("sourceUrl", F.col("source"))
            .withColumn("currentPageUrl", F.col(page_url))
            .withColumn("scrapedAt", iso_timestamp(F.col(captured_at))))


def project_fields(df: DataFrame, fields: list, aliases: dict | None = None) -> DataFrame:
    """Exactly ``fields``, in order.  Extra columns are dropped; a field that is
    absent (and has no alias to an existing column) comes out as a null string."""
    aliases = aliases or {}
    present = set(df.columns)
    cols = []
    for f in fields:
        src = f if f in present else aliases.get(f)
        cols.append(F.col(src).alias(f) if src in present else F.lit(None).cast("string").alias(f))
    return df.select(*cols)


def _camel_name(name: str) -> str:
    """Python twin of ``camel_case`` for column names (schema metadata, not data)."""
    out, i = [], 0
    while i < len(name):
        if name[i] == "_" and i + 1 < len(name) and "a" <= name[i + 1] <= "z":
            out.append(name[i + 1].upper())
            i += 2
        else:
            out.append(name[i])
            i += 1
    return "".join(out)


def camel_case_keys(df: DataFrame, map_col: str | None = None) -> DataFrame:
    """Camel-case the top-level column names, or the keys of map column ``map_col``.

    When two names collide after conversion, the last one's value is kept at
    the first one's position, as an object literal's repeated key behaves.
    """
    if map_col is None:
        order, last = [], {}
        for c in df.columns:
            k = _camel_name(c)
            if k not in last:
                order.append(k)
            last[k] = c
        return df.select(*[F.col(f"`{last[k]}`").alias(k) for k in order])
    entries = F.transform(F.map_entries(F.col(map_col)),
                          lambda e: F.struct(camel_case(e["key"]).alias("k"), e["value"].alias("v")))
    firsts = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, 1, i), lambda p: p["k"] == e["k"]))
    merged = F.transform(firsts, lambda e: F.struct(
        e["k"].alias("key"), F.element_at(F.filter(entries, lambda x: x["k"] == e["k"]), -1)["v"].alias("value")))
    return df.withColumn(map_col, F.map_from_entries(merged))


def union_seen(*key_frames: DataFrame, key: list | None = None) -> DataFrame:
    """Distinct union of key tables (history, progress and newly accepted keys)."""
    key = key or ["source", "licenseNumber"]
    out = None
    for kf in key_frames:
        part = kf.select(*key)
        out = part if out is None else out.unionByName(part)
    return out.where(F.col(key[-1]).isNotNull() & (F.col(key[-1]) != "")).distinct()


def append_records(history: DataFrame, new: DataFrame) -> DataFrame:
    """Union-all of stored and new records even when their fields differ."""
    return history.unionByName(new, allowMissingColumns=True)


def in_arrival_order(df: DataFrame, order: list | None = None, within_partitions: bool = False) -> DataFrame:
    """Rows in capture order (search, page, row) within each registry.

    ``within_partitions`` sorts each partition only (no shuffle), which is what
    file exports need; otherwise the result is globally ordered.
    """
    cols: list[Column | str] = ["source", *(order or ARRIVAL_ORDER)]
    return df.sortWithinPartitions(*cols) if within_partitions else df.orderBy(*cols)
