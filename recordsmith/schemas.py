"""Fixed input schemas and output field orders.

Record fields are all strings: license numbers keep their leading zeros and
dates stay as the registry printed them.  Field order is output order.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

CAPTURES = StructType([
    StructField("source", StringType()),
    StructField("run_id", LongType()),
    StructField("search_key", StringType()),
    StructField("page_no", LongType()),
    StructField("kind", StringType()),
    StructField("row_idx", LongType()),
    StructField("url", StringType()),
    StructField("html", StringType()),
    StructField("captured_at", TimestampType()),
    StructField("arrived_at", TimestampType()),
])

REGISTRIES = StructType([
    StructField("source", StringType()),
    StructField("layout", StringType()),
    StructField("start_url", StringType()),
    StructField("professions", ArrayType(StringType())),
    StructField("search_keys", ArrayType(StringType())),
    StructField("page_size", IntegerType()),
])

FILE_LINES = StructType([
    StructField("file_path", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

PROGRESS_DOCS = StructType([
    StructField("file_path", StringType()),
    StructField("source", StringType()),
    StructField("search_key", StringType()),
    StructField("saved_at", TimestampType()),
    StructField("doc", StringType()),
])

# A capture is identified by its page key, kind and detail row.
PAGE_KEY = ["source", "run_id", "search_key", "page_no"]
SEARCH_KEY = ["source", "run_id", "search_key"]
CAPTURE_KEY = PAGE_KEY + ["kind", "row_idx"]

# Listing record (result grid), output order.
LISTING = ["fullName", "profileUrl", "licenseNumber", "profession", "licenseType",
           "licenseStatus", "city", "state", "sourceUrl", "currentPageUrl", "scrapedAt"]
# Listing CSV export column order.
LISTING_CSV = ["fullName", "licenseNumber", "profession", "licenseType", "licenseStatus",
               "city", "state", "profileUrl", "sourceUrl", "currentPageUrl", "scrapedAt"]
# Profile record (detail card), output order.
PROFILE = ["fullName", "licenseNumber", "professionName", "expirationDate", "originalIssueDate",
           "currentDisciplineStatus", "previousDisciplinaryActions", "profileLocation", "city",
           "state", "postalCode", "county", "sourceUrl", "currentPageUrl", "scrapedAt"]
# Twelve-column profile CSV preset (older export layout).
PROFILE_CSV12 = ["licenseeName", "licenseNumber", "professionName", "cityDetail", "stateDetail",
                 "postalCode", "county", "expirationDate", "originalIssueDate",
                 "currentDisciplineStatus", "previousDisciplinaryActions", "scrapedAt"]
# Seven-cell compact grid record.
COMPACT = ["fullName", "licenseNumber", "licenseType", "licenseStatus", "profileLocation",
           "profession"]

# Every field a stored history line may carry, across record generations.
HISTORY_FIELDS = ["fullName", "licenseeName", "licenseNumber", "profession", "professionName",
                  "licenseType", "licenseStatus", "city", "state", "postalCode", "county",
                  "expirationDate", "originalIssueDate", "currentDisciplineStatus",
                  "previousDisciplinaryActions", "profileLocation", "profileUrl", "sourceUrl",
                  "currentPageUrl", "scrapedAt"]

# Card labels, in PROFILE field order; each maps to the field it fills.
PROFILE_LABEL_FIELDS = [
    ("Licensee Name", "fullName"),
    ("Profession Name", "professionName"),
    ("License Number", "licenseNumber"),
    ("Expiration Date", "expirationDate"),
    ("Original Issue Date", "originalIssueDate"),
    ("Current Discipline Status", "currentDisciplineStatus"),
    ("Previous Disciplinary Actions", "previousDisciplinaryActions"),
    ("City", "city"),
    ("State", "state"),
    ("Postal Code", "postalCode"),
    ("County", "county"),
]
