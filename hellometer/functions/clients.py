"""Client attributes derived from a handshake: driver family, version, project id and fingerprint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# (driver name substring, family) pairs. The first match wins.
DRIVER_FAMILY_PATTERNS = (
    ("scala", "scala"),
    ("kafka", "kafka"),
    ("spark", "spark"),
    ("java", "java"),
    ("nodejs|Mongoose", "nodejs | Mongoose"),
    ("nodejs", "nodejs"),
)

# Fingerprint of the client to exclude: driver name substring, driver version prefixes and OS version prefix.
FINGERPRINT_DRIVER = "java"
FINGERPRINT_VERSIONS = ("018", "019")
FINGERPRINT_OS_VERSION = "3T"

FINGERPRINT_MODES = ("all", "any")

PROJECT_ID_PATTERN = r"\A[0-9a-fA-F]{24}\z"
VERSION_PATTERN = r"^v?(0|[1-9][0-9]{0,8})\.([0-9]{1,9})\.([0-9]{1,9})"


def driver_family(column: str = "d") -> Column:
    """Map a driver name to its reporting family, falling back to the name itself if no pattern matches."""
    branches = " ".join(
        f"WHEN contains({column}, '{pattern}') THEN '{family}'"
        for pattern, family in DRIVER_FAMILY_PATTERNS
    )
    return expr(f"CASE {branches} ELSE {column} END")


def is_project_id(column: str = "gid") -> Column:
    """Check whether the value is exactly 24 hex digits (case-insensitive). Null input returns null."""
    return col(column).rlike(PROJECT_ID_PATTERN)


def parse_version(column: str = "dv") -> Column:
    """Parse a version into a numerically sortable [major, minor, patch] array, or null if it doesn't match."""
    version_sql = f"regexp_substr({column}, r'{VERSION_PATTERN}')"
    return expr(f"CAST(split(replace({version_sql}, 'v'), r'\\.') AS array<int>)")


def format_version(column: str) -> Column:
    """Format a version array as a dot-separated string."""
    return expr(f"array_join(CAST({column} AS array<string>), '.')")


def match_fingerprint(mode: str = "all") -> Column:
    """Check whether a handshake matches the excluded client's fingerprint. The result is never null.

    Mode 'all' requires the driver version to start with every listed prefix, which is impossible, so it
    excludes nothing. Published monthly figures use this mode. Mode 'any' requires just one prefix to match.
    """
    if mode not in FINGERPRINT_MODES:
        raise ValueError(
            f"fingerprint mode must be one of {FINGERPRINT_MODES}, not {mode!r}"
        )
    operator = " AND " if mode == "all" else " OR "
    version_condition = operator.join(
        f"startswith(dv, '{prefix}')" for prefix in FINGERPRINT_VERSIONS
    )
    client_condition = f"startswith(osv, '{FINGERPRINT_OS_VERSION}') AND contains(d, '{FINGERPRINT_DRIVER}')"
    return expr(f"({client_condition} AND ({version_condition})) IS TRUE")
