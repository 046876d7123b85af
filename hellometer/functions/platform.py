"""Parse the language version, framework and JVM provider from the free-text platform column ``p``.

Each driver formats the string in its own style. A style defines a match condition and one SQL expression per
output column, so a string that doesn't match populates none of the columns rather than being partially
parsed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

PARSED_COLUMNS = (
    "lver",
    "lver_java",
    "lver_scala",
    "fr",
    "fr_name",
    "fr_version",
    "prov",
)

# The release tag of a Python version, as in "3.7.3.final.0".
_RELEASE_TAG_PATTERN = r"\.(final|candidate)\.[0-9]"
# A sequence of words such as ".NET Core ". Possessive quantifiers prevent a stack overflow on very long input.
_WORDS_PATTERN = r"[^\n]?(?:[a-zA-Z]++ )++"


class PlatformStyle(NamedTuple):
    columns: dict[str, str]
    fits: str = "true"


def _has_split_part_sql(separator: str, index: int, expr: str = "p") -> str:
    return f"substring_index({expr}, '{separator}', {index}) != {expr}"


def _split_part_sql(separator: str, index: int, expr: str = "p") -> str:
    """Build SQL to extract the part at a zero-based index, which must exist. Much cheaper than ``split``."""
    return f"substring_index(substring_index({expr}, '{separator}', {index + 1}), '{separator}', -1)"


_SLASH_DELIMITED_SQL = "replace(p, '|', '/')"
_HAS_FRAMEWORK_SQL = "contains(p, 'mongoid')"

PLATFORM_STYLES = {
    # Java/Some Vendor/11.0.7+4
    "java": PlatformStyle(
        {"prov": _split_part_sql("/", 1), "lver": _split_part_sql("/", 2)},
        fits=_has_split_part_sql("/", 2),
    ),
    # Java/Some Vendor/11.0.7+4|Scala/2.13.1
    "scala": PlatformStyle(
        {
            "prov": _split_part_sql("/", 1),
            "lver_java": _split_part_sql("/", 2, _SLASH_DELIMITED_SQL),
            "lver_scala": _split_part_sql("/", 4, _SLASH_DELIMITED_SQL),
        },
        fits=f"contains(p, '/') AND {_has_split_part_sql('/', 4, _SLASH_DELIMITED_SQL)}",
    ),
    # CPython 3.8.0.final.0|Tornado 5.1.1
    "python": PlatformStyle(
        {
            "lver": f"replace(regexp_replace({_split_part_sql('|', 0)}, r'{_RELEASE_TAG_PATTERN}', ''), ' ')",
            "fr": f"if(contains(p, '|'), replace({_split_part_sql('|', 1)}, ' '), NULL)",
        }
    ),
    # Node.js v12.16.1, LE
    "node": PlatformStyle({"lver": _split_part_sql(",", 0, "replace(p, 'Node.js v')")}),
    # 2.6.5, x86_64-linux   or   mongoid-7.0.5, 2.6.5, x86_64-linux
    "ruby": PlatformStyle(
        {
            "lver": f"if({_HAS_FRAMEWORK_SQL}, {_split_part_sql(',', 1)}, {_split_part_sql(',', 0)})",
            "fr": f"if({_HAS_FRAMEWORK_SQL}, {_split_part_sql(',', 0)}, NULL)",
        },
        fits=f"contains(p, ',') OR NOT {_HAS_FRAMEWORK_SQL}",
    ),
    # go1.14.2
    "go": PlatformStyle({"lver": "replace(p, 'go')"}),
    # Perl v5.30.0 x86_64-linux
    "perl": PlatformStyle(
        {"lver": f"replace({_split_part_sql(' ', 1)}, 'v')"}, fits="contains(p, ' ')"
    ),
    # .NET Core 3.1.3
    "csharp": PlatformStyle(
        {
            "fr_name": f"rtrim(regexp_extract(p, r'{_WORDS_PATTERN}', 0))",
            "fr_version": _split_part_sql(
                " ", 0, f"regexp_replace(p, r'{_WORDS_PATTERN}', '')"
            ),
        },
        fits="p RLIKE '[a-zA-Z] '",
    ),
}


def _by_style(style_column: str, expressions: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN '{style}' THEN {expression}" for style, expression in expressions.items()
    )
    return f"CASE {style_column} {branches} END"


def matches_platform_style(style_column: str) -> Column:
    """Check whether ``p`` matches the style in ``style_column``. False if ``p`` is null or there is no style."""
    match_sql = _by_style(
        style_column, {name: style.fits for name, style in PLATFORM_STYLES.items()}
    )
    return F.expr(f"p IS NOT NULL AND {match_sql} IS TRUE")


def parse_platform_field(field: str, style_column: str) -> Column:
    """Extract one of ``PARSED_COLUMNS`` from a platform string that is known to match its style."""
    expressions = {
        name: style.columns[field]
        for name, style in PLATFORM_STYLES.items()
        if field in style.columns
    }
    return F.expr(_by_style(style_column, expressions))
