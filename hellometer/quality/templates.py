"""Infer templates from unparsed platform strings to help prioritise new parser styles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    regexp_count,
    regexp_replace,
    sha1,
    split,
)

from hellometer.operators.aggregates import top_by_weight
from hellometer.operators.joins import join_lookup
from hellometer.operators.ranking import with_running_totals
from hellometer.quality.catalog_gaps import count_platform_usage
from hellometer.session import materialize
from hellometer.sources.catalog import Catalog

# (pattern, placeholder) pairs for variable tokens, most specific first.
_MASKS = (
    (r"\b0x[0-9a-fA-F]++", "<hex>"),
    (r"(?<!\d)\d++(?:\.\d++)++(?:[-_+][A-Za-z\d]++)*+", "<version>"),
    (r"\b(?=\d*+[a-f])(?=[a-f]*+\d)[0-9a-f]{7,}+\b", "<hex>"),
    (r"(?<![A-Za-z\d])(?<!\d_)\d++", "<number>"),
)
_TEXT_PLACEHOLDER = "<text>"
_PLACEHOLDER_PATTERN = "<(hex|version|number|text)>"

# Field boundaries are zero-width matches on either side of a separator. Commas are excluded as they occur in names.
_SEPARATORS = "[/|;:()=]"
_FIELD_BOUNDARY = f"(?<={_SEPARATORS})|(?={_SEPARATORS})"


def discover_templates(
    handshakes: DataFrame, catalog: Catalog, min_variants: int = 3
) -> DataFrame:
    """Infer templates for all unparsed platform strings and rank them by distinct project count.

    Each row includes the template's placeholder, distinct string and handshake counts, its most frequent driver,
    and its most frequent string as an example.
    """
    unparsed_df = count_platform_usage(
        handshakes.filter("p IS NOT NULL"), catalog
    ).filter("NOT parsed")
    unparsed_df = materialize(
        unparsed_df.select("d", "p", "gid", "handshakes"), "unparsed"
    )
    platforms_df = (
        unparsed_df.groupBy("p")
        .agg(F.sum("handshakes").alias("handshakes"))
        .withColumn("layout", _mask_platform())
    )
    platforms_df = materialize(
        platforms_df.withColumn("layout_id", sha1("layout")), "layouts"
    )
    layout_templates_df = _infer_text_placeholders(
        platforms_df.select("layout_id", "layout").distinct(), min_variants
    )
    platforms_df = materialize(
        platforms_df.drop("layout").join(layout_templates_df, "layout_id"), "templates"
    )

    template_usage_df = join_lookup(
        unparsed_df, platforms_df.select("p", "template"), "p", spread_by="gid"
    )
    project_counts_df = template_usage_df.groupBy("template").agg(
        count_distinct("gid").alias("projects")
    )
    main_driver_df = (
        template_usage_df.groupBy("template", "d")
        .agg(F.sum("handshakes").alias("handshakes"))
        .groupBy("template")
        .agg(top_by_weight("d", "handshakes").alias("main_driver"))
    )
    platform_stats_df = platforms_df.groupBy("template").agg(
        F.sum("handshakes").alias("handshakes"),
        count("*").alias("platforms"),
        top_by_weight("p", "handshakes").alias("example"),
    )
    templates_df = platform_stats_df.join(project_counts_df, "template").join(
        main_driver_df, "template"
    )
    ranked_df = with_running_totals(
        templates_df, [], [desc("projects"), "template"], {"rank": lit(1)}
    )
    placeholder_count = regexp_count("template", lit(_PLACEHOLDER_PATTERN)).alias(
        "slots"
    )
    return ranked_df.select(
        "rank",
        "template",
        placeholder_count,
        "projects",
        "handshakes",
        "platforms",
        "main_driver",
        "example",
    )


def _mask_platform() -> Column:
    """Mask numbers, versions and hashes in ``p``, and collapse consecutive repeats of a word to 'word ...'."""
    masked = col("p")
    for pattern, placeholder in _MASKS:
        masked = regexp_replace(masked, pattern, placeholder)
    return regexp_replace(masked, r"(?<!\S)(\S++)(?: \1(?!\S))++", "$1 ...")


def _infer_text_placeholders(layouts: DataFrame, min_variants: int) -> DataFrame:
    """Derive each layout's ``template`` by replacing variable fields with a text placeholder.

    A field is variable if at least ``min_variants`` layouts differ only in that field. Grouping by a hash of the
    other fields finds these layouts without pairwise comparison. The first field names the runtime and is always kept.
    """
    # The layout hash is the XOR of its field hashes, so one more XOR excludes any field in constant time.
    hashed_df = layouts.select(
        "layout_id", split("layout", _FIELD_BOUNDARY).alias("fields")
    ).selectExpr(
        "*",
        "aggregate(transform(fields, (text, at) -> xxhash64(at, text)), 0L, (all, one) -> all ^ one) AS whole",
    )
    fields_df = hashed_df.selectExpr(
        "layout_id", "whole", "posexplode(fields) AS (position, field)"
    ).selectExpr(
        "layout_id",
        "position",
        "field",
        "xxhash64(position, whole ^ xxhash64(position, field)) AS context",
    )
    variant_counts_df = fields_df.groupBy("context").agg(count("*").alias("variants"))
    is_variable = f"position > 0 AND variants >= {min_variants} AND NOT field RLIKE '{_SEPARATORS}'"
    masked_df = fields_df.join(variant_counts_df, "context").withColumn(
        "field", expr(f"if({is_variable}, '{_TEXT_PLACEHOLDER}', field)")
    )
    return masked_df.groupBy("layout_id").agg(
        expr("listagg(field) WITHIN GROUP (ORDER BY position) AS template")
    )
