"""Market basket analysis of the drivers in each project: association rules and driver recommendations.

A project's basket contains each catalogued driver at most once, so its size is bounded by the catalogue.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    collect_list,
    expr,
    lit,
    transform,
)

from hellometer.operators.aggregates import get_distinct_keys, get_first_seen
from hellometer.operators.filters import filter_event_range
from hellometer.periods import add_days
from hellometer.session import collect_bounded, create_literal_df, materialize
from hellometer.sources.catalog import MAX_CATALOG_ROWS


def mine_association_rules(
    activity: DataFrame,
    min_projects: int = 3,
    support_denominator: int = 200,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine association rules between the drivers that projects use together, using FP-growth.

    An itemset is frequent if it occurs in at least ``min_projects`` baskets and has a support of at least
    ``1 / support_denominator``. ``antecedent`` holds the items other than the consequent, joined with ';'.
    """
    baskets = (
        get_distinct_keys(activity, ["gid", "d"])
        .groupBy("gid")
        .agg(collect_list("d").alias("items"))
    )
    baskets = materialize(baskets.select("items"), "baskets")
    basket_count = baskets.count()
    min_count = max(min_projects, math.ceil(basket_count / support_denominator))
    # FPGrowth converts minSupport back to a count by rounding up; subtracting 0.5 keeps that count exact.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(basket_count, min_count))
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(col("freq") >= min_count)
    itemsets = materialize(
        itemsets.selectExpr("sort_array(items) AS items", "freq"), "frequent-sets"
    )

    rules = (
        itemsets.selectExpr("items", "freq AS projects", "explode(items) AS consequent")
        .withColumn("others", expr("array_remove(items, consequent)"))
        .join(itemsets.selectExpr("items AS others", "freq AS with_others"), "others")
        .join(
            itemsets.filter("size(items) = 1").selectExpr(
                "items[0] AS consequent", "freq AS alone"
            ),
            "consequent",
        )
    )
    return rules.selectExpr(
        "array_join(others, ';') AS antecedent",
        "consequent",
        "projects",
        "projects / with_others AS confidence",
        f"confidence / (alone / {basket_count}) AS lift",
    ).filter(col("confidence") >= min_confidence)


def recommend_drivers(
    activity: DataFrame, cutoff: date, top_k: int = 3, lookback_days: int = 90
) -> DataFrame:
    """Recommend the ``top_k`` unused drivers each project is most likely to adopt, using rows before the cutoff.

    Each recent adoption by an existing project is a training example: a multinomial logistic regression predicts
    the adopted driver from the project's basket at the time. Overall popularity acts as a weak prior, which
    determines the ranking when there are no adoptions. Only adoptions in the ``lookback_days`` before the cutoff
    become labelled examples; baskets and popularity use the full history, and every project is scored.
    """
    baskets = (
        get_first_seen(filter_event_range(activity, end=cutoff), ["gid", "d"])
        .groupBy("gid")
        .agg(expr("collect_list(struct(d, date(first_ts) AS since)) AS basket"))
    )
    baskets = materialize(baskets, "baskets")
    driver_counts = baskets.selectExpr("explode(basket.d) AS d").groupBy("d").count()
    popularity = dict(
        sorted(
            collect_bounded(
                driver_counts, MAX_CATALOG_ROWS, "the list of drivers in use"
            )
        )
    )
    if len(popularity) < 2:
        return create_literal_df(
            activity.sparkSession, [], "gid string, rank int, d string, score double"
        )
    driver_names = lit(list(popularity))

    adoptions = (
        baskets.selectExpr("basket", "inline(basket)")
        .filter(col("since") >= add_days(cutoff, -lookback_days))
        .selectExpr(
            "filter(basket, other -> other.since < since).d AS held",
            "d",
            "1D AS weight",
        )
        .filter("size(held) > 0")
    )
    prior = driver_counts.selectExpr(
        "array() AS held", "d", f"count / {sum(popularity.values())} AS weight"
    )
    examples = adoptions.union(prior).select(
        _multi_hot_encode(driver_names),
        (array_position(driver_names, col("d")) - 1).alias("label"),
        "weight",
    )
    model = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=0.2, tol=1e-4
    ).fit(examples)

    project_features = baskets.selectExpr("gid", "basket.d AS held").select(
        "*", _multi_hot_encode(driver_names)
    )
    scores = model.transform(project_features).select(
        "gid",
        "held",
        driver_names.alias("d"),
        vector_to_array(col("probability")).alias("score"),
    )
    candidates = (
        "filter(arrays_zip(score, d), option -> NOT array_contains(held, option.d))"
    )
    ranked = scores.selectExpr(
        "gid",
        f"posexplode(slice(sort_array({candidates}, false), 1, {top_k})) AS (place, pick)",
    )
    return ranked.selectExpr(
        "gid", "place + 1 AS rank", "pick.d", "round(pick.score, 6) AS score"
    )


def _multi_hot_encode(driver_names: Column) -> Column:
    flags = transform(
        driver_names, lambda name: array_contains("held", name).cast("double")
    )
    return array_to_vector(flags).alias("features")
