"""Predict a client's programming language from its platform string alone."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from hellometer.operators.aggregates import top_by_weight
from hellometer.operators.ranking import with_running_totals
from hellometer.session import materialize
from hellometer.sources.catalog import Catalog
from hellometer.sources.tables import TableSpec

UNLISTED_LANGUAGES = TableSpec(
    "unlisted_driver_languages", "d string, language string, share double"
)

HOLD_OUT_EVERY = 5


def classify_platforms(
    handshakes: DataFrame, catalog: Catalog, output: str
) -> DataFrame:
    """Return each platform string with its known language ``label``, its ``subset`` and the ``predicted`` language.

    Also writes the most frequently predicted language for each unlisted driver, weighted by handshake count.
    """
    platform_drivers = (
        handshakes.filter("p IS NOT NULL")
        .groupBy("p", "d")
        .agg(count("*").alias("handshakes"))
    )
    platform_drivers = materialize(platform_drivers, "platform-senders")
    predictions = materialize(
        _predict_languages(_label_and_split(platform_drivers, catalog)),
        "platform-languages",
    )

    votes = (
        platform_drivers.filter(~col("d").isin(catalog.driver_names()))
        .join(predictions, "p")
        .groupBy("d", "predicted")
        .agg(F.sum("handshakes").alias("votes"))
    )
    driver_languages = votes.groupBy("d").agg(
        top_by_weight("predicted", "votes").alias("language"),
        expr("max(votes) / sum(votes) AS share"),
    )
    UNLISTED_LANGUAGES.open(handshakes.sparkSession, output).replace(driver_languages)
    return predictions


def _label_and_split(platform_drivers: DataFrame, catalog: Catalog) -> DataFrame:
    """Label platform strings whose catalogued drivers agree on a language, holding out every fifth for testing."""
    platforms = (
        platform_drivers.withColumn("language", catalog.style())
        .replace("scala", "java", "language")
        .groupBy("p")
        .agg(expr("if(min(language) = max(language), min(language), NULL) AS label"))
        .withColumn("labelled", isnotnull("label"))
    )
    return with_running_totals(
        platforms, ["labelled"], ["p"], {"number": lit(1)}
    ).selectExpr(
        "p",
        "label",
        f"""CASE WHEN NOT labelled THEN 'unlabelled'
                 WHEN number % {HOLD_OUT_EVERY} = 0 THEN 'test' ELSE 'train' END AS subset""",
    )


def _predict_languages(platforms: DataFrame) -> DataFrame:
    """Predict languages with naive Bayes on unigrams and bigrams of words and punctuation, with numbers masked."""
    tokens = r"regexp_extract_all(regexp_replace(lower(p), r'\d[\d.]*+', '0'), r'\p{L}++|\S', 0)"
    bigrams = "zip_with(array_prepend(tokens, '^'), array_append(tokens, '$'), (one, next) -> one || ' ' || next)"
    tokenised = materialize(platforms, "platform-strings").selectExpr(
        "*", f"{tokens} AS tokens"
    )
    tokenised = tokenised.selectExpr("*", f"concat(tokens, {bigrams}) AS terms")
    train_df = tokenised.filter("subset = 'train'")
    if train_df.isEmpty():
        return tokenised.selectExpr(*platforms.columns, "string(NULL) AS predicted")
    indexer = StringIndexer(inputCol="label", outputCol="language").fit(train_df)
    stages = [
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=1 << 13, binary=True
        ),
        NaiveBayes(labelCol="language", smoothing=0.01),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(train_df))
    predicted = lit(indexer.labels)[col("prediction").cast("int")]
    return model.transform(tokenised).select(
        *platforms.columns, predicted.alias("predicted")
    )
