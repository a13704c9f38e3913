"""Predict a column's input format from its header and sample values, training on configured columns."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    ceil,
    col,
    concat,
    lit,
    try_divide,
    when,
)

from crosstally.functions.names import tokenize_name
from crosstally.learning.shapes import count_value_formats
from crosstally.operators.configuration import get_effective_settings
from crosstally.operators.sizing import repartition_for_parallelism
from crosstally.operators.structure import LOG_KEY, catalog_rows
from crosstally.plans.refinement import FORMATS, TEXT
from crosstally.sources.scratch import materialize

NUM_HASH_FEATURES = 1 << 13


def _feature_tokens() -> Column:
    """Return a column's header tokens plus one token per format for its share of samples, binned into quarters."""
    n_samples = sum(map(col, FORMATS))
    format_tokens = [
        concat(lit(f"{name}:"), ceil(4 * try_divide(name, n_samples)))
        for name in FORMATS
    ]
    return concat(tokenize_name("columna_origen"), array_compact(array(*format_tokens)))


def suggest_formats(
    log: DataFrame, config: DataFrame, catalog: DataFrame, learn_from: Column
) -> DataFrame:
    """Return ``known_format``, ``in_training``, ``suggested_format`` and ``confidence`` for every logged column.

    Trains a naive Bayes model on the settings that satisfy ``learn_from``. Its features are the header
    tokens and the inferred sample formats, aggregated to four counts regardless of sample size.
    """
    known_format = when(col("formato_entrada").isin(*FORMATS), col("formato_entrada"))
    labels = get_effective_settings(config).select(
        "tabla",
        col("propiedad").alias("columna_origen"),
        known_format.alias("known_format"),
        (known_format.isNotNull() & learn_from).alias("in_training"),
    )
    fields = [*LOG_KEY, "valor_ejemplo"]
    format_counts = count_value_formats(
        log.select(*fields).union(catalog_rows(catalog).select(*fields)),
        LOG_KEY,
        "valor_ejemplo",
    )
    columns = materialize(
        repartition_for_parallelism(log.select(*LOG_KEY), *LOG_KEY)
        .join(labels, LOG_KEY, "left")
        .join(format_counts, LOG_KEY, "left")
        .select(
            *LOG_KEY, "known_format", "in_training", _feature_tokens().alias("tokens")
        )
        .fillna(False, "in_training")
    )

    training_formats = columns.filter("in_training").select("known_format").distinct()
    classes = sorted(row.known_format for row in training_formats.collect())
    if classes:
        featurized = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
        ).transform(columns)
        label = array_position(lit(classes), col("known_format")) - 1.0
        model = NaiveBayes(smoothing=0.1).fit(
            featurized.filter("in_training").withColumn("label", label)
        )
        columns = model.transform(featurized)
        suggestion = lit(classes)[col("prediction").cast("int")]
        confidence = array_max(vector_to_array("probability"))
    else:
        suggestion = lit(TEXT)
        confidence = lit(1 / len(FORMATS))
    return columns.select(
        *LOG_KEY,
        "known_format",
        "in_training",
        suggestion.alias("suggested_format"),
        confidence.alias("confidence"),
    )
