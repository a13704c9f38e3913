"""Train a record linkage classifier on the comparison results of labelled candidate links."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    struct,
)

from crosstally.functions.parsing import finite_or_null
from crosstally.operators.joins import lookup_join
from crosstally.operators.sizing import repartition_for_parallelism
from crosstally.sources.scratch import materialize

# Enough to keep the coefficients finite when the classes are perfectly separable.
REGULARIZATION = 0.001
MAX_ITERATIONS = 25


def join_linked_records(
    links: DataFrame,
    a: DataFrame,
    b: DataFrame,
    ids: tuple[str, str],
    prepare: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Inner-join each link to its two records, added as the struct columns ``a`` and ``b``.

    ``prepare`` transforms columns present on both sides. It runs after the joins, on linked rows only.
    """
    linked = repartition_for_parallelism(links)
    for side, df, row_id in zip("ab", (a, b), ids):
        linked = lookup_join(
            linked,
            df.select(row_id, struct("*").alias(side)),
            row_id,
            "inner",
            keys_like=links,
        )

    def prepare_struct(side: str, names: Sequence[str]) -> Column:
        fields = {name: col(side)[name] for name in names}
        fields |= {name: convert(fields[name]) for name, convert in prepare.items()}
        return struct(*[value.alias(name) for name, value in fields.items()])

    return linked.withColumns(
        {"a": prepare_struct("a", a.columns), "b": prepare_struct("b", b.columns)}
    )


def score_links(
    links: DataFrame,
    feature_cols: Mapping[str, Column],
    label: Column,
    keep: Sequence[str],
) -> DataFrame:
    """Fit a logistic regression on the links with a non-null ``label`` and score all links.

    Features are numeric or boolean. Missing values are imputed with zero and get an indicator feature, so no
    link is dropped. The result has ``in_training``, ``match_score`` and ``is_match``. Without examples
    of both classes, every link is scored with the smoothed match rate.
    """
    featurized = links.withColumns({**feature_cols, "label": label.cast("double")})
    values = [finite_or_null(col(name).cast("double")) for name in feature_cols]
    features = [coalesce(value, lit(0.0)) for value in values] + [
        value.isNull().cast("double") for value in values
    ]
    dataset = materialize(
        featurized.select(*keep, "label", array(*features).alias("features"))
    )
    training = dataset.filter(isnotnull("label")).select(
        "label", array_to_vector("features").alias("features")
    )

    n_examples, n_matches = training.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    score = lit((n_matches + 1) / (n_examples + 2))
    if 0 < n_matches < n_examples:
        model = LogisticRegression(
            regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=1e-3
        ).fit(training)
        terms = (
            col("features")[index] * float(weight)
            for index, weight in enumerate(model.coefficients)
        )
        score = 1 / (1 + exp(-sum(terms, model.intercept)))
    return dataset.select(
        *keep,
        isnotnull("label").alias("in_training"),
        score.alias("match_score"),
        (score >= 0.5).alias("is_match"),
    )
