"""Tests for the learned models, including evaluation on held-out data."""

from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from crosstally.functions.methods import METHODS
from crosstally.learning.column_mapping import propose_mappings
from crosstally.learning.match_classifier import score_links
from crosstally.operators.drafts import build_method_plan, build_specifications
from crosstally.plans.refinement import FORMATS
from crosstally.learning.match_weights import estimate_weights
from crosstally.queries import estimates, sql
from crosstally.queries.tables import read
from tests.odd_tables import write_tables
from tests.support import assert_rows, connect_duckdb


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_match_weights_equal_pairwise_em_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    checks = {
        name: f"a.{name} = b.{name}"
        for name in ("project_code", "category", "material", "fire_rated")
    }
    checks["price"] = "unit_price = billed_price"
    columns = ", ".join(f"coalesce({check}, false)" for check in checks.values())
    agreements = np.array(
        connect_duckdb(folder)
        .sql(f"SELECT {columns} FROM {sql.JOIN_ON_CODE}")
        .fetchall()
    )
    match_prior, m, u = 0.5, np.full(5, 0.9), np.full(5, 0.1)
    for _ in range(20):
        m_likelihood, u_likelihood = (
            (p**agreements * (1 - p) ** ~agreements).prod(axis=1) for p in (m, u)
        )
        posterior = (
            match_prior
            * m_likelihood
            / (match_prior * m_likelihood + (1 - match_prior) * u_likelihood)
        )
        updated = (
            posterior.mean(),
            np.average(agreements, 0, posterior),
            np.average(agreements, 0, 1 - posterior),
        )
        match_prior, m, u = (np.clip(value, 0.000001, 0.999999) for value in updated)
    assert_rows(
        estimates.match_weight_estimation(spark, folder),
        zip(checks, m, u, [match_prior] * 5),
    )


def test_estimate_weights_supports_many_checks(frame):
    names = [f"check{i}" for i in range(40)]
    agreement_prob = np.repeat([0.8, 0.3], [500, 1500])[:, None]
    rows = (np.random.default_rng(1).random((2000, 40)) < agreement_prob).tolist()
    weights_df = estimate_weights(
        frame(rows, ", ".join(f"{name} boolean" for name in names)), names, iterations=4
    )
    assert [tuple(row[1:]) for row in weights_df.collect()] == [
        pytest.approx((0.8, 0.3, 0.25), abs=0.06)
    ] * 40


def test_match_classifier_auc_and_accuracy_on_held_out_reviews(spark, data_dir):
    labels = dict(
        read(spark, data_dir, "match_reviews")
        .select("review_id", "same_item")
        .collect()
    )
    scored_rows = estimates.learned_match_classifier(spark, data_dir).collect()
    held_out = [
        row
        for row in scored_rows
        if not row.in_training and labels[row.review_id] is not None
    ]
    pos_scores, neg_scores = (
        [row.match_score for row in held_out if labels[row.review_id] is label]
        for label in (True, False)
    )
    assert len(held_out) >= 150
    assert np.greater.outer(pos_scores, neg_scores).mean() >= 0.9
    assert mean(row.is_match == labels[row.review_id] for row in held_out) >= 0.88


def test_match_classifier_scores_every_link_in_edge_case_data(
    spark, odd_dir, as_if_large
):
    scored_df = estimates.learned_match_classifier(spark, odd_dir)
    expected = connect_duckdb(odd_dir).sql(
        """
        SELECT review_id, queued_at < '2025-09-01' AND same_item IS NOT NULL
        FROM match_reviews JOIN model_elements USING (element_id) JOIN site_records USING (record_id)"""
    )
    assert_rows(scored_df.select("review_id", "in_training"), expected.fetchall())
    rows = scored_df.collect()
    assert all(
        0 <= row.match_score <= 1 and row.is_match == (row.match_score >= 0.5)
        for row in rows
    )
    assert len({row[1:3] for row in rows}) == len(
        {(*row[1:3], row.match_score) for row in rows}
    )


def test_single_class_labels_give_constant_score(frame):
    links_df = frame(
        [(1, 0.5, True), (2, None, True), (3, 0.1, None)],
        "id int, x double, same boolean",
    )
    expected = [(1, True, 0.75, True), (2, True, 0.75, True), (3, False, 0.75, True)]
    assert_rows(score_links(links_df, {"x": col("x")}, col("same"), ["id"]), expected)


def test_input_format_accuracy_on_held_out_settings(spark, data_dir):
    rows = estimates.learned_input_format(spark, data_dir).collect()
    held_out = [row for row in rows if row.known_format and not row.in_training]
    assert len(held_out) >= 100
    assert mean(row.suggested_format == row.known_format for row in held_out) >= 0.85


def test_suggests_format_for_every_column_in_edge_case_data(spark, odd_dir):
    suggestions_df = estimates.learned_input_format(spark, odd_dir)
    expected = connect_duckdb(odd_dir).sql(
        f"""
        SELECT l.tabla, columna_origen, CASE WHEN formato_entrada IN {FORMATS} THEN formato_entrada END AS known,
               known IS NOT NULL AND config_id % 5 <> 0
        FROM structure_log l LEFT JOIN refine_config c ON c.tabla = l.tabla AND c.propiedad = columna_origen
        QUALIFY row_number() OVER (PARTITION BY l.tabla, columna_origen ORDER BY config_id DESC) = 1"""
    )
    assert_rows(
        suggestions_df.drop("suggested_format", "confidence"), expected.fetchall()
    )
    assert all(
        row.suggested_format in FORMATS and 0 <= row.confidence <= 1
        for row in suggestions_df.collect()
    )


@pytest.mark.parametrize("known, suggested", [("lista", "lista"), ("fecha", "texto")])
def test_suggests_formats_with_one_or_zero_training_classes(
    spark, tmp_path, known, suggested
):
    tables = {
        "structure_log": [
            dict(tabla="t", columna_origen=name, valor_ejemplo="1")
            for name in ("usos", "")
        ],
        "refine_config": [
            dict(config_id=1, tabla="t", propiedad="usos", formato_entrada=known)
        ],
    }
    rows = estimates.learned_input_format(
        spark, write_tables(tmp_path, tables)
    ).collect()
    assert [row.suggested_format for row in rows] == [suggested] * 2


HELD_OUT_DRAFTS_FILTER = "draft_id % 3 = 0"


def propose_with_holdout(spark, data_dir, *extra_masked_columns):
    """Mask the held-out drafts' choices and return the proposed join keys and held-out (actual, proposed) pairs."""
    drafts_df = read(spark, data_dir, "analysis_drafts")
    masked_columns = (
        "keys_a",
        "keys_b",
        "column_mapping",
        "pair_methods",
        *extra_masked_columns,
    )
    masked_df = drafts_df.withColumns(
        {
            name: when(~expr(HELD_OUT_DRAFTS_FILTER), col(name))
            for name in masked_columns
        }
    )
    proposals = propose_mappings(
        masked_df, read(spark, data_dir, "catalog_columns")
    ).collect()
    keys = {
        row.draft_id: (row.column_a, row.column_b)
        for row in proposals
        if row.role == "key"
    }
    pairs = {
        (row.draft_id, row.column_a): row for row in proposals if row.role == "pair"
    }
    assert len(keys) + len(pairs) == len(proposals)
    actual_rows = build_method_plan(drafts_df.filter(HELD_OUT_DRAFTS_FILTER)).collect()
    return keys, [
        (row, pairs[row.draft_id, row.column_a])
        for row in actual_rows
        if (row.draft_id, row.column_a) in pairs
    ]


def test_column_mapping_accuracy_on_held_out_drafts(spark, data_dir):
    proposed_keys, pairs = propose_with_holdout(spark, data_dir)
    specs_df = build_specifications(
        read(spark, data_dir, "analysis_drafts").filter(HELD_OUT_DRAFTS_FILTER)
    ).filter("status = 'ok'")
    actual_keys = specs_df.select(
        "draft_id", "llave_cruce_a", "llave_cruce_b"
    ).collect()
    assert (
        mean(
            proposed_keys[row.draft_id] == row[1:]
            for row in actual_keys
            if row.draft_id in proposed_keys
        )
        >= 0.75
    )

    manual_pairs = [
        (actual, proposed)
        for actual, proposed in pairs
        if actual.pairing_mode == "manual"
    ]
    assert len(manual_pairs) >= 100
    assert (
        mean(actual.column_b == proposed.column_b for actual, proposed in manual_pairs)
        >= 0.6
    )

    # Users pick freely among the methods for a value type, so evaluate the type rather than the exact method.
    value_types = [
        (METHODS[actual.method_id].reader, METHODS[proposed.method_id].reader)
        for actual, proposed in pairs
        if actual.method_source == "user"
    ]
    (_, majority_count), *_ = Counter(actual for actual, _ in value_types).most_common()
    assert (
        sum(actual is proposed for actual, proposed in value_types)
        > 1.25 * majority_count
    )


def test_column_mapping_without_selected_columns_beats_name_match_baseline(
    spark, data_dir
):
    _, pairs = propose_with_holdout(spark, data_dir, "columns_a", "columns_b")
    manual_pairs = [
        (actual, proposed)
        for actual, proposed in pairs
        if actual.pairing_mode == "manual"
    ]
    accuracy = mean(
        actual.column_b == proposed.column_b for actual, proposed in manual_pairs
    )
    assert accuracy > 2 * mean(
        actual.column_b == actual.column_a for actual, _ in manual_pairs
    )
    assert accuracy == pytest.approx(
        mean(proposed.confidence for _, proposed in manual_pairs), abs=0.1
    )


def test_column_mappings_are_unique_and_valid_on_edge_case_data(
    spark, odd_dir, as_if_large
):
    rows = estimates.learned_column_mapping(spark, odd_dir).collect()
    assert rows and len(
        {(row.draft_id, row.role, row.column_a) for row in rows}
    ) == len(rows)
    assert all(
        row.column_a.isidentifier()
        and row.column_b.isidentifier()
        and 0 <= row.confidence < 1
        for row in rows
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.match_weight_estimation,
        estimates.learned_match_classifier,
        estimates.learned_input_format,
        estimates.learned_column_mapping,
    ],
)
def test_empty_tables_give_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
