"""Tests for schema drift, drafts, settings and stale tables, using small hand-computed cases."""

import json

import pytest
from pyspark.sql.types import StructType

from crosstally.operators import catalog, drafts
from crosstally.operators.configuration import audit_settings
from crosstally.operators.requests import find_stale_tables
from crosstally.queries.tables import SCHEMAS
from tests.support import assert_rows

CATALOG_SNAPSHOTS = {
    1: ["id", "peso", "nota"],
    2: ["id", "pesos", "la b"],
    3: ["pesos", "id", "nota", "7"],
}
DRAFT = {
    **dict(analysis_name="Mi año", schema_name="s"),
    **dict(tabla_a="t", keys_a=[" ", "id", "x"], columns_a=[" peso", None, "nota"]),
    **dict(tabla_b="u", keys_b=["ref"], columns_b=["Pesos", "texto", "spare"]),
}


@pytest.fixture
def readings(frame):
    columns = [
        (read_at, name, position)
        for read_at, names in CATALOG_SNAPSHOTS.items()
        for position, name in enumerate(names, 1)
    ]
    rows = [("s", "t", "BASE TABLE", *column, None) for column in columns]
    rows += [
        rows[0],
        ("s", "v", "VIEW", 1, "id", 1, None),
        ("pg_x", "t", "BASE TABLE", 1, "id", 1, None),
    ]
    return frame(rows, SCHEMAS["catalog_columns"].replace("timestamp_ntz", "int"))


@pytest.fixture
def drafted(frame):
    """Return a factory that builds one draft per dict of overrides to the valid ``DRAFT``, with IDs starting at 1."""
    schema = SCHEMAS["analysis_drafts"]

    def build_drafts(*overrides):
        rows = (
            DRAFT | override | {"draft_id": draft_id}
            for draft_id, override in enumerate(overrides, 1)
        )
        return frame(
            [list(map(row.get, StructType.fromDDL(schema).names)) for row in rows],
            schema,
        )

    return build_drafts


def test_selectable_tables_use_latest_snapshot_of_base_tables(readings):
    assert_rows(
        catalog.get_selectable_tables(readings),
        [("s", "t", 3, ["pesos", "id", "nota"], 1)],
    )


def test_validates_names_and_counts_their_tables(readings):
    validated_df = catalog.validate_names(readings).filter(
        "verdict <> 'valid' OR n_tables > 1"
    )
    shared_names = [
        ("schema", "s", "valid", 2),
        ("table", "t", "valid", 2),
        ("column", "id", "valid", 3),
    ]
    assert_rows(
        validated_df,
        [
            *shared_names,
            ("column", "la b", "invalid", 1),
            ("column", "7", "numeric", 1),
        ],
    )


def test_detects_schema_drift_and_rename_candidates(readings):
    expected = [
        (2, "peso", "deprecated", 2, None),
        (2, "nota", "deprecated", 3, None),
        (2, "pesos", "added", None, 2),
        (3, "pesos", "moved", 2, 1),
        (3, "id", "moved", 1, 2),
        (3, "nota", "revived", None, 3),
    ]
    assert_rows(
        catalog.detect_schema_drift(readings), [("s", "t", *row) for row in expected]
    )
    assert_rows(
        catalog.find_rename_candidates(readings, 0.5),
        [("s", "t", 2, "peso", "pesos", 0.8, True)],
    )


def test_builds_specification_or_reports_first_validation_error(drafted):
    mapping = [
        {"column_a": "nota", "column_b": " "},
        {"column_a": "peso ", "column_b": "spare"},
    ]
    invalid_overrides = [
        {"schema_name": " ", "keys_b": []},
        {"keys_b": [None]},
        {"columns_a": None},
        {"analysis_name": "¿?"},
    ]
    statuses = enumerate(["no_schema", "no_key", "no_columns", "bad_name"], 3)
    expected = [
        (1, "ok", "id", "ref", "auto", "peso,nota", "Pesos,texto"),
        (2, "ok", "id", "ref", "manual", "peso", "spare"),
        *[(draft_id, status, *[None] * 5) for draft_id, status in statuses],
    ]
    assert_rows(
        drafts.build_specifications(
            drafted({}, {"column_mapping": mapping}, *invalid_overrides)
        ),
        expected,
    )


def test_method_plan_uses_global_last_assigned_or_fallback_method(drafted):
    pair_methods = [
        {"pair_label": " PESO / PESOS", "method_id": method}
        for method in ("math_add", "math_ratio")
    ]
    plan_df = drafts.build_method_plan(
        drafted({}, {"assignment_mode": "perPair", "pair_methods": pair_methods})
    )
    expected = [
        (1, "PESO / PESOS", "math_sub", "global"),
        (1, "NOTA / TEXTO", "math_sub", "global"),
        (2, "PESO / PESOS", "math_ratio", "user"),
        (2, "NOTA / TEXTO", "strict_equal", "fallback_strict_equal"),
    ]
    assert_rows(
        plan_df.select("draft_id", "pair_label", "method_id", "method_source"), expected
    )


def test_method_config_parsing_tolerates_unexpected_and_malformed_json(drafted):
    add, sub, no_options = (
        (method, None, None, None) for method in ("math_add", "math_sub", "m")
    )
    with_options = ("m", 0.5, None, "OR")
    cases = {
        '[{"method_id":"math_add"},{"method_id":"math_sub","note":1,"note":2}]': [
            add,
            sub,
        ],
        '{"method_id":"m","options":{"x":1,"x":2,"tolerance":0.5,"seconds":"9","op":"OR"}}': [
            with_options,
            with_options,
        ],
        '[7,null,"{\\"method_id\\":\\"x\\"}",[{"method_id":"y"}],{"method_id":"m"}]': [
            no_options,
            no_options,
        ],
        '[{"method_id":1},{"options":3,"method_id":"m"}]': [no_options, no_options],
        '{"method_id":"m"},{"method_id":"n"}': [],
        '[{"method_id":"m"}': [],
    }
    result_df = drafts.assign_method_configs(
        drafted(*({"method_configs": text} for text in cases))
    ).drop("column_a", "column_b")
    assert_rows(
        result_df,
        [
            (draft_id, i, *row)
            for draft_id, rows in enumerate(cases.values(), 1)
            for i, row in enumerate(rows)
        ],
    )


def test_matches_columns_by_name_similarity(drafted):
    assert_rows(
        drafts.match_columns_by_name(drafted({}), 0.5),
        [(1, "peso", "Pesos", 0.8), (1, "nota", None, None)],
    )


def test_target_table_collisions_are_case_insensitive_within_schema(drafted):
    targets_df = drafts.derive_target_tables(
        drafted(
            {}, {"analysis_name": "miano"}, {"schema_name": "z"}, {"analysis_name": "?"}
        )
    )
    expected = [
        (1, "c_results_miAno", 2),
        (2, "c_results_miano", 2),
        (3, "c_results_miAno", 1),
        (4, None, None),
    ]
    assert_rows(targets_df.drop("work_table"), expected)


def test_finds_draft_columns_missing_from_catalog(drafted, readings):
    missing_df = drafts.find_missing_columns(drafted({"columns_b": []}), readings).drop(
        "draft_id"
    )
    expected_a = [
        ("A", "peso", "dropped", 1, False),
        ("A", "x", "never_seen", None, True),
    ]
    assert_rows(missing_df, [*expected_a, ("B", "ref", "unknown_table", None, True)])


def test_flags_numeric_method_on_text_column(drafted, frame):
    rows = [
        (1, "t", "peso", "texto"),
        (2, "t", "peso", "numero"),
        (3, "u", "texto", "texto"),
        (4, "t", "nota", "?"),
    ]
    config_df = frame(
        rows, "config_id int, tabla string, propiedad string, formato_entrada string"
    )
    assert_rows(
        drafts.find_incompatible_methods(drafted({}), config_df),
        [(1, 1, "B", "u", "texto", "math_sub", "numero", "texto")],
    )


def test_audits_only_latest_settings_of_retained_columns(frame):
    rows = [
        (1, "t", "a", "atributo", None, "overridden", None, True),
        (2, "t", "a", "llave_humana", 1, "texto", "", True),
        (3, "t", "b", "llave_humana", 1, None, "trim", True),
        (4, "t", "c", "atributo", 1, "lista", "Trim", True),
        (5, "t", "d", "llave_humana", 1, None, None, False),
    ]
    config_df = frame(
        [(*row[:-1], None, None, row[-1]) for row in rows], SCHEMAS["refine_config"]
    )
    structure_log_df = frame(
        [("t", "a", None), ("t", "b", False)],
        "tabla string, columna_origen string, vigente boolean",
    )
    expected = [
        (2, "key_order_clash"),
        *[
            (3, finding)
            for finding in ("deprecated_column", "unknown_format", "key_order_clash")
        ],
        *[(4, finding) for finding in ("unknown_column", "unknown_rule")],
    ]
    findings_df = audit_settings(
        config_df, structure_log_df, frame([("trim",)], "regla string")
    )
    assert_rows(findings_df.select("config_id", "finding"), expected)


@pytest.fixture
def stale(frame):
    """Return a helper that finds stale tables from chronological requests like ``a>b`` (``!`` marks one invalid)."""

    def get_stale_tables(history):
        def build_payload(request):
            return json.dumps(
                {
                    "schemaName": "s",
                    "sourceTable": request[0],
                    "targetTable": request[2],
                }
            )

        rows = [
            (i, "worktable" + request[3:], build_payload(request))
            for i, request in enumerate(history.split())
        ]
        requests_df = frame(rows, "submitted_at int, job_kind string, payload string")
        stale_rows = find_stale_tables(
            requests_df, frame([], SCHEMAS["refine_config"])
        ).collect()
        return {
            row.target_table: (row.has_newer_input, row.rebuild_step)
            for row in stale_rows
        }

    return get_stale_tables


def test_rejected_request_does_not_count_as_build(stale):
    assert stale("r>a a>b r>a!") == {}
    assert stale("r>a a>b r>a a>b!") == {"b": (True, 1)}


def test_rebuild_order_follows_longest_path_in_diamond_dependency(stale, at_both_sizes):
    expected = {
        "b": (True, 1),
        "c": (False, 2),
        "d": (False, 2),
        "e": (False, 3),
        "f": (False, 4),
    }
    assert stale("r>a a>b b>c b>d d>e c>f e>f r>z r>a") == expected


def test_cycles_have_no_rebuild_order_but_self_references_are_allowed(stale):
    expected = {
        "b": (True, 1),
        "c": (False, None),
        "d": (True, None),
        "e": (False, None),
    }
    assert stale("r>a a>b b>b b>c c>d d>c d>e r>a") == expected
