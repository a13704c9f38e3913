"""Small synthetic test tables sampled from pools of edge-case values.

Keys are duplicated on both sides, and some skewed keys cover a third of the rows. Any column except
the ids and arrival times may be null, blank, padded or deliberately corrupted.
"""

from __future__ import annotations

import json
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosstally.queries.tables import SCHEMAS

NBSP = chr(0xA0)
WIDE_SPACE = chr(0x3000)
ACUTE = chr(0x301)
BLANKS = [None, "", " ", f"\t{NBSP}\n"]

CODES = [
    *BLANKS,
    *["HOT"] * 20,
    *(f"M-{number}" for number in range(30)),
    *["m-1", " M-1", f"M-2{NBSP}", "M-1🔧", "Ñ", "HOT\n"],
]
TEXTS = [
    *BLANKS,
    "Acero",
    " ACERO" + WIDE_SPACE,
    "Hormigón",
    f"Hormigo{ACUTE}n",
    "Muro de acero 20 mm",
    "muro de ACERO 20 mm gris",
    "Mruo de acero 20 mm 🔧",
    "配管",
    "n/d",
]
AMOUNTS = [
    None,
    *map(Decimal, ("0", "1", "1.01", "1.02", "1.5", "-1", "9999999999.99")),
]
DOUBLES = [None, 0.0, -0.0, 0.25, 0.5, 1e300, float("nan"), float("inf")]
# Timestamps around Madrid's spring DST gap, midnight and mid-year.
EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 3, 29, 2, 30),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 3, 30, 2, 30, 0, 1),
    datetime(2025, 3, 30, 2, 31, 0, 500000),
    datetime(2025, 3, 30, 3, 30),
    datetime(2025, 4, 1, 2, 30),
    datetime(2025, 6, 30, 23, 59),
    datetime(2025, 7, 1),
    datetime(2025, 10, 26, 2, 30),
]
TIMES = [None, datetime(1970, 1, 1), *EDGE_CASE_TIMESTAMPS]
FLAGS = [None, True, False]
TAGS = [None, [], [None], ["a"], ["a", "a", None, "b"], ["b", "a"], ["", " a", "Á"]]
BUILDINGS = [None, " ", *["e1", " E1", "E2"] * 3]
ROOMS = ["", *["p0", "P0\n", "P1"] * 3]
YES_NO = [*BLANKS, "SÍ", " si ", f"si{ACUTE}", "No", "0", "TRUE", "quizá"]
MEASURES = [
    *BLANKS,
    *[
        "12",
        "+1,234.50 KG",
        "1.234,5EUR",
        "-0.5  kg",
        "1,23 kg",
        "12,5 m2",
        "1.2.3",
        ".5",
        "5.",
        "7 lb",
        "1 2",
        "n/d",
    ],
    *[f"3{NBSP}kg", "4 k\ng", "1,234,567", "1234,567.1", "2 m,s."],
]
LISTS = [
    *BLANKS,
    *[
        "a, b,,a",
        ",",
        "Silla; mesa ;;SILLA",
        '["a, b", " c ", "", 7, null, true]',
        '{"columns": ["\\u00f1"]}',
    ],
    *[
        '["a"] x',
        '["a"], ["b"]',
        "['a']",
        '["a", ',
        '{"columns": "a"}',
        '{"other": ["a"]}',
        "[]",
        '"a"',
        "12",
    ],
]
TIMESTAMP_STRINGS = [
    *BLANKS,
    "2025-03-30",
    "2025-03-30T02:30:00",
    " 31/03/2025",
    "2025-02-30",
    "1/3/2025",
    "2025",
]
SHEET_COLUMNS = [
    "building",
    "room",
    "weight",
    "price",
    "area",
    "tag_text",
    "step_free",
    "revision",
]
COLUMNS = [
    "id",
    "ID",
    "peso",
    "pesos",
    "peso_2",
    "alto",
    "año",
    " peso",
    "2x",
    "42",
    "",
    "a b",
    "id\n",
]
TABLES = ["muros", "muros", "muros", "Muros", "salas", " salas", "1a"]
SCHEMA_NAMES = ["obra", "obra", "obra", "pg", "pgx", "information_schema", "o b"]
FRIENDLY_NAMES = [
    *BLANKS,
    "¿?",
    "PDFFinal año",
    "pdf final ano",
    "3D obraNueva",
    f"a{ACUTE}rea",
    "Área",
    "a1B c",
]
METHOD_IDS = [None, "", "math_add", "date_equal", "unknown"]
METHOD_CONFIGS = [
    *BLANKS,
    *[
        "null",
        "[]",
        '{"method_id": "a"}',
        '{"method_id": "a"} x',
        '[{"method_id": "a"',
        '{"method_id": 5}',
    ],
    '[3, "x", null, {"method_id": ""}, {"method_id": " b", "options": {"tolerance": 0.5, "seconds": 10, "op": "OR"}}]',
    ' [{"method_id": "a", "options": {"tolerance": "1", "seconds": 1e3, "op": 1}}, {"method_id": "c", "options": 1}]',
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def sample_rows(n: int, id_column: str | None, **pools: list) -> list[dict]:
        sampled = [
            {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(n)
        ]
        return (
            [{**row, id_column: row_id} for row_id, row in enumerate(sampled)]
            if id_column
            else sampled
        )

    def deduplicate(rows: list[dict], *key_columns: str) -> list[dict]:
        return list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return [*rows, *rng.sample(rows, len(rows) // 5), *rows[:1] * (len(rows) // 2)]

    def sample_arrays(pool: list) -> list:
        return [None, *(rng.choices(pool, k=rng.randrange(5)) for _ in range(25))]

    shared_pools = dict(
        element_code=CODES,
        project_code=[None, "", "P1", "P1", "p1"],
        category=[None, "", "Muros", "Ñ", "z"],
    )
    shared_pools |= dict(
        description=TEXTS,
        material=TEXTS,
        weight_kg=DOUBLES,
        tag_list=TAGS,
        fire_rated=FLAGS,
    )
    upload_pools = dict(loaded_at=EDGE_CASE_TIMESTAMPS, building=BUILDINGS, room=ROOMS)
    column_names = [*BLANKS, *COLUMNS]
    return {
        "model_elements": sample_rows(
            70,
            "element_id",
            **shared_pools | dict(element_code=CODES[::2]),
            barcode=[None, -1, *range(40)],
            quantity=AMOUNTS,
            unit_price=AMOUNTS,
            due_at=TIMES,
            serial_rule=[None, "", "^SN-[0-9]+$", "[0-9]{2}", "(", "*x", "["],
            replaced_by=[*[None] * 30, *CODES[:60], "GONE"],
        ),
        "site_records": sample_rows(
            160,
            "record_id",
            **shared_pools,
            barcode_text=[
                *BLANKS,
                "-1",
                "01",
                "1.0",
                "1e0",
                " 2 ",
                "x",
                *map(str, range(0, 120)),
            ],
            measured_qty=AMOUNTS,
            billed_price=AMOUNTS,
            installed_at=TIMES,
            received_at=EDGE_CASE_TIMESTAMPS,
            serial_no=[None, "", "SN-12", "sn-12", " SN-1"],
        )
        + [
            dict(
                record_id=1000 + index,
                received_at=rng.choice(EDGE_CASE_TIMESTAMPS),
                installed_at=EDGE_CASE_TIMESTAMPS[0],
                **fields,
            )
            for index, fields in enumerate(
                sample_rows(
                    80, None, element_code=["M-3", " m-3"], serial_no=[None, None, ""]
                )
            )
        ],
        "match_reviews": sample_rows(
            90,
            "review_id",
            element_id=[0] * 40 + [*range(80)],
            record_id=range(170),
            queued_at=EDGE_CASE_TIMESTAMPS,
            same_item=FLAGS,
        ),
        "raw_assets": add_duplicates(
            sample_rows(
                120,
                "row_id",
                **upload_pools,
                revision=[1, 2, 4, 7],
                asset_tag=[None, "t1", "T1", *(f"t{number}" for number in range(7))],
                element_code=CODES,
                asset_kind=[*BLANKS, "Silla", "silla ", "MESA"],
                asset_name=TEXTS,
                quantity=[
                    *BLANKS,
                    "1",
                    " -1.5 ",
                    "+2e2",
                    "1e999",
                    "1,5",
                    "NaN",
                    ".5",
                    "1d",
                ],
                weight=MEASURES,
                price=MEASURES,
                fire_rated=YES_NO,
                tag_text=LISTS,
                services=LISTS,
                installed_on=TIMESTAMP_STRINGS,
                lot=["Lote 0100", "x", None],
            )
        ),
        "raw_rooms": add_duplicates(
            sample_rows(
                40,
                "row_id",
                **upload_pools,
                room_use=TEXTS,
                area=MEASURES,
                max_load=MEASURES,
                step_free=YES_NO,
                required_kinds=LISTS,
            )
        ),
        "refine_config": sample_rows(
            150,
            "config_id",
            tabla=[None, *TABLES, *["raw_assets", "raw_rooms"] * 4],
            propiedad=[None, *COLUMNS[:5], *SHEET_COLUMNS],
            rol=[None, "llave_humana", "requisito", "requisito", "atributo", "otro"],
            orden_llave=[None, 1, 2],
            formato_entrada=[
                None,
                "texto",
                "numero",
                "numero",
                "si_no",
                "lista",
                "fecha",
            ],
            regla_limpieza=[
                None,
                None,
                "",
                "gone",
                "upper",
                "plain",
                "broken",
                "dollar",
            ],
            unidad_esperada=[None, "", "KG", "eur"],
            parametro=[None, "", ",", ";", "."],
            guardar=[*FLAGS, True, True, True],
        ),
        "cleaning_rules": [
            dict(regla="upper", patron="", caja="upper"),
            dict(
                regla="plain",
                patron="[ \\t]+",
                reemplazo=" ",
                sin_acentos=True,
                caja="lower",
            ),
            dict(regla="broken", patron="(", reemplazo="x", caja="UPPER"),
            dict(regla="dollar", patron="(e)", reemplazo="$1\\1"),
            dict(regla="digits", patron="[^0-9]"),
        ],
        "catalog_columns": add_duplicates(
            deduplicate(
                sample_rows(
                    500,
                    None,
                    table_schema=SCHEMA_NAMES,
                    table_name=TABLES,
                    table_type=["BASE TABLE", "VIEW"],
                    read_at=EDGE_CASE_TIMESTAMPS[:6],
                    column_name=COLUMNS,
                    ordinal_position=[1, 2, 3],
                    sample_value=[None, None, "", "1", "z", "Ñ", "sí", "a, b"],
                ),
                *("table_schema", "table_name", "read_at", "column_name"),
            )
        ),
        "structure_log": deduplicate(
            sample_rows(
                70,
                None,
                tabla=[*TABLES, "gone", "raw_rooms", "site_records"],
                columna_origen=[*COLUMNS, "room", "ROOM"],
                propiedad=column_names,
                valor_ejemplo=MEASURES,
                fecha_ultima_recepcion=TIMES,
                vigente=FLAGS,
                nota=TEXTS,
            ),
            *("tabla", "columna_origen"),
        ),
        "analysis_drafts": sample_rows(
            150,
            "draft_id",
            analysis_name=FRIENDLY_NAMES,
            schema_name=[None, " ", " obra", *SCHEMA_NAMES],
            tabla_a=[None, *TABLES],
            tabla_b=["gone", *TABLES],
            **{
                name: sample_arrays(column_names)
                for name in ("keys_a", "keys_b", "columns_a", "columns_b")
            },
            column_mapping=sample_arrays(
                [
                    None,
                    *sample_rows(
                        30,
                        None,
                        column_a=column_names,
                        column_b=[None, " ", "id", "ID "],
                    ),
                ]
            ),
            assignment_mode=[None, "global", "perPair", "perPair", "Global"],
            global_method=METHOD_IDS,
            pair_methods=sample_arrays(
                [
                    None,
                    *sample_rows(
                        20,
                        None,
                        pair_label=[None, "ID / ID", " PESO / ID ", "id / id"],
                        method_id=METHOD_IDS,
                    ),
                ]
            ),
            method_configs=METHOD_CONFIGS,
        ),
        "job_requests": add_duplicates(
            sample_rows(
                200,
                "request_id",
                submitted_at=EDGE_CASE_TIMESTAMPS,
                job_kind=[
                    None,
                    "Compare",
                    "compare",
                    "compare",
                    "compare",
                    "refine",
                    "worktable",
                ],
                payload=[
                    *BLANKS,
                    "[]",
                    "[{}]",
                    "{}",
                    "null",
                    '{"schemaName": "obra"} x',
                    *_generate_payloads(rng),
                ],
            )
        ),
        "saved_analyses": _saved_analyses(),
    }


def _generate_payloads(rng: random.Random) -> list[str]:
    tables = [None, "", " muros", "salas", *(f"t{number}" for number in range(60))]
    pools = {
        **dict.fromkeys(
            ("schemaName", "schema_name"), [None, "", "obra", "obra", " obra", "Obra"]
        ),
        **dict.fromkeys(("tableA", "tabla_a", "tableB", "targetTable"), tables),
        "sourceTable": [None, "muros", " salas", "t1", "1a"],
        **dict.fromkeys(("joinKeyA", "llave_cruce_b"), ["id"] * 8 + ["a b", True]),
        **dict.fromkeys(
            ("columnsA", "columnas_b", "calculationMethods"),
            ["a,b"] * 4 + ["a, ,b,", "a", ""],
        ),
    }
    payloads = [
        json.dumps({name: rng.choice(pool) for name, pool in pools.items()})
        for _ in range(80)
    ]
    return [*payloads, *(payload[:-1] for payload in payloads[:5])]


def _saved_analyses() -> list[dict]:
    defaults = dict(
        tabla_a="model_elements", tabla_b=" site_records", llave_cruce_a="element_code"
    )
    defaults |= dict(
        llave_cruce_b="element_code ", columnas_a="quantity,", columnas_b="serial_no"
    )
    defaults |= dict(metodos_calculo="math_sub")
    overrides = [
        dict(analysis_name="Same name", work_table_name="Copy"),
        dict(
            analysis_name="same name",
            llave_cruce_a="barcode",
            llave_cruce_b="barcode_text",
            work_table_name="",
        ),
        dict(
            columnas_a="tag_list",
            metodos_calculo="date_equal",
            work_table_name="Lists",
            group_by_columns="tag_list",
        ),
        dict(analysis_name=None, tabla_a=None, work_table_name="No table"),
        dict(
            tabla_b="structure_log",
            columnas_a="",
            work_table_name="Not offered",
            source_side="b",
        ),
        dict(
            columnas_b="serial_no,nothing",
            work_table_name="Twice",
            group_by_columns="category, category",
        ),
        dict(
            columnas_a="Quantity",
            metodos_calculo="x",
            work_table_name="Bad",
            group_by_columns="Category",
        ),
        dict(
            metodos_calculo="MATH_SUB",
            work_table_name="Count",
            group_by_columns="category",
            order_by_rules="n_rows",
        ),
        dict(
            columnas_a='["quantity"]',
            work_table_name="JSON",
            group_by_columns='["category"]',
        ),
        dict(
            llave_cruce_b=None,
            work_table_name="Sort",
            source_side="B",
            order_by_rules="tag_list\tDESC x, record_id",
        ),
    ]
    return [
        {"analysis_id": n, "analysis_name": f"Analysis {n}", **defaults, **override}
        for n, override in enumerate(overrides)
    ]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table as Parquet, empty if missing from ``tables``. Requires an active Spark session."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
