"""DuckDB SQL fragments and expression builders shared across queries."""

JOIN_ON_CODE = "model_elements a JOIN site_records b ON a.element_code = b.element_code"
MID_YEAR = "TIMESTAMP '2025-07-01'"
WHITE_SPACE = r"[\t-\r\x{85}\pZ]"


def trim(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def cell(text: str) -> str:
    """Trim a string, returning null if it is blank."""
    return f"nullif({trim(text)}, '')"


def normal(text: str) -> str:
    """Normalize a string by trimming and lowercasing it."""
    return f"lower({trim(text)})"


def items(list_expr: str) -> str:
    """Trim the items of a list and drop the blank ones."""
    return f"list_filter(list_transform({list_expr}, lambda item: {trim('item')}), lambda item: item <> '')"


def names(list_expr: str) -> str:
    """Apply ``items``, returning an empty list for null input."""
    return f"coalesce({items(list_expr)}, [])"


def split_comma_list(text: str) -> str:
    """Split a comma-separated string into trimmed, non-blank names."""
    return names(f"string_split({text}, ',')")


def split_cell(text: str, separator: str) -> str:
    """Split a raw cell into trimmed, non-blank items, returning null if the cell is blank."""
    return items(f"string_split({cell(text)}, '{separator}')")


def apply_cleaning_rule(text: str) -> str:
    """Apply a cleaning rule to a string. The rule's columns must be in scope."""
    escaped_replacement = r"replace(coalesce(reemplazo, ''), '\', '\\')"
    replaced = f"coalesce(try(regexp_replace({text}, nullif(patron, ''), {escaped_replacement}, 'g')), {text})"
    normalized = (
        f"CASE WHEN sin_acentos THEN strip_accents({replaced}) ELSE {replaced} END"
    )
    return cell(
        f"CASE caja WHEN 'upper' THEN upper({normalized}) WHEN 'lower' THEN lower({normalized}) ELSE {normalized} END"
    )


def is_identifier(name: str) -> str:
    """Check whether the name is a valid identifier."""
    return f"regexp_full_match({name}, '[A-Za-z_][A-Za-z0-9_]*')"


def has_word(name: str) -> str:
    """Check whether the name has an ASCII letter or digit after stripping accents, as needed to derive a table name."""
    return f"coalesce(regexp_matches(strip_accents({name}), '[A-Za-z0-9]'), false)"


def flag(text: str) -> str:
    """Parse a yes/no string as a boolean."""
    return (
        f"CASE WHEN {normal(text)} IN ('si', 'sí', 's', 'yes', 'y', 'true', '1') THEN true "
        f"WHEN {normal(text)} IN ('no', 'n', 'false', '0') THEN false END"
    )


_MEASURE_PATTERN = (
    "(?s)^([+-]?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?:[.][0-9]+)?) *([^0-9 .,].*)?$"
)


def parse_amount(text: str, decimal_comma: str = "false") -> str:
    """Parse the numeric value of a trimmed measurement, returning null if it is malformed."""
    normalized = (
        f"CASE WHEN {decimal_comma} THEN translate({text}, '.,', ',.') ELSE {text} END"
    )
    return f"try_cast(replace(regexp_extract({normalized}, '{_MEASURE_PATTERN}', 1), ',', '') AS DOUBLE)"


def parse_unit(text: str) -> str:
    """Extract the lowercased unit from a well-formed measurement."""
    return f"lower(regexp_replace({text}, '^[+-]?[0-9.,]+ *', ''))"


def parse_amount_in_unit(
    text: str, expected_unit: str, decimal_comma: str = "false"
) -> str:
    """Parse the numeric value of a raw measurement with the expected unit or no unit; otherwise return null."""
    return f"CASE WHEN {parse_unit(trim(text))} IN ('', '{expected_unit}') THEN {parse_amount(trim(text), decimal_comma)} END"


def diff_seconds(end: str, start: str) -> str:
    """Compute ``end`` minus ``start`` in whole seconds, truncated toward zero."""
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def code_point_distance(function: str, a: str, b: str) -> str:
    """Apply a string distance function after mapping each character to one byte, since DuckDB compares bytes."""
    alphabet = (
        f"array_to_string(list_sort(list_distinct(string_split({a} || {b}, ''))), '')"
    )
    ascii_chars = "array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '')"
    return f"{function}(translate({a}, {alphabet}, {ascii_chars}), translate({b}, {alphabet}, {ascii_chars}))"


def name_similarity(a: str, b: str) -> str:
    """Compute the case-insensitive Levenshtein similarity of two names."""
    a, b = f"lower({a})", f"lower({b})"
    return f"(1 - {code_point_distance('levenshtein', a, b)} / greatest(length({a}), length({b}), 1))"


def human_key(*columns: str) -> str:
    """Build a pipe-delimited natural key from the trimmed, uppercased columns."""
    return " || '|' || ".join(f"upper({cell(column)})" for column in columns)


ASSET_KEY = human_key("building", "room", "asset_tag")
# Recursive CTEs that find each code's successor and final replacement. Chains that hit a cycle stay unresolved.
REPLACEMENT_CTES = """
codes AS (
    SELECT element_code, min(replaced_by) AS successor FROM model_elements WHERE element_code IS NOT NULL GROUP BY ALL),
ends AS (
    SELECT unnest([element_code, successor]) AS code FROM codes
    EXCEPT SELECT element_code FROM codes WHERE successor IS NOT NULL),
resolved(element_code, final_code, hops) AS (
    SELECT code, code, 0 FROM ends WHERE code IS NOT NULL
    UNION ALL
    SELECT codes.element_code, final_code, hops + 1 FROM resolved JOIN codes ON successor = resolved.element_code)"""
SETTINGS = """(
    SELECT * FROM refine_config WHERE tabla IS NOT NULL AND propiedad IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tabla, propiedad ORDER BY config_id DESC) = 1)"""
DISTINCT_ASSETS = "(SELECT DISTINCT * FROM raw_assets)"
DATA_COLUMNS = """(
    SELECT table_name, column_name, ordinal_position, data_type FROM information_schema.columns
    WHERE table_name IN ('model_elements', 'site_records', 'raw_assets', 'raw_rooms'))"""


def unpivot_tables(*tables: str) -> str:
    """Unpivot the tables to one row per cell, cast to string, with ``table_name``, ``row_no`` and ``column_name``."""
    return "({})".format(
        " UNION ALL ".join(
            f"""SELECT '{table}' AS table_name, * FROM (
            SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM {table})
            UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))"""
            for table in tables
        )
    )


def json_text(document: str, path: str) -> str:
    """Extract the string at a path in a valid JSON document, returning null for non-string values."""
    json_args = f"{document}, '$.{path}'"
    return f"CASE WHEN json_type({json_args}) = 'VARCHAR' THEN json_extract_string({json_args}) END"
