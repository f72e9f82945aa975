"""DuckDB SQL equivalents of the loading jobs."""

from clearway.sources.schemas import ACCIDENT_SCHEMA

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_FORMATS = {
    "int": (_INTEGER_PATTERN, "INTEGER"),
    "bigint": (_INTEGER_PATTERN, "BIGINT"),
    "double": (_DECIMAL_PATTERN, "DOUBLE"),
    "timestamp_ntz": (_TIMESTAMP_PATTERN + r"(\.[0-9]+)?", "TIMESTAMP"),
    "boolean": ("(?i)true|false", "BOOLEAN"),
    "string": ("(?s).+", "VARCHAR"),
}


def _try_cast(expr: str, type_name: str) -> str:
    pattern, sql_type = _FORMATS[type_name]
    value = f"left({expr}, 26)" if sql_type == "TIMESTAMP" else expr
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        THEN TRY_CAST({value} AS {sql_type}) END"""


_COLUMN_NAMES = ", ".join(ACCIDENT_SCHEMA.names)
_TYPED_COLUMNS = ", ".join(
    f"{_try_cast(f'fields[{position}]', column.dataType.simpleString())} AS {column.name}"
    for position, column in enumerate(ACCIDENT_SCHEMA, start=1)
)
_HAS_CAST_FAILURE = " OR ".join(
    f"(fields[{position}] <> '' AND {name} IS NULL)"
    for position, name in enumerate(ACCIDENT_SCHEMA.names, start=1)
)

_SPLIT_FIELDS_CTE = """split AS (
    SELECT line.*, head.line_text AS header, list_transform(
        regexp_extract_all(',' || line.line_text, ',((?:[^",]|"[^"]*"?)*)', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM accident_csv_lines line
    LEFT JOIN accident_csv_lines head ON head.file_name = line.file_name AND head.line_no = 1
)"""

VALIDATED_LINES_CTE = f"""{_SPLIT_FIELDS_CTE},
checked AS (
    SELECT *, CASE
        WHEN line_text = '' OR line_text = header THEN 'skipped'
        WHEN len(fields) <> 46 OR len(string_split(line_text, '"')) % 2 = 0 THEN 'shape'
        WHEN {_HAS_CAST_FAILURE} THEN 'type'
        WHEN accident_id IS NOT NULL AND severity BETWEEN 1 AND 4 THEN 'accepted'
        ELSE 'required' END AS verdict
    FROM (SELECT *, {_TYPED_COLUMNS} FROM split)
)"""

LOADED_ACCIDENTS = f"WITH {VALIDATED_LINES_CTE} SELECT {_COLUMN_NAMES} FROM checked WHERE verdict = 'accepted'"

MERGED_HISTORY = f"""
WITH {VALIDATED_LINES_CTE},
winners AS (
    SELECT {_COLUMN_NAMES} FROM checked WHERE verdict = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, CASE WHEN accident_id IN (SELECT accident_id FROM accident_history)
    THEN 'replaced' ELSE 'inserted' END AS merge_action
FROM winners
UNION ALL
SELECT {_COLUMN_NAMES}, 'kept' FROM accident_history ANTI JOIN winners USING (accident_id)
"""

LINE_COUNTS_BY_FILE = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (verdict = 'skipped') AS n_skipped,
    count(*) FILTER (verdict = 'shape') AS n_bad_shape,
    count(*) FILTER (verdict = 'type') AS n_bad_type,
    count(*) FILTER (verdict = 'required') AS n_bad_required,
    count(*) FILTER (verdict = 'accepted') AS n_accepted,
    count(DISTINCT accident_id) FILTER (verdict = 'accepted') AS n_accident_ids,
    min(start_time) FILTER (verdict = 'accepted') AS first_start,
    max(start_time) FILTER (verdict = 'accepted') AS last_start
FROM checked GROUP BY file_name
"""

INFERRED_TYPES = f"""
WITH {_SPLIT_FIELDS_CTE},
cells AS (
    SELECT file_name, line_no, line_text = header AS is_header, len(fields) AS width,
        unnest(fields) AS field, generate_subscripts(fields, 1)::INT AS column_no
    FROM split
)
SELECT head.file_name, head.column_no, head.field AS column_name,
    CASE WHEN count(cell.field) = 0 THEN 'string'
        WHEN bool_and({_try_cast("cell.field", "int")} IS NOT NULL) THEN 'int'
        WHEN bool_and({_try_cast("cell.field", "bigint")} IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell.field, '{_DECIMAL_PATTERN}')) THEN 'double'
        WHEN bool_and({_try_cast("cell.field", "timestamp_ntz")} IS NOT NULL
            AND length(cell.field) <= 29) THEN 'timestamp'
        WHEN bool_and(lower(cell.field) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    count(cell.field) AS n_values
FROM (SELECT * FROM cells WHERE line_no = 1) head
LEFT JOIN (SELECT * FROM cells WHERE NOT is_header AND field <> '') cell
    USING (file_name, column_no, width)
GROUP BY head.file_name, head.column_no, head.field
"""
