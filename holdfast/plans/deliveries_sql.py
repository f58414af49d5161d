"""DuckDB SQL reference queries for the CSV delivery jobs."""

from holdfast.sources.schemas import FEATURE_TYPES

_TYPES = {"customer_id": "bigint", **FEATURE_TYPES, "churn": "int"}
_IS_INTEGER = "regexp_full_match(value, '[+-]?[0-9]+')"
_IS_DECIMAL = (
    r"regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
)

_FIELDS = f"""
expected AS (
    SELECT * FROM (
        SELECT unnest({list(_TYPES)}) AS column_name, unnest({list(_TYPES.values())}) AS type,
            unnest(generate_series(1, {len(_TYPES)}))::INT AS expected_no
    ), (SELECT unnest(['labelled', 'scoring']) AS file_kind)
    WHERE file_kind = 'labelled' OR column_name != 'churn'),
lines AS (
    SELECT *, line_no = min(line_no) OVER file AS is_header,
        arg_min(line_text, line_no) OVER file AS header_text,
        regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),', 1) AS raw_fields
    FROM delivery_lines WINDOW file AS (PARTITION BY file_name)),
fields AS (
    SELECT *, IF(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw) AS field FROM (
        SELECT line_id, file_name, file_kind, is_header, unnest(raw_fields) AS raw,
            generate_subscripts(raw_fields, 1)::INT AS column_no
        FROM lines)),
headers AS (
    SELECT file_name, file_kind, column_no, field AS column_name FROM fields WHERE is_header),
data_lines AS (
    SELECT *, len(raw_fields)
        = (SELECT count(*) FROM headers WHERE file_name = lines.file_name) AS is_complete
    FROM lines WHERE NOT is_header AND line_text != ''),
cells AS (
    SELECT line_id, headers.*, IF(
        field IN ('', 'NA', 'N/A', 'NaN', 'nan', 'None', 'null', 'NULL'), NULL, field) AS value
    FROM fields JOIN headers USING (file_name, column_no))"""

_CHECKED = f"""{_FIELDS},
findings AS (
    SELECT line_id,
        arg_min(column_name, column_no) FILTER (value IS NOT NULL AND NOT CASE type
            WHEN 'int' THEN {_IS_INTEGER} AND try_cast(value AS INT) IS NOT NULL
            WHEN 'bigint' THEN {_IS_INTEGER} AND try_cast(value AS BIGINT) IS NOT NULL
            WHEN 'double' THEN {_IS_DECIMAL} AND isfinite(try_cast(value AS DOUBLE)) IS TRUE
            ELSE true END) AS unfit,
        min(value) FILTER (column_name = 'customer_id') AS id,
        min(try_cast(value AS INT)) FILTER (column_name = 'churn') AS label
    FROM cells JOIN expected USING (file_kind, column_name) GROUP BY line_id),
checked AS (
    SELECT line_id, file_name, file_kind, line_no, unfit, CASE
        WHEN NOT is_complete THEN 'field_count'
        WHEN unfit IS NOT NULL THEN 'bad_number'
        WHEN id IS NULL THEN 'missing_id'
        WHEN file_kind = 'labelled' AND (label IN (0, 1)) IS NOT TRUE THEN 'bad_label' END AS reason
    FROM data_lines LEFT JOIN findings USING (line_id))"""

CSV_HEADER_DRIFT = f"""
WITH {_FIELDS},
places AS (
    SELECT file_name, column_name, expected_no, column_no AS found_no,
        expected_no IS NOT NULL AND column_no IS NOT NULL AS is_shared
    FROM (FROM (SELECT DISTINCT file_name, file_kind FROM headers) JOIN expected USING (file_kind))
    FULL JOIN headers USING (file_name, column_name))
SELECT file_name, column_name, CASE
    WHEN found_no IS NULL THEN 'missing' WHEN expected_no IS NULL THEN 'extra'
    WHEN rank() OVER (PARTITION BY file_name, is_shared ORDER BY expected_no)
        != rank() OVER (PARTITION BY file_name, is_shared ORDER BY found_no) THEN 'moved'
    END AS issue, expected_no, found_no
FROM places QUALIFY issue IS NOT NULL
"""

CSV_TYPE_INFERENCE = f"""
WITH {_FIELDS},
counted AS (
    SELECT line_id, file_name, column_no, value FROM cells
    WHERE line_id IN (
        SELECT line_id FROM data_lines WHERE is_complete AND line_text != header_text))
SELECT file_name, column_no, column_name, count(value) AS value_count,
    count(line_id) - count(value) AS missing_count, CASE
    WHEN value_count = 0 THEN 'empty'
    WHEN missing_count = 0 AND bool_and({_IS_INTEGER}) THEN 'integer'
    WHEN bool_and({_IS_DECIMAL}) THEN 'float'
    WHEN missing_count = 0 AND bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
    ELSE 'text' END AS inferred_type
FROM headers LEFT JOIN counted USING (file_name, column_no)
GROUP BY file_name, column_no, column_name
"""

CSV_REJECTED_LINES = f"""
WITH {_CHECKED}
SELECT line_id, file_name, line_no, reason, IF(reason = 'bad_number', unfit, NULL) AS column_name
FROM checked WHERE reason IS NOT NULL
"""

INGEST_CUSTOMER_CSV = f"""
WITH {_CHECKED},
records AS (
    SELECT line_id, map(list(column_name), list(value)) AS record
    FROM cells JOIN expected USING (file_kind, column_name) GROUP BY line_id)
SELECT line_id, file_name, file_kind, line_no,
    {", ".join(f"try_cast(record['{name}'] AS {dtype}) AS {name}" for name, dtype in _TYPES.items())}
FROM checked JOIN records USING (line_id) WHERE reason IS NULL
"""
