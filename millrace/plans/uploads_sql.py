"""DuckDB reference queries for the jobs in ``uploads``."""

from millrace.plans.sheets_sql import infer_column_types_sql

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\n]*)'


def _parse_fields_sql(record: str) -> str:
    """Build SQL that splits a CSV record into unquoted fields, yielding null if it is empty or malformed."""
    unquote_expr = """IF(field[1] = '"', replace(field[2:-2], '""', '"'), field)"""
    return f"""IF({record} != '' AND regexp_full_match({record}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'),
                  [{unquote_expr} FOR field IN regexp_extract_all({record} || ',', '{_CSV_FIELD_PATTERN},', 1)], NULL)"""


CSV_CELLS = f"""
SELECT upload_id, record_pos, unnest(IF(fine, range(1, len(fields) + 1), [0]))::INT AS field_no,
       unnest(IF(fine, fields, [NULL])) AS cell
FROM (
    SELECT upload_id, record_pos, {_parse_fields_sql("record_text")} AS fields,
           len(fields) = len({_parse_fields_sql("header_text")}) AS fine
    FROM upload_records JOIN uploads USING (upload_id) WHERE record_text != ''
)
"""

CSV_TABLE_SCHEMAS = rf"""
WITH RECURSIVE headers AS (
    SELECT upload_id, unnest(range(1, len(fields) + 1))::INT AS position, unnest(fields) AS header
    FROM (SELECT upload_id, {_parse_fields_sql("header_text")} AS fields FROM uploads)
), plain AS (
    SELECT *, regexp_replace(regexp_replace(header, '[^A-Za-z0-9]+', '_', 'g'), '_$', '') AS stripped,
           lower(regexp_replace(IF(stripped = '', 'col' || position, stripped), '^(\d)', '_\1'))[1:63] AS cut,
           IF(cut IN ('user', 'table', 'index', 'group', 'order', 'by', 'select', 'from'), '_' || cut, cut) AS base
    FROM headers
), named AS (
    SELECT upload_id, 0 AS position, ['id'] AS taken FROM uploads
    UNION ALL
    SELECT p.upload_id, p.position, list_append(taken, [
        name FOR name IN [base || IF(n = 0, '', n::VARCHAR) FOR n IN range(p.position + 1)]
        IF NOT list_contains(taken, name)
    ][1])
    FROM named JOIN plain p ON p.upload_id = named.upload_id AND p.position = named.position + 1
), types AS (
    {infer_column_types_sql(f"(SELECT upload_id, field_no AS position, cell FROM ({CSV_CELLS}))", "upload_id, position", 100)}
)
SELECT upload_id, position, header, taken[-1] AS column_name, coalesce(column_type, 'VARCHAR(255)') AS column_type
FROM headers JOIN named USING (upload_id, position) LEFT JOIN types USING (upload_id, position)
"""

LOAD_REPORT = rf"""
WITH files AS (
    SELECT upload_id, layout, records,
           lower(regexp_replace(regexp_replace(file_name, '\.[^.]*$', ''), '[^\pL\pN]', '', 'g')) AS table_name,
           CASE WHEN content_type != 'text/csv' THEN 'wrong_type' WHEN table_name = '' THEN 'bad_name'
                WHEN layout IS NULL OR malformed THEN 'malformed' WHEN records IS NULL THEN 'empty' END AS refusal
    FROM uploads
    LEFT JOIN (
        SELECT upload_id, list(column_name || ' ' || column_type ORDER BY position) AS layout
        FROM ({CSV_TABLE_SCHEMAS}) GROUP BY upload_id
    ) USING (upload_id)
    LEFT JOIN (
        SELECT upload_id, count(DISTINCT record_pos) AS records, bool_or(field_no = 0) AS malformed
        FROM ({CSV_CELLS}) GROUP BY upload_id
    ) USING (upload_id)
), judged AS (
    SELECT *, arg_min(layout, upload_id) FILTER (refusal IS NULL) OVER (PARTITION BY table_name) AS first_layout,
           coalesce(refusal, IF(layout = first_layout, 'loaded', 'mismatch')) AS status,
           IF(status = 'loaded', records, 0) AS rows_loaded
    FROM files
)
SELECT upload_id, table_name, status, rows_loaded,
       IF(status = 'loaded', (sum(rows_loaded) OVER w)::BIGINT - rows_loaded + 1, NULL) AS first_id,
       IF(status = 'loaded', (sum(rows_loaded) OVER w)::BIGINT, NULL) AS last_id
FROM judged WINDOW w AS (PARTITION BY table_name ORDER BY upload_id)
"""
