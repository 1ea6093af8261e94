"""Independent DuckDB SQL reference implementations of this package's queries, used in tests."""

from farelake.schemas import GREEN_TRIP, GREEN_TRIP_WITH_CONGESTION, ZONE

_TYPE_PATTERNS = {
    "int": r"[-+]?\d+",
    "bigint": r"[-+]?\d+",
    "double": r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?",
    "timestamp": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def try_cast_sql(expr: str, type_name: str) -> str:
    """Build SQL that casts a string expression to `type_name`, yielding null if it is invalid."""
    if type_name == "string":
        return expr
    matches_pattern = f"regexp_full_match({expr}, '{_TYPE_PATTERNS[type_name]}')"
    return f"CASE WHEN {matches_pattern} THEN try_cast({expr} AS {type_name}) END"


FIELDS = """list_transform(
    regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1), lambda f: nullif(trim(f, '"'), ''))"""

SPLIT_LINES = f"""
SELECT file_name, {FIELDS} AS fields,
       line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
FROM green_lines WHERE trim(line, ' ') <> ''
"""

TYPED_FIELDS = {
    field.name: try_cast_sql(f"fields[{position}]", field.dataType.simpleString())
    for position, field in enumerate(GREEN_TRIP, 1)
}

CSV_RAW_SCAN = f"""
SELECT file_name, {", ".join(f"fields[{n + 1}] AS c{n}" for n in range(20))} FROM ({SPLIT_LINES})
"""

_FIELDS_BY_HEADER = (
    f"l.fields[list_position(h.names, '{name}')] AS {name}"
    for name in GREEN_TRIP_WITH_CONGESTION.names
)

CSV_HEADER_SCAN = f"""
WITH lines AS ({SPLIT_LINES}),
h AS (SELECT file_name, list_transform(fields, lambda f: lower(f)) AS names
      FROM lines WHERE is_header)
SELECT file_name, {", ".join(_FIELDS_BY_HEADER)} FROM lines l JOIN h USING (file_name) WHERE NOT is_header
"""

CSV_TYPED_READ = f"""
SELECT {", ".join(f"{value} AS {name}" for name, value in TYPED_FIELDS.items())}, file_name
FROM ({SPLIT_LINES}) WHERE NOT is_header
"""

_TYPE_INFERENCE_CASES = (
    f"WHEN count({try_cast_sql('field', name)}) = count(*) THEN '{name}'"
    for name in _TYPE_PATTERNS
)

CSV_SCHEMA_INFERENCE = f"""
WITH cells AS (
    SELECT file_name, is_header, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS field
    FROM ({SPLIT_LINES})),
types AS (
    SELECT file_name, column_no, CASE {" ".join(_TYPE_INFERENCE_CASES)} END AS data_type
    FROM cells WHERE NOT is_header AND field IS NOT NULL GROUP BY file_name, column_no)
SELECT file_name, column_no, coalesce(field, '') AS column_name,
       coalesce(data_type, 'string') AS data_type
FROM cells LEFT JOIN types USING (file_name, column_no) WHERE is_header
"""

PAYMENT_OBJECTS = """
SELECT line_no, line, CASE WHEN json_valid(line) AND trim(line) LIKE '{%' THEN line END AS object
FROM payment_lines WHERE trim(line, ' ') <> ''
"""

PAYMENT_TYPES_LOAD = f"""
SELECT (object ->> 'payment_type')::BIGINT AS payment_type, object ->> 'label' AS payment_label,
       CASE WHEN object IS NULL THEN line END AS corrupt_line
FROM ({PAYMENT_OBJECTS})
"""

# Excludes modified_at, which depends on when the query runs.
LANDED_FILE_INVENTORY = """
SELECT file_name, sum(strlen(line) + 1)::BIGINT AS size_bytes, count(*) AS line_count,
       array_to_string(list(line ORDER BY line_no)[1:3], chr(10)) AS preview
FROM green_lines GROUP BY file_name
"""

# Excludes file_count, which depends on the number of tasks.
VENDOR_PARTITIONED_WRITE = """
SELECT vendorid, count(*) AS row_count, sum(total_amount) AS total_amount
FROM green_trips GROUP BY vendorid
"""

MANAGED_TABLE_DESCRIBE = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
           true AS is_nullable, {field.name == "vendorid"} AS is_partition,
           count({field.name}) AS filled_rows
    FROM green_trips""" for field in GREEN_TRIP)

_ZONE_VALUES = (
    f"if(types[{n}] LIKE '%int', try_cast(fields[{n}] AS BIGINT)::TEXT, fields[{n}]) AS {name}"
    for n, name in enumerate(ZONE.names, 1)
)

CSV_INFERRED_READ = f"""
WITH green_lines AS (SELECT 'zones' AS file_name, * FROM zone_lines),
inferred AS (SELECT list(data_type ORDER BY column_no) AS types FROM ({CSV_SCHEMA_INFERENCE}))
SELECT {", ".join(_ZONE_VALUES)}, array_to_string(types, ',') AS inferred_types
FROM ({SPLIT_LINES}), inferred WHERE NOT is_header
"""

# Excludes location, size_bytes and created_at, which vary between runs.
CATALOG_TABLE_PROPERTIES = """
SELECT 'trips' AS table_name, true AS is_managed, 'parquet' AS data_format,
       NULL::TEXT AS partition_columns, NULL::TEXT AS table_comment, 19 AS column_count,
       count(*) AS row_count
FROM green_trips
UNION ALL
SELECT 'rides', true, 'parquet', 'vendorid', 'Yellow rides', 19, count(*) FROM yellow_rides
UNION ALL
SELECT 'zones', true, 'parquet', NULL, 'Zone list', 4, count(*) FROM taxi_zones
"""
