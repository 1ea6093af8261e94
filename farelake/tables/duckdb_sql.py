"""Independent DuckDB SQL reference implementations of this package's queries, used in tests."""

from farelake.schemas import GREEN_TRIP_KEY
from farelake.sources.duckdb_sql import (
    SPLIT_LINES,
    TYPED_FIELDS,
    VENDOR_PARTITIONED_WRITE,
)
from farelake.trips.duckdb_sql import TRIP_COLUMNS

TRIP_KEY_COLUMNS = ", ".join(GREEN_TRIP_KEY)

_FLAGS_PER_KEY = f"""
SELECT {TRIP_KEY_COLUMNS}, count(*) AS flags, min(store_and_fwd_flag) AS flag
FROM (SELECT DISTINCT {TRIP_KEY_COLUMNS}, store_and_fwd_flag FROM green_changes) GROUP BY ALL
"""


def update_rate_code_sql(trips: str) -> str:
    """Return SQL that selects `trips` with the rate code set to 2 for vendor 4."""
    return (
        f"SELECT * REPLACE (if(vendorid = 4, 2, ratecodeid) AS ratecodeid) FROM {trips}"
    )


def merge_changes_sql(trips: str) -> str:
    """Return SQL that selects `trips` merged with the corrections in `green_changes`."""
    return f"""
    SELECT t.* REPLACE (if(flags = 1, flag, store_and_fwd_flag) AS store_and_fwd_flag)
    FROM {trips} t LEFT JOIN ({_FLAGS_PER_KEY}) USING ({TRIP_KEY_COLUMNS})
    UNION ALL
    SELECT c.* FROM green_changes c ANTI JOIN {trips} USING ({TRIP_KEY_COLUMNS})"""


TABLE_APPEND = "SELECT * FROM green_trips UNION ALL SELECT * FROM green_appends"

TABLE_UPDATE = update_rate_code_sql("green_trips")

TABLE_DELETE = (
    "SELECT * FROM green_trips WHERE total_amount IS NULL OR total_amount > 0"
)

TABLE_MERGE = merge_changes_sql(f"({TABLE_APPEND})")

TABLE_MERGE_CONFLICTS = f"""
SELECT c.* FROM green_changes c
JOIN ({_FLAGS_PER_KEY}) USING ({TRIP_KEY_COLUMNS}) SEMI JOIN ({TABLE_APPEND}) USING ({TRIP_KEY_COLUMNS}) WHERE flags > 1
"""

TABLE_VERSION_DIFF = f"""
SELECT {TRIP_COLUMNS}, count(*) FILTER (version = 0) AS copies_before,
       count(*) FILTER (version = 1) AS copies_after
FROM (SELECT *, 0 AS version FROM ({TABLE_APPEND}) UNION ALL SELECT *, 1 FROM ({TABLE_MERGE}))
GROUP BY ALL HAVING copies_before <> copies_after
"""

TABLE_SCHEMA_EVOLUTION = (
    "SELECT * FROM green_trips UNION ALL BY NAME SELECT * FROM green_february"
)

_CAST_FAILURE_COUNTS = ", ".join(
    f"count(*) FILTER (NOT is_header AND fields[{position}] IS NOT NULL AND ({cast_expr}) IS NULL)"
    for position, cast_expr in enumerate(TYPED_FIELDS.values(), 1)
)

TABLE_SCHEMA_ENFORCEMENT = f"""
SELECT file_name, data_rows, list_sum(unfit)::BIGINT AS unfit_values,
       {list(TYPED_FIELDS)}[list_position(list_transform(unfit, lambda n: n > 0), true)]
           AS first_unfit_column,
       unfit_values = 0 AS accepted, if(accepted, data_rows, 0) AS stored_rows
FROM (SELECT file_name, count(*) FILTER (NOT is_header) AS data_rows, [{_CAST_FAILURE_COUNTS}] AS unfit
      FROM ({SPLIT_LINES}) GROUP BY file_name)
"""

TABLE_ADD_CHECK = f"""
WITH trips AS ({TABLE_APPEND}),
attempts AS (
    SELECT max_passengers, (SELECT count(*) FROM trips) AS checked_rows,
           (SELECT count(*) FROM trips WHERE passenger_count > max_passengers) AS violating_rows
    FROM (VALUES (6), (9)) limits(max_passengers))
SELECT *, violating_rows = 0 AS accepted,
       count(*) FILTER (violating_rows = 0) OVER (ORDER BY max_passengers) AS table_version
FROM attempts
"""

TABLE_ENFORCE_CHECK = """
SELECT *, sum(if(accepted, offered_rows, 0)) OVER (ORDER BY vendorid NULLS FIRST)::BIGINT
          AS table_rows
FROM (SELECT vendorid, count(*) AS offered_rows,
             count(*) FILTER (passenger_count > 9) AS violating_rows,
             violating_rows = 0 AS accepted
      FROM green_february GROUP BY vendorid)
"""

# Excludes the two file counts, which depend on file size.
TABLE_COMPACT = VENDOR_PARTITIONED_WRITE

_ROW_AND_FLAGGED_COUNTS = (
    "count(*), count(*) FILTER (vendorid = 3 AND store_and_fwd_flag = 'Y')"
)

TABLE_TIMESTAMP_AS_OF = f"""
WITH versions(table_version, committed_at, row_count, flagged_rows) AS (
    SELECT 0::BIGINT, TIMESTAMP '2025-02-01', {_ROW_AND_FLAGGED_COUNTS} FROM green_trips
    UNION ALL SELECT 1, TIMESTAMP '2025-02-02', {_ROW_AND_FLAGGED_COUNTS} FROM ({TABLE_APPEND})
    UNION ALL SELECT 2, TIMESTAMP '2025-02-03', {_ROW_AND_FLAGGED_COUNTS} FROM ({TABLE_MERGE})),
reads AS (
    SELECT unnest(['2025-01-31 23:59:59', '2025-02-01 12:00:00', '2025-02-02 00:00:00',
                   '2025-02-02 23:59:59', '2025-02-03 00:00:00']::TIMESTAMP[]) AS read_at)
SELECT read_at, table_version, row_count, flagged_rows
FROM reads ASOF LEFT JOIN versions ON read_at >= committed_at
"""

TABLE_OVERWRITE_RESTORE = """
SELECT table_version, vendorid, count(*) AS row_count, sum(total_amount) AS total_amount
FROM (SELECT 0::BIGINT AS table_version, * FROM green_trips
      UNION ALL SELECT 1, * FROM green_appends
      UNION ALL SELECT 2, * FROM green_trips)
GROUP BY ALL
"""

# Excludes committed_at. An update or delete rewrites the vendor's rows in each affected load.
TABLE_HISTORY = """
WITH trips AS (
    SELECT vendorid, total_amount, 0 AS load FROM green_trips
    UNION ALL SELECT vendorid, total_amount, 1 FROM green_appends),
updated AS (
    SELECT vendorid, count(*) AS total, count(*) FILTER (total_amount <= 0) AS deleted
    FROM trips GROUP BY vendorid, if(vendorid = 4, 2, load)),
slices_left(n) AS (
    SELECT count(*) FILTER (deleted = 0)
           + count(DISTINCT [vendorid]) FILTER (deleted BETWEEN 1 AND total - 1)
    FROM updated),
steps(table_version, operation, rows_written, slices) AS (
    SELECT 0::BIGINT, 'create', count(*), count(DISTINCT [vendorid]) FROM green_trips
    UNION ALL
    SELECT 1, 'append', count(*) FILTER (load = 1), count(DISTINCT [vendorid, load]) FROM trips
    UNION ALL
    SELECT 2, 'update', count(*) FILTER (vendorid = 4), (SELECT count(*) FROM updated) FROM trips
    UNION ALL
    SELECT 3, 'delete', coalesce(sum(total - deleted) FILTER (deleted > 0), 0)::BIGINT,
           (FROM slices_left)
    FROM updated
    UNION ALL
    SELECT 4, 'append', count(*), count(DISTINCT [vendorid]) + (FROM slices_left)
    FROM green_february),
effects(table_version, predicate, rows_inserted, rows_updated, rows_deleted) AS (
    SELECT 0, NULL, count(*), 0, 0 FROM green_trips
    UNION ALL SELECT 1, NULL, count(*), 0, 0 FROM green_appends
    UNION ALL SELECT 2, 'vendorid = 4', 0, count(*), 0 FROM trips WHERE vendorid = 4
    UNION ALL SELECT 3, 'total_amount <= 0', 0, 0, count(*) FROM trips WHERE total_amount <= 0
    UNION ALL SELECT 4, NULL, count(*), 0, 0 FROM green_february)
SELECT steps.table_version, operation, effects.* EXCLUDE (table_version), rows_written, slices,
       NULL::TEXT AS metrics
FROM steps JOIN effects USING (table_version)
"""

TABLE_REPAIR_COMMANDS = f"""
WITH counts AS (
    SELECT count(*) FILTER (passenger_count > 6) AS crowded, count(*) FILTER (refund) AS refunds,
           count(*) FILTER (passenger_count > 6 AND NOT refund) AS still_crowded,
           count(*) FILTER (vendorid = 4 AND NOT refund) AS of_vendor,
           'passenger_count is null or passenger_count <= 6' AS few
    FROM (SELECT *, (total_amount <= 0) IS TRUE AS refund FROM ({TABLE_APPEND}))),
commands(command_no, operation, predicate, accepted, rows_inserted, rows_updated, rows_deleted) AS (
    SELECT 1, 'append', NULL, true, count(*), 0, 0 FROM green_appends
    UNION ALL SELECT 2, 'add_check', few, crowded = 0, 0, 0, 0 FROM counts
    UNION ALL SELECT 3, 'delete', 'total_amount <= 0', true, 0, 0, refunds FROM counts
    UNION ALL SELECT 4, 'update', 'passenger_count > 6', true, 0, still_crowded, 0 FROM counts
    UNION ALL SELECT 5, 'add_check', few, true, 0, 0, 0 FROM counts
    UNION ALL SELECT 6, 'update', 'vendorid = 4', of_vendor = 0, 0, 0, 0 FROM counts)
SELECT *, count(*) FILTER (accepted) OVER so_far AS table_version,
       (SELECT count(*) FROM green_trips) + sum(rows_inserted - rows_deleted) OVER so_far::BIGINT
           AS row_count
FROM commands WINDOW so_far AS (ORDER BY command_no)
"""

_ROW_AND_OVER_CAPACITY_COUNTS = (
    "count(*) AS total, count(*) FILTER (passenger_count > 9) AS crowded"
)

TABLE_DROP_RECREATE = f"""
WITH created AS (SELECT {_ROW_AND_OVER_CAPACITY_COUNTS} FROM green_trips),
filled AS (SELECT {_ROW_AND_OVER_CAPACITY_COUNTS} FROM ({TABLE_APPEND})),
anew AS (SELECT {_ROW_AND_OVER_CAPACITY_COUNTS} FROM green_february)
SELECT 1 AS step_no, true AS table_exists, 0::BIGINT AS table_version, 19 AS column_count,
       0 AS check_count, total AS row_count, crowded AS crowded_rows
FROM created
UNION ALL SELECT 2, true, 1, 19, 0, total, crowded FROM filled
UNION ALL SELECT 3, true, if(crowded = 0, 2, 1), 19, (crowded = 0)::INT, total, crowded FROM filled
UNION ALL SELECT unnest([4, 5]), false, NULL, NULL, NULL, NULL, NULL
UNION ALL SELECT 6, true, 0, 20, 0, total, crowded FROM anew
UNION ALL SELECT 7, true, 1, 20, 0, 2 * total, 2 * crowded FROM anew
"""

TABLE_EXPIRE_VERSIONS = f"""
WITH trips AS ({TABLE_APPEND})
SELECT 2::BIGINT AS table_version, true AS readable, count(*) AS row_count,
       sum(total_amount) AS total_amount
FROM trips
UNION ALL
SELECT 3, true, count(*), sum(total_amount) FROM trips WHERE (total_amount <= 0) IS NOT TRUE
UNION ALL SELECT unnest([0, 1]), false, NULL, NULL
"""
