"""Independent DuckDB SQL reference implementations of this package's queries, used in tests."""

from farelake.sources.duckdb_sql import CSV_TYPED_READ, FIELDS, try_cast_sql
from farelake.tables.duckdb_sql import TABLE_APPEND
from farelake.trips.duckdb_sql import (
    DATE_COLUMNS,
    DERIVED_COLUMNS,
    COLUMNS_WITH_DEFAULTS,
    REPORT_COLUMNS,
    PAYMENT_LABELS,
    POSITIVE_VALUES_PREDICATE,
    PREPARED_TRIPS,
    TRIP_COLUMNS,
    clean,
    month_filter_sql,
)

VALID_RIDE_PREDICATE = "totalamount > 0 AND tripdistance > 0"
VALID_RIDES = f"SELECT * FROM yellow_rides WHERE {VALID_RIDE_PREDICATE}"
RIDE_AGGREGATES = """count(*) AS totalrides, sum(tripdistance) AS totaldistance,
            sum(totalamount) AS totalamount"""

GREEN_TRIPS_JOB = f"""
SELECT {REPORT_COLUMNS}, {DATE_COLUMNS}, {DERIVED_COLUMNS} FROM ({clean(f"({CSV_TYPED_READ})")})
"""

TAXI_ZONES_JOB = f"""
SELECT {try_cast_sql("fields[1]", "int")} AS locationid, fields[2] AS borough, fields[3] AS zone_name,
       fields[4] AS service_zone
FROM (SELECT {FIELDS} AS fields FROM zone_lines
      WHERE line_no > (SELECT min(line_no) FROM zone_lines) AND trim(line, ' ') <> '')
"""

LOAD_WORKFLOW_RESTART = f"""
WITH counts(task, loaded) AS (
    SELECT 'zones', count(*) FROM ({TAXI_ZONES_JOB})
    UNION ALL SELECT 'trips', count(*) FROM ({GREEN_TRIPS_JOB})),
attempts(attempt, task, table_version) AS (
    VALUES (1, 'zones', 0::BIGINT), (1, 'trips', NULL), (2, 'zones', 0), (2, 'trips', 0),
           (3, 'zones', 1), (3, 'trips', 1))
SELECT attempt, task, table_version, if(table_version IS NULL, NULL, loaded) AS row_count
FROM attempts JOIN counts USING (task)
"""

GREEN_TRIPS_EXPORT = PREPARED_TRIPS

TRIP_WAREHOUSE_JOB = f"""
WITH zones AS (
    FROM taxi_zones WHERE locationid > 0
    QUALIFY row_number() OVER (
        PARTITION BY locationid ORDER BY zone_name NULLS LAST, borough NULLS LAST) = 1),
trips AS (
    SELECT 'green' AS fleet, * FROM ({PREPARED_TRIPS})
    UNION ALL BY NAME SELECT 'yellow' AS fleet, * FROM ({VALID_RIDES}))
SELECT fleet, rideid, vendorid, pickuptime::TIMESTAMP AS pickuptime,
       droptime::TIMESTAMP AS droptime, pickuplocationid, droplocationid, passengercount,
       tripdistance, ratecodeid, totalamount, paymenttype,
       date_trunc('month', pickuptime)::DATE AS pickup_month,
       p.zone_name AS pickup_zone, p.borough AS pickup_borough,
       d.zone_name AS drop_zone, d.borough AS drop_borough, payment_label
FROM trips
LEFT JOIN zones p ON p.locationid = pickuplocationid
LEFT JOIN zones d ON d.locationid = droplocationid
LEFT JOIN ({PAYMENT_LABELS}) ON code = paymenttype
"""

REJECTED_TRIPS = f"""
SELECT *, if(passenger_count > 0, 'distance', 'passengers') AS reason
FROM green_trips WHERE ({POSITIVE_VALUES_PREDICATE}) IS NOT TRUE
UNION ALL
SELECT *, CASE WHEN row_number() OVER (PARTITION BY {TRIP_COLUMNS}) > 1 THEN 'duplicate'
               WHEN ({month_filter_sql()}) IS NOT TRUE THEN 'period' END AS reason
FROM (SELECT {COLUMNS_WITH_DEFAULTS} FROM green_trips WHERE {POSITIVE_VALUES_PREDICATE}) QUALIFY reason IS NOT NULL
"""

MONTHLY_BACKFILL = f"""
SELECT load_month, lpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips,
       sum(total_amount) AS total_amount
FROM (SELECT DATE '2025-01-01' AS load_month, * FROM ({clean(f"({TABLE_APPEND})")})
      UNION ALL SELECT DATE '2025-02-01', * FROM ({clean("green_february", "2025-02-01")}))
GROUP BY ALL
"""

ZONES_BRONZE = "SELECT * FROM taxi_zones"

ZONES_SILVER = "SELECT * FROM taxi_zones WHERE locationid > 0"

# Excludes filename and createdon, which vary between runs.
RIDES_BRONZE = "SELECT * FROM yellow_rides"

# Excludes createdon.
RIDES_SILVER = f"""
SELECT rideid, vendorid, pickuptime, droptime, pickuplocationid, droplocationid, tripdistance,
       totalamount, year(pickuptime)::INT AS pickupyear, month(pickuptime)::INT AS pickupmonth,
       day(pickuptime)::INT AS pickupday
FROM ({VALID_RIDES})
"""

GOLD_BY_LOCATION = f"""
SELECT pickuplocationid, droplocationid, {RIDE_AGGREGATES} FROM ({VALID_RIDES}) GROUP BY ALL
"""

GOLD_BY_ZONE = f"""
SELECT zone_name, borough, {RIDE_AGGREGATES}
FROM ({VALID_RIDES}) JOIN ({ZONES_SILVER}) ON pickuplocationid = locationid GROUP BY ALL
"""

GOLD_BY_DATE = f"""
SELECT CASE grouping(pickupyear, pickupmonth, pickupday)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       pickupyear, pickupmonth, pickupday, {RIDE_AGGREGATES}
FROM ({RIDES_SILVER}) GROUP BY ROLLUP (pickupyear, pickupmonth, pickupday)
"""

MEDALLION_REFRESH = f"""
SELECT 'zones_bronze' AS dataset, count(*) AS row_count, 0::BIGINT AS dropped_rows,
       NULL::BIGINT AS rides, NULL::DOUBLE AS totalamount
FROM taxi_zones
UNION ALL
SELECT 'zones_silver', count(*), (SELECT count(*) FROM taxi_zones) - count(*), NULL, NULL
FROM ({ZONES_SILVER})
UNION ALL
SELECT 'rides_bronze', count(*), 0, count(*), sum(totalamount) FROM yellow_rides
UNION ALL
SELECT 'rides_silver', count(*), (SELECT count(*) FROM yellow_rides) - count(*), count(*),
       sum(totalamount)
FROM ({VALID_RIDES})
UNION ALL
SELECT 'gold_by_location', count(*), 0, coalesce(sum(totalrides), 0)::BIGINT, sum(totalamount)
FROM ({GOLD_BY_LOCATION})
UNION ALL
SELECT 'gold_by_zone', count(*), 0, coalesce(sum(totalrides), 0)::BIGINT, sum(totalamount)
FROM ({GOLD_BY_ZONE})
"""

_RULES = [("taxi_zones", "Valid_LocationId", "drop", "locationid")] + [
    (table, *rule)
    for table in ("yellow_rides", "yellow_deliveries")
    for rule in (
        ("Valid_TotalAmount", "drop", "totalamount"),
        ("Valid_TripDistance", "drop", "tripdistance"),
        ("Valid_RideId", "fail", "rideid"),
    )
]

EXPECTATION_METRICS = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, '{rule}' AS rule_name, '{action}' AS on_violation,
           count(*) FILTER ({column} > 0) AS passed_rows, count(*) - passed_rows AS failed_rows
    FROM {table}""" for table, rule, action, column in _RULES)

REJECTED_RIDES = """
SELECT *, concat_ws(', ', if(totalamount > 0, NULL, 'Valid_TotalAmount'),
                    if(tripdistance > 0, NULL, 'Valid_TripDistance'),
                    if(rideid > 0, NULL, 'Valid_RideId')) AS broken_rules
FROM yellow_rides WHERE broken_rules <> ''
"""

DELIVERY_FAIL_GATE = f"""
SELECT *, sum(added_rows) OVER (ORDER BY delivery_no)::BIGINT AS silver_rows
FROM (SELECT delivery_no, count(*) AS input_rows,
             count(*) FILTER (rideid IS NULL OR rideid <= 0) AS bad_id_rows,
             bad_id_rows = 0 AS accepted, if(accepted, count(*) FILTER ({VALID_RIDE_PREDICATE}), 0) AS added_rows
      FROM yellow_deliveries GROUP BY delivery_no)
"""

LATEST_RECORDS = """
SELECT * FROM yellow_deliveries WHERE rideid > 0
QUALIFY row_number() OVER (PARTITION BY rideid ORDER BY delivery_no DESC, record_id DESC) = 1
"""

INCREMENTAL_GOLD_REFRESH = f"""
WITH latest AS ({LATEST_RECORDS})
SELECT pickuplocationid, droplocationid, {RIDE_AGGREGATES}
FROM (FROM yellow_rides ANTI JOIN latest USING (rideid) UNION ALL BY NAME FROM latest)
WHERE {VALID_RIDE_PREDICATE} GROUP BY ALL
"""
