"""Independent DuckDB SQL implementations of this package's queries, used as test references."""

from farelake.schemas import GREEN_TRIP
from farelake.sources.duckdb_sql import PAYMENT_OBJECTS

TRIP_COLUMNS = ", ".join(GREEN_TRIP.names)
POSITIVE_VALUES_PREDICATE = "passenger_count > 0 AND trip_distance > 0"
NOT_EMPTY_PREDICATE = " OR ".join(f"{name} IS NOT NULL" for name in GREEN_TRIP.names)
COLUMNS_WITH_DEFAULTS = """* REPLACE (coalesce(payment_type, 5) AS payment_type,
                       coalesce(ratecodeid, 1) AS ratecodeid)"""


def month_filter_sql(start: str = "2025-01-01") -> str:
    """Return a SQL predicate matching trips within the month that begins on `start`."""
    return f"""lpep_pickup_datetime >= TIMESTAMP '{start}'
        AND lpep_dropoff_datetime < TIMESTAMP '{start}' + INTERVAL 1 MONTH"""


def clean(trips_table: str, start: str = "2025-01-01") -> str:
    """Return a SQL query selecting one month of cleaned, deduplicated trips."""
    return f"""SELECT DISTINCT {COLUMNS_WITH_DEFAULTS} FROM (SELECT {TRIP_COLUMNS} FROM {trips_table})
        WHERE {POSITIVE_VALUES_PREDICATE} AND {month_filter_sql(start)}"""


CLEAN_TRIPS = clean("green_trips")

REPORT_COLUMNS = """
vendorid, passenger_count AS passengercount, trip_distance AS tripdistance,
lpep_pickup_datetime::TIMESTAMP AS pickuptime, lpep_dropoff_datetime::TIMESTAMP AS droptime,
pulocationid AS pickuplocationid, dolocationid AS droplocationid, ratecodeid,
total_amount AS totalamount, payment_type AS paymenttype"""

DATE_COLUMNS = """
year(pickuptime)::INT AS tripyear, month(pickuptime)::INT AS tripmonth,
day(pickuptime)::INT AS tripday"""

DERIVED_COLUMNS = """
round((floor(epoch(droptime)) - floor(epoch(pickuptime))) / 60) AS triptimeinminutes,
if(ratecodeid = 6, 'SharedTrip', 'SoloTrip') AS triptype"""

PREPARED_TRIPS = (
    f"SELECT {REPORT_COLUMNS}, {DERIVED_COLUMNS}, {DATE_COLUMNS} FROM ({CLEAN_TRIPS})"
)

TRIP_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS value_count, avg({name}) AS mean_value,
           stddev_samp({name}) AS stddev_value, min({name})::DOUBLE AS min_value,
           max({name})::DOUBLE AS max_value
    FROM green_trips""" for name in ("passenger_count", "trip_distance"))

CLEANING_FUNNEL = f"""
WITH positive AS (FROM green_trips WHERE {POSITIVE_VALUES_PREDICATE}),
not_empty AS (FROM positive WHERE {NOT_EMPTY_PREDICATE}),
once AS (SELECT DISTINCT {COLUMNS_WITH_DEFAULTS} FROM not_empty),
stages(stage_no, stage, rows_left) AS (
    SELECT 1, 'raw', count(*) FROM green_trips
    UNION ALL SELECT 2, 'positive', count(*) FROM positive
    UNION ALL SELECT 3, 'not_empty', count(*) FROM not_empty
    UNION ALL SELECT 4, 'distinct', count(*) FROM once
    UNION ALL SELECT 5, 'in_period', count(*) FROM once WHERE {month_filter_sql()})
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY stage_no) - rows_left, 0) AS rows_removed
FROM stages
"""

DROP_EMPTY_FILL_DEFAULTS = (
    f"SELECT {COLUMNS_WITH_DEFAULTS} FROM green_trips WHERE {NOT_EMPTY_PREDICATE}"
)

DUPLICATE_TRIP_GROUPS = f"""
SELECT {TRIP_COLUMNS}, count(*) AS copies, count(*) FILTER (was_filled) AS filled_copies
FROM (SELECT {COLUMNS_WITH_DEFAULTS}, t.payment_type IS NULL OR t.ratecodeid IS NULL AS was_filled
      FROM green_trips t WHERE {NOT_EMPTY_PREDICATE})
GROUP BY ALL HAVING count(*) > 1
"""

DAILY_REVENUE = f"""
SELECT tripday, sum(totalamount) AS total FROM ({PREPARED_TRIPS})
GROUP BY tripday ORDER BY tripday DESC
"""

TRIPS_WITH_PICKUP_ZONE = f"""
SELECT * FROM ({PREPARED_TRIPS}) JOIN taxi_zones ON pickuplocationid = locationid
"""

ZONE_PAIR_AVERAGE = f"""
SELECT p.zone_name AS pickupzone, d.zone_name AS dropzone, avg(total_amount) AS average_amount
FROM ({CLEAN_TRIPS})
JOIN taxi_zones p ON pulocationid = p.locationid JOIN taxi_zones d ON dolocationid = d.locationid
GROUP BY ALL
"""

PAYMENT_LABELS = f"""
SELECT (object ->> 'payment_type')::BIGINT AS code, object ->> 'label' AS payment_label
FROM ({PAYMENT_OBJECTS})
QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC) = 1
"""

REVENUE_BY_PAYMENT_TYPE = f"""
WITH labels AS ({PAYMENT_LABELS})
SELECT payment_type, payment_label, count(*) AS trips, sum(total_amount) AS total_amount,
       sum(tip_amount) AS tip_amount
FROM ({CLEAN_TRIPS}) LEFT JOIN labels ON code = payment_type GROUP BY ALL
"""

RATE_CODE_REPORT = f"""
WITH names(ratecodeid, rate_name) AS (
    VALUES (1, 'Metered'), (2, 'Airport'), (3, 'Suburban'), (4, 'Regional'), (5, 'Agreed'),
           (6, 'Shared'))
SELECT ratecodeid, rate_name, triptype, count(*) AS trips,
       sum(passengercount)::BIGINT AS passengers, avg(triptimeinminutes) AS average_minutes,
       sum(totalamount) AS total_amount
FROM ({PREPARED_TRIPS}) LEFT JOIN names USING (ratecodeid) GROUP BY ALL
"""

SQL_LOCATION_LOOKUP = f"""
SELECT passengercount, pickuptime FROM ({PREPARED_TRIPS}) WHERE pickuplocationid = 1
"""
