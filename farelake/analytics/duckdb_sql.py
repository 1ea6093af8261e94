"""Independent DuckDB SQL reference implementations of this package's queries, used in tests."""

from farelake.analytics.audits import CHARGES
from farelake.analytics.demand import WEEKDAYS
from farelake.plans.duckdb_sql import (
    LATEST_RECORDS,
    TAXI_ZONES_JOB,
    VALID_RIDE_PREDICATE,
    VALID_RIDES,
    ZONES_SILVER,
)
from farelake.schemas import YELLOW_RIDE
from farelake.trips.duckdb_sql import PREPARED_TRIPS

CAB = "nullif(upper(trim(cabnumber, ' ')), '')"
DRIVER = "nullif(upper(trim(driverlicensenumber, ' ')), '')"


def seconds(start: str, end: str) -> str:
    """Return a SQL expression for the difference between two timestamps in whole seconds."""
    return f"(floor(epoch({end})) - floor(epoch({start})))::BIGINT"


DURATION = seconds("pickuptime", "droptime")

_RIDE_COLUMNS = ", ".join(YELLOW_RIDE.names)
_BOROUGH_RIDES = f"""
FROM ({VALID_RIDES})
JOIN (SELECT DISTINCT locationid, borough FROM ({ZONES_SILVER}) WHERE borough IS NOT NULL)
ON locationid = pickuplocationid
"""

RIDE_ID_AUDIT = f"""
SELECT rideid, count(*) AS row_count, count(DISTINCT ({_RIDE_COLUMNS})) AS variants,
       CASE WHEN rideid IS NULL THEN 'missing' WHEN rideid <= 0 THEN 'not_positive'
            WHEN variants > 1 THEN 'conflicting' ELSE 'resent' END AS problem
FROM (FROM yellow_rides UNION ALL SELECT {_RIDE_COLUMNS} FROM yellow_deliveries)
GROUP BY rideid HAVING rideid IS NULL OR rideid <= 0 OR count(*) > 1
"""

UNKNOWN_LOCATION_AUDIT = f"""
WITH sides AS (
    SELECT 'pickup' AS side, pickuplocationid AS locationid, totalamount FROM ({VALID_RIDES})
    UNION ALL SELECT 'drop', droplocationid, totalamount FROM ({VALID_RIDES}))
SELECT side, locationid, zone_rows, count(*) AS rides, sum(totalamount) AS totalamount
FROM (SELECT *, (SELECT count(*) FROM ({ZONES_SILVER}) z WHERE z.locationid = s.locationid)
                AS zone_rows
      FROM sides s)
WHERE zone_rows <> 1 GROUP BY ALL
"""

ZONE_LIST_CHANGES = f"""
WITH editions AS (
    SELECT *, 'old' AS edition FROM taxi_zones UNION ALL SELECT *, 'new' FROM ({TAXI_ZONES_JOB})),
changed AS (
    SELECT * EXCLUDE (edition), count(*) FILTER (edition = 'old') AS copies_before,
           count(*) FILTER (edition = 'new') AS copies_after
    FROM editions GROUP BY ALL HAVING copies_before <> copies_after)
SELECT c.*, count(totalamount) AS totalrides, coalesce(sum(r.totalamount), 0) AS totalamount
FROM changed c LEFT JOIN ({VALID_RIDES}) r ON pickuplocationid = locationid GROUP BY ALL
"""

_AMOUNTS = ("totalamount", *CHARGES)
_CENTS = "(try_cast({}::TEXT AS DECIMAL(28, 2)) * 100)::HUGEINT"

FARE_COMPONENT_AUDIT = f"""
SELECT vendorid, date_trunc('month', pickuptime)::DATE AS pickup_month, count(*) AS rides,
       count(*) - count(gap) AS incomplete_rides, count(*) FILTER (gap > 0) AS over_rides,
       count(*) FILTER (gap < 0) AS under_rides, coalesce(sum(gap), 0)::BIGINT AS net_gap_cents
FROM (SELECT *, CASE WHEN {" AND ".join(f"isfinite({name})" for name in _AMOUNTS)}
                     THEN {" - ".join(map(_CENTS.format, _AMOUNTS))}
                END AS gap
      FROM yellow_rides)
GROUP BY ALL
"""

LATE_ARRIVAL_REPORT = f"""
SELECT delivery_no, pickuptime::DATE AS pickup_date, count(*) AS delivered_rows,
       count(*) FILTER (known) AS known_rows, count(*) FILTER (delay > 172800) AS late_rows,
       max(delay) AS max_delay_seconds
FROM (SELECT *, {seconds("pickuptime", "delivered_at")} AS delay,
             rideid > 0 AND (
                 rideid IN (SELECT rideid FROM yellow_rides)
                 OR EXISTS (FROM yellow_deliveries e
                            WHERE e.rideid = d.rideid AND e.delivery_no < d.delivery_no)) AS known
      FROM yellow_deliveries d)
GROUP BY ALL
"""

REVENUE_RESTATEMENTS = f"""
WITH latest AS ({LATEST_RECORDS}),
restated AS (FROM yellow_rides ANTI JOIN latest USING (rideid) UNION ALL BY NAME FROM latest)
SELECT pickuptime::DATE AS pickup_date,
       count(*) FILTER (state = 'before') AS rides_before,
       count(*) FILTER (state = 'after') AS rides_after,
       coalesce(sum(totalamount) FILTER (state = 'before'), 0) AS amount_before,
       coalesce(sum(totalamount) FILTER (state = 'after'), 0) AS amount_after
FROM (SELECT 'before' AS state, * FROM yellow_rides
      UNION ALL BY NAME SELECT 'after' AS state, * FROM restated)
WHERE {VALID_RIDE_PREDICATE} GROUP BY ALL
"""

RIDE_REVISION_HISTORY = f"""
WITH records AS (
    SELECT *, to_json(({_RIDE_COLUMNS})) AS state FROM yellow_deliveries WHERE rideid > 0
    QUALIFY record_id = max(record_id) OVER (PARTITION BY rideid, delivery_no)),
revisions AS (
    FROM records
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY rideid ORDER BY delivery_no))
SELECT {_RIDE_COLUMNS}, (row_number() OVER in_order)::INT AS revision, delivery_no,
       delivered_at AS valid_from, lead(delivered_at) OVER in_order AS valid_to
FROM revisions WINDOW in_order AS (PARTITION BY rideid ORDER BY delivery_no)
"""

FLEET_SHARE_BY_LOCATION = f"""
SELECT pickuplocationid, pickuptime::DATE AS pickup_date,
       count(*) FILTER (fleet = 'green') AS green_count,
       count(*) FILTER (fleet = 'yellow') AS yellow_count,
       coalesce(sum(totalamount) FILTER (fleet = 'green'), 0) AS green_amount,
       coalesce(sum(totalamount) FILTER (fleet = 'yellow'), 0) AS yellow_amount,
       green_count / count(*) AS green_share
FROM (SELECT 'green' AS fleet, pickuplocationid, pickuptime, totalamount FROM ({PREPARED_TRIPS})
      UNION ALL
      SELECT 'yellow', pickuplocationid, pickuptime, totalamount FROM ({VALID_RIDES})
      WHERE pickuptime >= '2025-01-01' AND droptime < '2025-02-01')
GROUP BY pickuplocationid, pickup_date
"""

TOP_ROUTES_PER_BOROUGH = f"""
SELECT borough,
       row_number() OVER (PARTITION BY borough
                          ORDER BY rides DESC, pickuplocationid, droplocationid)::INT AS route_rank,
       pickuplocationid, droplocationid, rides, totalamount,
       rides / sum(rides) OVER (PARTITION BY borough) AS borough_share
FROM (SELECT borough, pickuplocationid, droplocationid, count(*) AS rides,
             sum(totalamount) AS totalamount
      {_BOROUGH_RIDES} WHERE droplocationid IS NOT NULL GROUP BY ALL)
QUALIFY route_rank <= 10
"""

_DAY_COUNTS = ", ".join(
    f"count(*) FILTER (isodow(pickuptime) = {number}) AS {name}"
    for number, name in enumerate(WEEKDAYS, 1)
)

WEEKLY_DEMAND_GRID = f"""
WITH rides AS (
    SELECT borough, pickuptime, hour(pickuptime)::INT AS pickup_hour
    {_BOROUGH_RIDES} WHERE pickuptime IS NOT NULL),
grid AS (
    SELECT borough, unnest(range(24))::INT AS pickup_hour FROM (SELECT DISTINCT borough FROM rides))
SELECT borough, pickup_hour, {_DAY_COUNTS}
FROM grid LEFT JOIN rides USING (borough, pickup_hour) GROUP BY ALL
"""

_LOCATION_REVENUE_SUBQUERY = """SELECT sum(o.day_amount) FROM days o
    WHERE o.pickuplocationid IS NOT DISTINCT FROM d.pickuplocationid AND o.pickup_date"""

LOCATION_REVENUE_TREND = f"""
WITH days AS (
    SELECT pickuplocationid, pickuptime::DATE AS pickup_date, sum(totalamount) AS day_amount
    FROM ({VALID_RIDES}) WHERE pickuptime IS NOT NULL GROUP BY ALL)
SELECT *, ({_LOCATION_REVENUE_SUBQUERY} BETWEEN d.pickup_date - 6 AND d.pickup_date) AS week_amount,
       ({_LOCATION_REVENUE_SUBQUERY} BETWEEN date_trunc('month', d.pickup_date) AND d.pickup_date)
           AS month_to_date_amount,
       ({_LOCATION_REVENUE_SUBQUERY} = d.pickup_date - 7) AS week_ago_amount
FROM days d
"""

PEAK_CONCURRENT_RIDES = f"""
WITH rides AS (FROM ({VALID_RIDES}) WHERE droptime > pickuptime),
events AS (
    SELECT pickuptime AS instant, 1 AS step FROM rides UNION ALL SELECT droptime, -1 FROM rides),
pickups AS (
    SELECT instant, sum(step) OVER (ORDER BY instant)::BIGINT AS under_way
    FROM events QUALIFY step = 1)
SELECT date_trunc('hour', instant) AS hour_start, count(*) AS pickups, max(under_way) AS peak_rides,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM pickups GROUP BY ALL
"""

DRIVER_SHIFTS = f"""
WITH rides AS (
    SELECT {DRIVER} AS driver, pickuptime, droptime, totalamount,
           max(droptime) OVER (PARTITION BY driver ORDER BY pickuptime
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM ({VALID_RIDES}) WHERE driver IS NOT NULL AND droptime >= pickuptime),
numbered AS (
    SELECT *, count(*) FILTER (pickuptime > busy_until + INTERVAL 4 HOUR)
              OVER (PARTITION BY driver ORDER BY pickuptime) AS shift_no
    FROM rides)
SELECT driver, min(pickuptime) AS shift_start, max(droptime) AS shift_end, count(*) AS rides,
       sum({DURATION})::BIGINT AS meter_seconds, sum(totalamount) AS totalamount
FROM numbered GROUP BY driver, shift_no
"""

CAB_TURNAROUNDS = f"""
WITH rides AS (
    SELECT DISTINCT {CAB} AS cab, pickuptime, droptime
    FROM ({VALID_RIDES}) WHERE cab IS NOT NULL AND droptime > pickuptime),
gaps AS (
    SELECT cab, {seconds("max(droptime) OVER earlier", "pickuptime")} AS gap FROM rides
    WINDOW earlier AS (PARTITION BY cab ORDER BY pickuptime, droptime
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT cab, count(*) AS rides, count(*) FILTER (gap < 0) AS overlapping_rides,
       count(*) FILTER (gap BETWEEN 0 AND 14400) AS turnarounds,
       coalesce(sum(gap) FILTER (gap BETWEEN 0 AND 14400), 0)::BIGINT AS waiting_seconds
FROM gaps GROUP BY cab
"""

CAB_DRIVER_FLEETS = f"""
WITH RECURSIVE crews AS (
    SELECT DISTINCT {CAB} AS cab, {DRIVER} AS driver FROM yellow_rides WHERE cab IS NOT NULL),
reach(cab, other) AS (
    SELECT cab, cab FROM crews
    UNION
    SELECT r.cab, b.cab
    FROM reach r JOIN crews a ON a.cab = r.other JOIN crews b ON b.driver = a.driver),
members AS (SELECT cab, min(other) AS fleet FROM reach GROUP BY cab),
sizes AS (
    SELECT fleet, count(DISTINCT cab) AS fleet_cabs, count(DISTINCT driver) AS fleet_drivers
    FROM members JOIN crews USING (cab) GROUP BY fleet)
SELECT cab, fleet, fleet_cabs, fleet_drivers FROM members JOIN sizes USING (fleet)
"""

ROUTE_AMOUNT_OUTLIERS = f"""
WITH rides AS ({VALID_RIDES}),
routes AS (
    SELECT pickuplocationid, droplocationid, count(*) AS route_rides,
           list_sort(list(totalamount))[(count(*) + 1) // 2] AS median_amount
    FROM rides GROUP BY pickuplocationid, droplocationid)
SELECT rideid, pickuplocationid, droplocationid, totalamount, median_amount, route_rides
FROM rides JOIN routes USING (pickuplocationid, droplocationid)
WHERE route_rides >= 3 AND totalamount > 2 * median_amount
"""

# Edge lists from which the tests compute PageRank and shortest paths by brute force.

ROUTE_FLOWS = f"""
SELECT pickuplocationid, droplocationid, count(*) AS rides FROM ({VALID_RIDES})
WHERE pickuplocationid IS NOT NULL AND droplocationid IS NOT NULL GROUP BY ALL
"""

ROUTE_LEGS = f"""
SELECT pickuplocationid, droplocationid, list_sort(list({DURATION}))[(count(*) + 1) // 2] AS seconds
FROM ({VALID_RIDES}) WHERE pickuplocationid <> droplocationid AND {DURATION} > 0
GROUP BY pickuplocationid, droplocationid HAVING count(*) >= 3
"""

# Exact results used to validate the approximate aggregations.

EXACT_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT vendorid, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_rows, count(DISTINCT {name}) AS distinct_values
    FROM yellow_rides GROUP BY vendorid"""
    for name in YELLOW_RIDE.names
    if name != "vendorid"
)

EXACT_CABS_PER_LOCATION = f"""
SELECT pickuplocationid, date_trunc('month', pickuptime)::DATE AS pickup_month, count(*) AS rides,
       count(DISTINCT {CAB}) AS cabs, count(DISTINCT {DRIVER}) AS drivers
FROM ({VALID_RIDES}) GROUP BY ALL
"""

_DRIVER_WINDOW_COUNTS = ", ".join(
    f"count(DISTINCT driver) FILTER (w.pickup_date > d.pickup_date - {days}) AS drivers_{days}d"
    for days in (1, 7, 28)
)

EXACT_ACTIVE_DRIVERS = f"""
WITH worked AS (
    SELECT DISTINCT vendorid, pickuptime::DATE AS pickup_date, {DRIVER} AS driver
    FROM ({VALID_RIDES}) WHERE driver IS NOT NULL AND pickuptime IS NOT NULL)
SELECT d.vendorid, d.pickup_date, {_DRIVER_WINDOW_COUNTS}
FROM (SELECT DISTINCT vendorid, pickup_date FROM worked) d
JOIN worked w ON w.vendorid IS NOT DISTINCT FROM d.vendorid
             AND w.pickup_date BETWEEN d.pickup_date - 27 AND d.pickup_date
GROUP BY ALL
"""

SORTED_AMOUNTS_PER_LOCATION = f"""
SELECT pickuplocationid, list_sort(list(totalamount)) AS amounts FROM ({VALID_RIDES}) GROUP BY ALL
"""
