"""DuckDB reference queries for the models' training and scoring data, used in tests."""

from farelake.analytics.duckdb_sql import DURATION
from farelake.plans.duckdb_sql import VALID_RIDES

PLAUSIBLE_RIDES = f"""
SELECT *, {DURATION} AS duration_seconds, pickuptime < '2025-01-01' AS is_past
FROM ({VALID_RIDES}) WHERE tripdistance <= 100 AND duration_seconds BETWEEN 60 AND 10800
"""

METERED_FARES = f"""
SELECT vendorid, tripdistance, duration_seconds / 60 AS minutes, fareamount
FROM ({PLAUSIBLE_RIDES}) WHERE ratecodeid = 1 AND fareamount > 0
"""

PAYMENT_LABELS = f"""
SELECT rideid, paymenttype,
       (paymenttype IS NOT NULL AND pickuptime < '2025-01-01') IS TRUE AS is_lesson
FROM ({VALID_RIDES})
"""

FORECAST_WEEK_AND_WEEK_BEFORE = f"""
WITH hours AS (
    SELECT pickuplocationid, date_trunc('hour', pickuptime)::TIMESTAMP AS hour_start, count(*) AS n
    FROM ({VALID_RIDES}) WHERE pickuplocationid IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT pickuplocationid,
           TIMESTAMP '2025-01-25' + unnest(range(168)) * INTERVAL 1 HOUR AS hour_start
    FROM (SELECT DISTINCT pickuplocationid FROM hours
          WHERE hour_start >= '2024-11-01' AND hour_start < '2025-01-25'))
SELECT g.*, coalesce(h.n, 0) AS actual_rides, coalesce(w.n, 0) AS week_ago_rides
FROM grid g LEFT JOIN hours h USING (pickuplocationid, hour_start)
LEFT JOIN hours w ON w.pickuplocationid = g.pickuplocationid
                 AND w.hour_start = g.hour_start - INTERVAL 168 HOUR
"""
