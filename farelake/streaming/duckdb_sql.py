"""DuckDB SQL reference queries for the expected final state of streaming tables, used in tests."""

from farelake.analytics.duckdb_sql import CAB
from farelake.plans.duckdb_sql import (
    GOLD_BY_ZONE,
    LATEST_RECORDS,
    RIDES_SILVER,
    VALID_RIDES,
)
from farelake.schemas import YELLOW_RIDE
from farelake.tables.duckdb_sql import TABLE_APPEND
from farelake.trips.duckdb_sql import clean

# Excludes createdon, which is the batch processing time.
STREAM_RIDES_SILVER = RIDES_SILVER

STREAM_GOLD_BY_ZONE = GOLD_BY_ZONE

STREAM_HOURLY_DEMAND = f"""
SELECT pickuplocationid, date_trunc('hour', pickuptime) AS hour_start, count(*) AS rides,
       sum(totalamount) AS totalamount
FROM ({VALID_RIDES}) WHERE pickuptime IS NOT NULL GROUP BY ALL
"""

STREAM_CAB_STATUS = f"""
SELECT {CAB} AS cab, count(*) AS rides, sum(totalamount) AS totalamount,
       max(droptime) AS last_droptime,
       first(droplocationid ORDER BY droptime DESC, droplocationid DESC NULLS LAST)
           AS last_locationid
FROM ({VALID_RIDES}) WHERE cab IS NOT NULL AND droptime IS NOT NULL GROUP BY cab
"""

STREAM_GREEN_CLEAN = clean(f"({TABLE_APPEND})")

STREAM_RIDES_UPSERT = f"""
SELECT {", ".join(YELLOW_RIDE.names)}, delivery_no, record_id FROM ({LATEST_RECORDS})
"""
