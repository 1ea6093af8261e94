"""Schema definitions for the feeds. All columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def declare(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns`."""
    base_fields = [field for schema in parts for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


def with_comments(schema: StructType, **comments: str) -> StructType:
    """Return the schema with the given column comments, which appear in the catalog."""
    return StructType(
        [
            (
                StructField(
                    field.name,
                    field.dataType,
                    metadata={"comment": comments[field.name]},
                )
                if field.name in comments
                else field
            )
            for field in schema
        ]
    )


# Green trip schema, in the column order that the meter vendors send.
GREEN_TRIP = declare(
    vendorid=INT,
    lpep_pickup_datetime=TIMESTAMP,
    lpep_dropoff_datetime=TIMESTAMP,
    store_and_fwd_flag=STRING,
    ratecodeid=INT,
    pulocationid=INT,
    dolocationid=INT,
    passenger_count=INT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    ehail_fee=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    payment_type=INT,
    trip_type=INT,
)

GREEN_TRIP_WITH_CONGESTION = declare(GREEN_TRIP, congestion_surcharge=DOUBLE)

# Green trips have no id, so corrections are matched on this composite key.
GREEN_TRIP_KEY = ("vendorid", "lpep_pickup_datetime", "pulocationid", "dolocationid")

# Yellow ride schema, in the column order of the source Parquet files.
YELLOW_RIDE = declare(
    rideid=BIGINT,
    vendorid=INT,
    pickuptime=TIMESTAMP,
    droptime=TIMESTAMP,
    pickuplocationid=INT,
    droplocationid=INT,
    cabnumber=STRING,
    driverlicensenumber=STRING,
    passengercount=INT,
    tripdistance=DOUBLE,
    ratecodeid=INT,
    paymenttype=INT,
    totalamount=DOUBLE,
    fareamount=DOUBLE,
    extra=DOUBLE,
    mtatax=DOUBLE,
    tipamount=DOUBLE,
    tollsamount=DOUBLE,
    improvementsurcharge=DOUBLE,
)

DELIVERED_RIDE = declare(
    declare(record_id=BIGINT, delivery_no=INT, delivered_at=TIMESTAMP), YELLOW_RIDE
)

ZONE = declare(locationid=INT, borough=STRING, zone_name=STRING, service_zone=STRING)

PAYMENT_TYPE = declare(payment_type=BIGINT, label=STRING)

# Schemas for archived raw text lines, from a single file or from multiple files.
LINE = declare(line_no=BIGINT, line=STRING)
FILE_LINE = declare(declare(file_name=STRING), LINE)
