"""Column layouts of the trip files, the zone table and ride messages.

Each CSV layout is an ordered list of ``(column, kind)`` pairs in the order
the monthly files write them. ``kind`` names the parser a column goes
through when raw text is typed:

* ``text``      kept as written
* ``timestamp`` ``yyyy-MM-dd HH:mm:ss`` without zone
* ``integer``   sign and digits, spaces and leading zeros allowed
* ``whole``     like ``integer``, and ``12.0`` is read as 12
* ``double``    decimal text, leading zero optional
* ``money``     decimal text as ``decimal(10,2)``
"""

from __future__ import annotations

from pyspark.sql import types as T

# For-hire trips, 2019 monthly files, in header order.
FHV_COLUMNS = [
    ("dispatching_base_num", "text"),
    ("pickup_datetime", "timestamp"),
    ("dropOff_datetime", "timestamp"),
    ("PUlocationID", "whole"),
    ("DOlocationID", "whole"),
    ("SR_Flag", "whole"),
    ("Affiliated_base_number", "text"),
]

# High-volume for-hire trips, 2021 monthly files, in header order.
FHVHV_COLUMNS = [
    ("dispatching_base_num", "text"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("PULocationID", "integer"),
    ("DOLocationID", "integer"),
    ("SR_Flag", "text"),
    ("Affiliated_base_number", "text"),
]

# Street-hail (green) trips, in header order.
GREEN_COLUMNS = [
    ("VendorID", "whole"),
    ("lpep_pickup_datetime", "timestamp"),
    ("lpep_dropoff_datetime", "timestamp"),
    ("store_and_fwd_flag", "text"),
    ("RatecodeID", "whole"),
    ("PULocationID", "whole"),
    ("DOLocationID", "whole"),
    ("passenger_count", "whole"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "whole"),
    ("trip_type", "whole"),
    ("congestion_surcharge", "double"),
]

# Yellow taxi trips, in header order.
YELLOW_COLUMNS = [
    ("VendorID", "whole"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "whole"),
    ("trip_distance", "double"),
    ("RatecodeID", "whole"),
    ("store_and_fwd_flag", "text"),
    ("PULocationID", "whole"),
    ("DOLocationID", "whole"),
    ("payment_type", "whole"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
]

# The yellow ride record: the 18 yellow fields under record names and types,
# as carried by ride messages and typed ride loads.
YELLOW_RECORD = [
    ("vendor_id", "text"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "int"),
    ("trip_distance", "money"),
    ("rate_code_id", "int"),
    ("store_and_fwd_flag", "text"),
    ("pu_location_id", "int"),
    ("do_location_id", "int"),
    ("payment_type", "text"),
    ("fare_amount", "money"),
    ("extra", "money"),
    ("mta_tax", "money"),
    ("tip_amount", "money"),
    ("tolls_amount", "money"),
    ("improvement_surcharge", "money"),
    ("total_amount", "money"),
    ("congestion_surcharge", "money"),
]

LAYOUTS = {
    "fhv": FHV_COLUMNS,
    "fhvhv": FHVHV_COLUMNS,
    "green": GREEN_COLUMNS,
    "yellow": YELLOW_COLUMNS,
}


def header_text(layout: str) -> str:
    """The exact header line a file of ``layout`` starts with."""
    return ",".join(name for name, _ in LAYOUTS[layout])


def names(columns: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in columns]


# Broker record shape of a ride message.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Ride topics and the pickup-location field (0-based) each one is keyed by.
FHV_TOPIC = "rides_fhv"
GREEN_TOPIC = "rides_green"
JSON_TOPIC = "rides_json"
MERGED_TOPIC = "rides_all"
FEED_TOPICS = (FHV_TOPIC, GREEN_TOPIC)
KEY_FIELD = {"fhv": 3, "green": 5}
