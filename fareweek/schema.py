"""The fare observation record: one field list drives the schema, the decoder and the documents.

A feed line holds 29 tab-separated fields, bound by position. Decoding adds two derived
columns, ``observation_week`` and ``trip_price_avg_2``; those 31 columns form a fare document.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field kinds: "int" required 32-bit integer, "opt" optional integer (empty text means null),
# "double" Java-syntax decimal, "text" kept verbatim.
FEED_FIELDS: list[tuple[str, str]] = [
    ("observed_date_min_as_infaredate", "int"),
    ("observed_date_max_as_infaredate", "int"),
    ("full_weeks_before_departure", "int"),
    ("carrier_id", "int"),
    ("searched_cabin_class", "text"),
    ("booking_site_id", "int"),
    ("booking_site_type_id", "int"),
    ("is_trip_one_way", "int"),
    ("trip_origin_airport_id", "int"),
    ("trip_destination_airport_id", "int"),
    ("trip_min_stay", "opt"),
    ("trip_price_min", "double"),
    ("trip_price_max", "double"),
    ("trip_price_avg", "double"),
    ("aggregation_count", "int"),
    ("out_flight_departure_date_as_infaredate", "int"),
    ("out_flight_departure_time_as_infaretime", "int"),
    ("out_flight_time_in_minutes", "opt"),
    ("out_sector_count", "int"),
    ("out_flight_sector_1_flight_code_id", "int"),
    ("out_flight_sector_2_flight_code_id", "opt"),
    ("out_flight_sector_3_flight_code_id", "opt"),
    ("home_flight_departure_date_as_infaredate", "opt"),
    ("home_flight_departure_time_as_infaretime", "opt"),
    ("home_flight_time_in_minutes", "opt"),
    ("home_sector_count", "int"),
    ("home_flight_sector_1_flight_code_id", "opt"),
    ("home_flight_sector_2_flight_code_id", "opt"),
    ("home_flight_sector_3_flight_code_id", "opt"),
]

FIELD_COUNT = len(FEED_FIELDS)
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]
OPTIONAL_COLUMNS = [name for name, kind in FEED_FIELDS if kind == "opt"]

WEEK = "observation_week"
CONVERTED_PRICE = "trip_price_avg_2"
FARE_COLUMNS = FEED_COLUMNS + [WEEK, CONVERTED_PRICE]
SOURCE_COLUMNS = ["file_name", "line_no"]

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "opt": T.IntegerType(),
    "double": T.DoubleType(),
    "text": T.StringType(),
}


def fare_schema() -> T.StructType:
    """The 31-column fare document schema."""
    fields = [T.StructField(n, _SPARK_TYPES[k], k == "opt") for n, k in FEED_FIELDS]
    fields.append(T.StructField(WEEK, T.IntegerType(), False))
    fields.append(T.StructField(CONVERTED_PRICE, T.DoubleType(), False))
    return T.StructType(fields)


LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

QUARANTINE_COLUMNS = ["file_name", "line_no", "value", "field_count", "error_field"]
