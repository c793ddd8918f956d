"""Column layouts of the taxi meter exports, for reads with declared types.

The current export has 18 columns; the old one has 19, with coordinates
instead of zone ids and the rate code spelled ``RateCodeID``. Declaring a
layout skips inference: one pass over the raw lines instead of two.
"""

from __future__ import annotations

from pyspark.sql import types as T

_I, _D, _TS, _S = T.IntegerType(), T.DoubleType(), T.TimestampType(), T.StringType()

# The current export layout, in header order.
CURRENT_LAYOUT = T.StructType(
    [
        T.StructField("VendorID", _I),
        T.StructField("tpep_pickup_datetime", _TS),
        T.StructField("tpep_dropoff_datetime", _TS),
        T.StructField("passenger_count", _I),
        T.StructField("trip_distance", _D),
        T.StructField("RatecodeID", _I),
        T.StructField("store_and_fwd_flag", _S),
        T.StructField("PULocationID", _I),
        T.StructField("DOLocationID", _I),
        T.StructField("payment_type", _I),
        T.StructField("fare_amount", _D),
        T.StructField("extra", _D),
        T.StructField("mta_tax", _D),
        T.StructField("tip_amount", _D),
        T.StructField("tolls_amount", _D),
        T.StructField("improvement_surcharge", _D),
        T.StructField("total_amount", _D),
        T.StructField("congestion_surcharge", _D),
    ]
)

# The old export layout, in header order.
LEGACY_LAYOUT = T.StructType(
    [
        T.StructField("VendorID", _I),
        T.StructField("tpep_pickup_datetime", _TS),
        T.StructField("tpep_dropoff_datetime", _TS),
        T.StructField("passenger_count", _I),
        T.StructField("trip_distance", _D),
        T.StructField("pickup_longitude", _D),
        T.StructField("pickup_latitude", _D),
        T.StructField("RateCodeID", _I),
        T.StructField("store_and_fwd_flag", _S),
        T.StructField("dropoff_longitude", _D),
        T.StructField("dropoff_latitude", _D),
        T.StructField("payment_type", _I),
        T.StructField("fare_amount", _D),
        T.StructField("extra", _D),
        T.StructField("mta_tax", _D),
        T.StructField("tip_amount", _D),
        T.StructField("tolls_amount", _D),
        T.StructField("improvement_surcharge", _D),
        T.StructField("total_amount", _D),
    ]
)


def header_of(layout: T.StructType, sep: str = ",") -> str:
    """The header line an export with ``layout`` starts with."""
    return sep.join(f.name for f in layout.fields)
