"""Typed schemas of the raw inputs and the star-schema tables."""

from pyspark.sql import types as T

CAR = T.StructType([
    T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("year", T.LongType()),
])
RENTAL_PERIOD = T.StructType([
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
])
RENTAL_LOCATION = T.StructType([
    T.StructField("pickup_location", T.StringType()),
    T.StructField("dropoff_location", T.StringType()),
])

# One element of a day's JSON array of rentals.
RENTAL_JSON = T.StructType([
    T.StructField("rental_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("car", CAR),
    T.StructField("rental_period", RENTAL_PERIOD),
    T.StructField("rental_location", RENTAL_LOCATION),
    T.StructField("amount", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
])

RENTAL_RECORD = T.StructType(RENTAL_JSON.fields + [
    T.StructField("batch_date", T.DateType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CUSTOMER_FEED_LINE = T.StructType([
    T.StructField("batch_date", T.DateType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

LOCATION_DIM = T.StructType([
    T.StructField("location_key", T.LongType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("location_name", T.StringType()),
])
CAR_DIM = T.StructType([
    T.StructField("car_key", T.LongType()),
    T.StructField("car_id", T.StringType()),
    T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("year", T.LongType()),
])
DATE_DIM = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
])
CUSTOMER_DIM = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("effective_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()),
    T.StructField("is_current", T.BooleanType()),
])
RENTALS_FACT = T.StructType([
    T.StructField("rental_id", T.StringType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("car_key", T.LongType()),
    T.StructField("pickup_location_key", T.LongType()),
    T.StructField("dropoff_location_key", T.LongType()),
    T.StructField("start_date_key", T.IntegerType()),
    T.StructField("end_date_key", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("rental_duration_days", T.IntegerType()),
    T.StructField("total_rental_amount", T.DoubleType()),
    T.StructField("average_daily_rental_amount", T.DoubleType()),
    T.StructField("is_long_rental", T.BooleanType()),
])
# The stored fact adds its partition column.
RENTALS_FACT_STORED = T.StructType(RENTALS_FACT.fields + [T.StructField("batch_date", T.DateType())])

FACT_COLUMNS = [f.name for f in RENTALS_FACT_STORED.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_DIM.fields]
TRACKED_CUSTOMER_ATTRIBUTES = ["name", "email", "phone"]
