"""Trip record column names. Matching is case-insensitive, as in Spark."""

VENDOR = "vendorid"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ORIGIN = "pulocationid"
DESTINATION = "dolocationid"
DISTANCE = "trip_distance"
FARE = "fare_amount"
TIP = "tip_amount"
TOTAL = "total_amount"
PASSENGERS = "passenger_count"
RATE_CODE = "ratecodeid"
PAYMENT = "payment_type"

# Derived columns added during cleaning.
MINUTES = "trip_duration_minutes"
SPEED = "average_speed_mph"
HOUR = "pickup_hour"
WEEKDAY = "pickup_day_of_week"
DATE = "pickup_date"
DAY_PART = "time_of_day"
WEEKEND = "is_weekend"
DERIVED_COLUMNS = (MINUTES, SPEED, HOUR, WEEKDAY, DATE, DAY_PART, WEEKEND)

# Ingestion metadata added to streaming records on arrival.
RECORD_ID = "record_id"
RECEIVED = "received_at"
RECEIVED_DATE = "received_date"

ZONE = "locationid"
MONTH = "pickup_month"

ROUTE = (ORIGIN, DESTINATION)

# Records have no trip id, so these five columns form a composite key with null-safe equality.
TRIP_KEY = (VENDOR, PICKUP, DROPOFF, ORIGIN, DESTINATION)

# TRIP_KEY reordered for windows and joins. Spark's sorter resolves most comparisons from the first
# column alone, so pickup time goes first: it is nearly unique, while vendor has low cardinality.
SHUFFLE_KEY = (PICKUP, DROPOFF, ORIGIN, DESTINATION, VENDOR)

# Amount columns whose sign is validated.
AMOUNT_COLUMNS = (FARE, TIP, TOTAL)

# Amount columns that add up to the billed total.
TOTAL_COMPONENTS = (
    FARE,
    "extra",
    "transit_tax",
    TIP,
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
