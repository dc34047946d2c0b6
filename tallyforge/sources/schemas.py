"""Explicit schemas for all datasets, so that jobs avoid a schema inference scan."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Fields used in calculations remain strings until they have been validated.
TAXI_TRIPS = _build_schema(
    medallion=TEXT,
    hack_license=TEXT,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    trip_secs=TEXT,
    trip_distance=TEXT,
    pickup_longitude=DOUBLE,
    pickup_latitude=DOUBLE,
    dropoff_longitude=DOUBLE,
    dropoff_latitude=DOUBLE,
    payment_type=TEXT,
    fare_amount=TEXT,
    surcharge=TEXT,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=TEXT,
    total_amount=TEXT,
)

FLIGHTS = _build_schema(
    flight_date=DATE,
    day_of_week=INT,
    airline=TEXT,
    flight_number=TEXT,
    tail_number=TEXT,
    origin_airport=TEXT,
    destination_airport=TEXT,
    scheduled_departure=INT,
    departure_delay=INT,
    distance=INT,
    cancelled=INT,
)

WINES = _build_schema(
    sample_id=LONG,
    split_name=TEXT,
    fixed_acidity=DOUBLE,
    volatile_acidity=DOUBLE,
    citric_acid=DOUBLE,
    residual_sugar=DOUBLE,
    chlorides=DOUBLE,
    free_sulfur_dioxide=DOUBLE,
    total_sulfur_dioxide=DOUBLE,
    density=DOUBLE,
    ph=DOUBLE,
    sulphates=DOUBLE,
    alcohol=DOUBLE,
    red=INT,
    label=INT,
)

PLAN_PRICES = _build_schema(
    country_code=TEXT,
    country=TEXT,
    total_library_size=INT,
    num_tv_shows=INT,
    num_movies=INT,
    cost_per_month_basic=DOUBLE,
    cost_per_month_standard=DOUBLE,
    cost_per_month_premium=DOUBLE,
)

LINES = _build_schema(line_no=LONG, raw_line=TEXT)
CORPUS_LINES = _build_schema(line_no=LONG, split_name=TEXT, raw_line=TEXT)

TABLES = {
    "taxi_trips": TAXI_TRIPS,
    "flights": FLIGHTS,
    "wines": WINES,
    "plan_prices": PLAN_PRICES,
    "wiki_lines": LINES,
    "category_lines": LINES,
    "corpus_lines": CORPUS_LINES,
    "post_creators": _build_schema(post_id=LONG, person_id=LONG),
    "comment_creators": _build_schema(comment_id=LONG, person_id=LONG),
    "comment_replies": _build_schema(comment_id=LONG, post_id=LONG),
    "person_knows": _build_schema(person_id=LONG, friend_id=LONG),
    "person_likes": _build_schema(
        person_id=LONG, post_id=LONG, creation_date=TIMESTAMP_NTZ
    ),
    "documents": _build_schema(
        doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
    ),
    "benchmark": _build_schema(item_id=LONG, text=TEXT),
}
