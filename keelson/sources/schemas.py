"""Declared schemas of the source tables.

Every reader passes one of these to ``spark.read.schema``, so a file whose
columns drift fails loudly instead of being re-inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(ddl: str) -> StructType:
    """A flat schema from 'name type, name type, ...' (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


DELIVERY_ORDERS = _schema(
    "order_id string, customer_id string, platform string, product_category string, "
    "ordered_at timestamp_ntz, delivery_minutes bigint, order_value bigint, "
    "customer_feedback string, service_rating bigint, delivery_delay string, "
    "refund_requested string, ingested_at timestamp_ntz"
)

MODEL_ORDERS = _schema(
    "order_number bigint, quantity_ordered bigint, price_each double, order_line_number bigint, "
    "sales double, order_date string, status string, qtr_id bigint, month_id bigint, "
    "year_id bigint, product_line string, msrp bigint, product_code string, "
    "customer_name string, city string, state string, country string, territory string, "
    "deal_size string"
)

STORE_ORDERS = _schema(
    "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
    "customer_id string, customer_name string, segment string, country string, city string, "
    "state string, postal_code string, region string, product_id string, category string, "
    "sub_category string, product_name string, sales double, quantity bigint, "
    "discount double, profit double"
)

FILMS = _schema(
    "movie_title string, color string, director_name string, num_critic_for_reviews bigint, "
    "duration bigint, director_facebook_likes bigint, actor_3_facebook_likes bigint, "
    "actor_2_name string, actor_1_facebook_likes bigint, gross double, genres string, "
    "actor_1_name string, num_voted_users bigint, cast_total_facebook_likes bigint, "
    "actor_3_name string, facenumber_in_poster bigint, plot_keywords string, "
    "movie_imdb_link string, num_user_for_reviews bigint, language string, country string, "
    "content_rating string, budget double, title_year bigint, actor_2_facebook_likes bigint, "
    "imdb_score double, aspect_ratio double, movie_facebook_likes bigint"
)

RACE_EVENTS = _schema(
    "season bigint, round_number bigint, country string, location string, event_name string, "
    "event_date timestamp_ntz, event_format string, session1 string, session2 string, "
    "session3 string, session4 string, session5 string, session5_date timestamp_ntz"
)

RACE_LAPS = _schema(
    "season bigint, round_number bigint, session string, driver string, driver_number string, "
    "team string, lap_number bigint, stint bigint, time_us bigint, lap_time_us bigint, "
    "lap_start_time_us bigint, pit_out_time_us bigint, pit_in_time_us bigint, "
    "sector1_time_us bigint, sector2_time_us bigint, sector3_time_us bigint, "
    "sector1_session_time_us bigint, sector2_session_time_us bigint, "
    "sector3_session_time_us bigint, is_personal_best boolean, compound string, "
    "tyre_life double, track_status string, deleted boolean"
)

CAR_SAMPLES = _schema(
    "season bigint, round_number bigint, session string, driver string, session_time_us bigint, "
    "sample_time timestamp_ntz, rpm double, speed double, n_gear bigint, throttle double, "
    "brake boolean, drs bigint"
)

CAR_POSITIONS = _schema(
    "season bigint, round_number bigint, session string, driver string, session_time_us bigint, "
    "sample_time timestamp_ntz, x double, y double, z double, status string"
)

CATALOG_RESPONSES = _schema(
    "response_id bigint, endpoint string, request_key string, album_type string, market string, "
    "page_offset bigint, page_limit bigint, status_code bigint, fetched_at timestamp_ntz, "
    "body string"
)

RACE_RESULTS = _schema(
    "season bigint, round_number bigint, session string, driver string, driver_number string, "
    "team string, grid_position bigint, position bigint, classified_position string, "
    "points double, status string, q1_us bigint, q2_us bigint, q3_us bigint"
)

RACE_WEATHER = _schema(
    "season bigint, round_number bigint, session string, time_us bigint, air_temp double, "
    "track_temp double, humidity double, pressure double, wind_speed double, "
    "wind_direction bigint, rainfall boolean"
)

RACE_TRACK_STATUS = _schema(
    "season bigint, round_number bigint, session string, time_us bigint, status string, message string"
)

RACE_CONTROL_MESSAGES = _schema(
    "season bigint, round_number bigint, session string, message_time timestamp_ntz, category string, "
    "message string, flag string, scope string, sector bigint, racing_number string, lap_number bigint"
)

EVENTS = _schema(
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
)

TABLES: dict[str, StructType] = {
    "delivery_orders": DELIVERY_ORDERS,
    "model_orders": MODEL_ORDERS,
    "store_orders": STORE_ORDERS,
    "films": FILMS,
    "race_results": RACE_RESULTS,
    "race_weather": RACE_WEATHER,
    "race_track_status": RACE_TRACK_STATUS,
    "race_control_messages": RACE_CONTROL_MESSAGES,
    "events": EVENTS,
    "race_events": RACE_EVENTS,
    "race_laps": RACE_LAPS,
    "car_samples": CAR_SAMPLES,
    "car_positions": CAR_POSITIONS,
    "catalog_responses": CATALOG_RESPONSES,
}
