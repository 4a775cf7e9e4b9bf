"""Fixed schemas: the viewing event, broker messages and the serving tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields of a viewing event, in wire order.
EVENT_FIELDS = ("event_id", "user_id", "movie_id", "event_type", "timestamp", "duration", "rating")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
    ]
)

# Column layout of a message as a broker source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Serving tables: column DDL and the sort key each table is written in.
# Speed tables carry the micro-batch id so that readers can pick the latest
# running total per group; rating tables carry the rating sum so that
# averages can be merged exactly.
SERVING_TABLES: dict[str, tuple[str, tuple[str, ...]]] = {
    "batch_user_stats": (
        "user_id INT, total_events BIGINT, movies_watched BIGINT, avg_duration DOUBLE",
        ("user_id",),
    ),
    "batch_popular_movies": ("movie_id INT, view_count BIGINT", ("movie_id",)),
    "batch_ratings_stats": ("movie_id INT, avg_rating DOUBLE, rating_count BIGINT", ("movie_id",)),
    "batch_hourly_stats": ("hour INT, event_count BIGINT", ("hour",)),
    "stream_movie_views": (
        "window_start TIMESTAMP, window_end TIMESTAMP, movie_id INT, view_count BIGINT, batch_id BIGINT",
        ("window_start", "movie_id"),
    ),
    "stream_user_activity": (
        "window_start TIMESTAMP, window_end TIMESTAMP, user_id INT, activity_count BIGINT, batch_id BIGINT",
        ("window_start", "user_id"),
    ),
    "stream_event_distribution": (
        "window_start TIMESTAMP, window_end TIMESTAMP, event_type STRING, event_count BIGINT, batch_id BIGINT",
        ("window_start", "event_type"),
    ),
    "stream_ratings": (
        "window_start TIMESTAMP, window_end TIMESTAMP, movie_id INT, avg_rating DOUBLE, "
        "rating_count BIGINT, rating_sum BIGINT, batch_id BIGINT",
        ("window_start", "movie_id"),
    ),
}


_DDL_TYPES = {
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
}


def table_schema(name: str) -> T.StructType:
    """The declared Spark schema of a serving table; every column is nullable."""
    fields = []
    for column in SERVING_TABLES[name][0].split(","):
        col_name, col_type = column.split()
        fields.append(T.StructField(col_name, _DDL_TYPES[col_type]))
    return T.StructType(fields)


def sort_key(name: str) -> tuple[str, ...]:
    """The columns a serving table is sorted by within each file."""
    return SERVING_TABLES[name][1]
