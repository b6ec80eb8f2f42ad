"""Fixed schemas of the stored tables and of derived datasets."""

from pyspark.sql import types as T

#: Five CAN signals the wide segment layout carries, in column order.
WIDE_SIGNALS = ("speed", "steering", "throttle", "brake", "engine_rpm")
#: Wide CSV columns that ingestion turns into CAN readings, in load order.
CSV_SIGNALS = ("steering", "throttle", "brake", "speed")
#: Statistics kept per signal, in column order.
SIGNAL_STATS = ("mean", "std", "max", "min")
#: Encoder output width.
VECTOR_DIM = 384

CAN_LOG = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("signal", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

GPS_LOG = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("heading", T.DoubleType()),
])

SEGMENT_INDEX = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("chunk_id", T.IntegerType()),
    T.StructField("chunk_file", T.StringType()),
    T.StructField("text_repr", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
    T.StructField("speed_mean", T.DoubleType()),
    T.StructField("speed_std", T.DoubleType()),
    T.StructField("lat_range", T.DoubleType()),
    T.StructField("lon_range", T.DoubleType()),
    T.StructField("num_rows", T.IntegerType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
])

RECORDINGS = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("origin_ts", T.TimestampNTZType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
])

CSV_LINES = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SEARCH_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("q", T.StringType()),
    T.StructField("top_k", T.IntegerType()),
    T.StructField("query_vec", T.ArrayType(T.FloatType())),
])

STAT_STRUCT = T.StructType([T.StructField(s, T.DoubleType()) for s in SIGNAL_STATS])
CAN_STATS = T.MapType(T.StringType(), STAT_STRUCT)


def segment_rows_schema() -> T.StructType:
    """Stored wide segment layout: GPS rows, window features, can_<signal>_<stat>."""
    fields = [
        T.StructField("chunk_file", T.StringType()),
        *GPS_LOG.fields,
        T.StructField("sec", T.LongType()),
        T.StructField("speed_mean", T.DoubleType()),
        T.StructField("speed_std", T.DoubleType()),
        T.StructField("lat_range", T.DoubleType()),
        T.StructField("lon_range", T.DoubleType()),
    ]
    fields += [T.StructField(f"can_{s}_{st}", T.DoubleType())
               for s in WIDE_SIGNALS for st in SIGNAL_STATS]
    return T.StructType(fields)


SEGMENT_ROWS = segment_rows_schema()
