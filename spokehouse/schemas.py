"""Schemas for the warehouse's input tables. Timestamps are wall-clock times (TIMESTAMP_NTZ)."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
CREDITS = DecimalType(38, 9)
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by the nullable ``columns``."""
    fields = [field for schema in schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


TRIPS = struct(
    tripduration=BIGINT,
    starttime=TIMESTAMP,
    stoptime=TIMESTAMP,
    start_station_id=BIGINT,
    start_station_name=STRING,
    start_station_latitude=DOUBLE,
    start_station_longitude=DOUBLE,
    end_station_id=BIGINT,
    end_station_name=STRING,
    end_station_latitude=DOUBLE,
    end_station_longitude=DOUBLE,
    bikeid=BIGINT,
    membership_type=STRING,
    usertype=STRING,
    birth_year=BIGINT,
    gender=BIGINT,
)

# Metadata columns that precede the data columns in each change log record.
CHANGE_HEADER = struct(
    row_id=BIGINT,
    commit_seq=BIGINT,
    changed_at=TIMESTAMP,
    metadata_action=STRING,
    metadata_isupdate=BOOLEAN,
)

TABLES = {
    "trips": TRIPS,
    "trip_changes": struct(CHANGE_HEADER, TRIPS),
    "trip_file_lines": struct(
        file_name=STRING, line_no=BIGINT, arrived_at=TIMESTAMP, line_text=STRING
    ),
    "people_json": struct(raw_json=STRING, received_at=TIMESTAMP),
    "station_day_json": struct(raw_json=STRING),
    "query_history": struct(
        query_id=STRING,
        query_text=STRING,
        query_type=STRING,
        warehouse_name=STRING,
        warehouse_size=STRING,
        execution_status=STRING,
        start_time=TIMESTAMP,
        execution_time=BIGINT,
        task_name=STRING,
    ),
    "metering_history": struct(
        start_time=TIMESTAMP,
        warehouse_name=STRING,
        credits_used=CREDITS,
        credits_used_compute=CREDITS,
        credits_used_cloud_services=CREDITS,
    ),
    "storage_usage": struct(
        usage_date=DATE, storage_bytes=BIGINT, stage_bytes=BIGINT, failsafe_bytes=BIGINT
    ),
    "access_grants": struct(
        grantee_name=STRING,
        grantee_type=STRING,
        privilege_name=STRING,
        object_type=STRING,
        object_name=STRING,
    ),
    "column_tags": struct(
        object_name=STRING, tagged_column=STRING, tag_name=STRING, tag_value=STRING
    ),
    "places": struct(
        place_id=BIGINT,
        place_name=STRING,
        street_address=STRING,
        city=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    "city_weather": struct(
        city_name=STRING,
        weather_date=DATE,
        feed=STRING,
        issued_date=DATE,
        temperature=DOUBLE,
        precipitation=DOUBLE,
    ),
}
