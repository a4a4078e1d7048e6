"""Schemas for the request and e-commerce logs, their audit metrics and supporting tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# CSV fields are mapped to the two log schemas by position, so column order matters.
REQUEST_LOG = _schema(
    request_ts=_TIMESTAMP,
    client_ip=_STRING,
    method=_STRING,
    uri=_STRING,
    status_code=_INT,
    response_size_bytes=_INT,
    user_agent=_STRING,
)
ECOMMERCE_LOG = _schema(
    accessed_date=_TIMESTAMP,
    duration_secs=_INT,
    network_protocol=_STRING,
    ip=_STRING,
    bytes=_INT,
    accessed_from=_STRING,
    age=_INT,
    gender=_STRING,
    country=_STRING,
    membership=_STRING,
    language=_STRING,
    sales=_DOUBLE,
    returned=_STRING,
    returned_amount=_DOUBLE,
    pay_method=_STRING,
)

HASHED_REQUEST_DDL = (
    "request_ts TIMESTAMP, client_ip_hash STRING, method STRING, uri STRING, status_code INT, "
    "response_size_bytes INT, user_agent STRING"
)

# Ingestion metadata added to each archived log row: the source file and its arrival time.
DELIVERY = _schema(source_file=_STRING, landed_at=_TIMESTAMP)

URI_TOTALS = _schema(
    uri=_STRING,
    total_accesses=_LONG,
    unique_visitors=_LONG,
    avg_response_size=_DOUBLE,
    success_count=_LONG,
    error_count=_LONG,
)
URI_METRICS = StructType([*URI_TOTALS, StructField("processed_at", _TIMESTAMP)])
DAILY_URI_METRICS = StructType([StructField("log_date", DateType()), *URI_TOTALS])
MEMBERSHIP_METRICS = _schema(
    membership=_STRING, total_accesses=_LONG, processed_at=_TIMESTAMP
)

LANDING_FILES = _schema(
    file_id=_LONG, log_domain=_STRING, object_key=_STRING, landed_at=_TIMESTAMP
)
LANDING_LINES = _schema(file_id=_LONG, line_no=_LONG, line_text=_STRING)
SUBJECT_REQUESTS = _schema(
    request_id=_LONG, ip=_STRING, kind=_STRING, received_at=_TIMESTAMP
)
VISITOR_LABELS = _schema(client_ip=_STRING, is_bot=BooleanType())
IP_NETWORKS = _schema(network_id=_LONG, cidr=_STRING, provider=_STRING, country=_STRING)
