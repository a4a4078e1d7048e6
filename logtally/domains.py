"""Definitions of the two log domains, shared by readers, privacy transforms and jobs."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from logtally import schemas


@dataclass(frozen=True)
class LogDomain:
    """Schema and column metadata for one log type.

    `time`, `address` and `key` name the event-time column, the visitor IP column and the audit's
    grouping key. `sensitive` lists the columns that analysts must not see, and `header` is the
    expected CSV header line.
    """

    name: str
    schema: StructType
    header: str
    time: str
    address: str
    sensitive: tuple[str, ...]
    key: str
    metrics_schema: StructType

    @property
    def address_hash(self) -> str:
        """Name of the hash column that replaces the IP address after pseudonymization."""
        return f"{self.address}_hash"


REQUEST = LogDomain(
    name="request",
    schema=schemas.REQUEST_LOG,
    header="timestamp,client_ip,method,uri,status_code,response_size_bytes,user_agent",
    time="request_ts",
    address="client_ip",
    sensitive=("client_ip",),
    key="uri",
    metrics_schema=schemas.URI_METRICS,
)

ECOMMERCE = LogDomain(
    name="ecommerce",
    schema=schemas.ECOMMERCE_LOG,
    # Matches the shop exporter's header exactly, including the "accessed_Ffom" typo.
    header=(
        "accessed_date,duration_(secs),network_protocol,ip,bytes,accessed_Ffom,age,gender,"
        "country,membership,language,sales,returned,returned_amount,pay_method"
    ),
    time="accessed_date",
    address="ip",
    sensitive=("ip", "language", "pay_method"),
    key="membership",
    metrics_schema=schemas.MEMBERSHIP_METRICS,
)

DOMAINS = {domain.name: domain for domain in (REQUEST, ECOMMERCE)}
