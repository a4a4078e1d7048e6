"""Privacy transformations applied at the start of every audit."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from logtally.domains import LogDomain
from logtally.functions.hashing import sha256_hex


def pseudonymize_ip(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the SHA-256 hash of an IP address column, without normalizing it first.

    The hash is deterministic across runs and logs. This is pseudonymization, not anonymization:
    all IPv4 addresses can be hashed in minutes. See `privacy.pseudonyms` for a keyed alternative.
    """
    return df.withColumn(output_col, sha256_hex(input_col))


def drop_sensitive_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop columns. Unlike `drop`, raise on unknown names so a typo cannot silently leak data."""
    unknown = set(columns) - set(df.columns)
    if unknown:
        raise ValueError(f"no such columns: {', '.join(sorted(unknown))}")
    return df.drop(*columns)


def pseudonymize(logs: DataFrame, domain: LogDomain) -> DataFrame:
    """Hash the IP address and drop the domain's sensitive columns."""
    hashed = pseudonymize_ip(logs, domain.address, domain.address_hash)
    return drop_sensitive_columns(hashed, domain.sensitive)


def pseudonymize_in_place(logs: DataFrame, domain: LogDomain) -> DataFrame:
    """Like `pseudonymize`, but put the hash in the address column's position instead of last."""
    column_order = [
        domain.address_hash if name == domain.address else name for name in logs.columns
    ]
    return pseudonymize(logs, domain).select(
        *[c for c in column_order if c not in domain.sensitive]
    )
