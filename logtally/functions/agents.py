"""User agent parsing. Inputs must already be normalized with `normalize_text`."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

ROBOT = "robot"
UNKNOWN = "unknown"

# Keywords that identify a device class. Order matters: the first matching entry wins.
_DEVICE_BY_KEYWORD = {
    "bot": ROBOT,
    "spider": ROBOT,
    "crawler": ROBOT,
    "tablet": "tablet",
    "mobile": "mobile",
}


def _unknown_if_missing(user_agent: Column) -> Column:
    return when(user_agent.isNull() | user_agent.isin("", "-"), UNKNOWN)


def agent_family(user_agent: Column) -> Column:
    """Extract the product name: the user agent up to its first slash or space."""
    product = substring_index(substring_index(user_agent, "/", 1), " ", 1)
    return _unknown_if_missing(user_agent).otherwise(product)


def device_class(user_agent: Column) -> Column:
    """Classify a user agent as 'robot', 'tablet', 'mobile', 'other' or 'unknown'."""
    device = _unknown_if_missing(user_agent)
    for keyword, device_type in _DEVICE_BY_KEYWORD.items():
        device = device.when(user_agent.contains(keyword), device_type)
    return device.otherwise("other")
