"""Settings for the audit jobs."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from string import Template
from typing import Any

from logtally.domains import DOMAINS


@dataclass(frozen=True)
class JobSettings:
    """Input and output settings for one domain's audit job.

    `raw` is the landing folder and `archive` is the destination for processed files. Both must be
    on the same file system. `state` holds the ledger of ingested files and the rejects table.

    `table` is the path of the metrics table. If `connector` (a Spark data source name) is set, it
    is a table in that source's `keyspace`. If `provider` is set, it is a Spark catalog table that
    uses that data source. In both cases, `options` is passed through unchanged. `replaces_by_key`
    indicates that the source treats inserts as upserts by key, as Apache Cassandra does.
    """

    domain: str
    raw: str
    archive: str
    table: str
    state: str
    provider: str | None = None
    connector: str | None = None
    keyspace: str | None = None
    # Options may contain passwords, so exclude them from repr to keep them out of logs.
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    replaces_by_key: bool = False

    def __post_init__(self) -> None:
        if self.domain not in DOMAINS:
            raise ValueError(
                f"unknown domain {self.domain!r}; choose from {', '.join(DOMAINS)}"
            )
        if self.raw.rstrip("/") == self.archive.rstrip("/"):
            raise ValueError("the archive must not be the raw folder")
        if self.connector and self.provider:
            raise ValueError("name either a connector or the provider of a catalog")
        if self.keyspace and not self.connector:
            raise ValueError("a keyspace needs a connector")


def load_settings(path: str | Path) -> dict[str, JobSettings]:
    """Read a TOML file with one section per domain, expanding `${NAME}` environment variables."""
    sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    return {
        name: JobSettings(name, **_expand_env_vars(section))
        for name, section in sections.items()
    }


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if not isinstance(value, str):
        return value
    try:
        return Template(value).substitute(os.environ)
    except KeyError as exc:
        raise ValueError(f"the environment variable {exc} is not set") from None
