"""Naming conventions for snapshots in files and in the data lake."""

import re

# A snapshot id is the UTC poll time formatted as yyyyMMdd_HHmmss, so ids sort chronologically.
SNAPSHOT_ID_FORMAT = "%Y%m%d_%H%M%S"
SNAPSHOT_ID_PATTERN = "[0-9]{8}_(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"
_TIME_GLOB = "{[01][0-9],2[0-3]}[0-5][0-9][0-5][0-9]"

# Standalone snapshots are named <prefix><snapshot id><suffix>.
RAW_PREFIX = "flights_raw_"
PROCESSED_PREFIX = "processed_flights_raw_"
SUFFIX = ".parquet"


def checked_snapshot_id(text: str) -> str:
    """Validate and return a snapshot id, ensuring that it is safe to use in a path or in SQL."""
    if not re.fullmatch(SNAPSHOT_ID_PATTERN, text):
        raise ValueError(f"not a snapshot id: {text!r}")
    return text


def snapshot_id_glob(date_prefix: str = "") -> str:
    """Return a glob pattern matching snapshot ids whose date starts with `date_prefix`."""
    return f"{date_prefix}{'[0-9]' * (8 - len(date_prefix))}_{_TIME_GLOB}"


def snapshot_name(prefix: str, snapshot_id: str) -> str:
    """Return the file or directory name for a snapshot."""
    return f"{prefix}{checked_snapshot_id(snapshot_id)}{SUFFIX}"


def snapshot_name_pattern(prefix: str) -> str:
    """Return a regex that matches snapshot names and captures the snapshot id in group 1."""
    return f"{prefix}({SNAPSHOT_ID_PATTERN})\\{SUFFIX}"
