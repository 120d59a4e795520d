"""Normalization and parsing of callsigns, carrier codes and airport codes."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, substring, trim, upper, when

from contrail.functions import ColumnOrName, as_column

# An airline callsign is a three-letter carrier code followed by the flight number.
_AIRLINE_CALLSIGN_PATTERN = r"\A[A-Z]{3}[0-9]{1,4}\z"


def normalize_code(code: ColumnOrName) -> Column:
    """Trim and uppercase a code, returning null if the result is empty."""
    return nullif(upper(trim(code)), lit(""))


def is_airline_callsign(callsign: ColumnOrName) -> Column:
    """Return true if a normalized callsign is an airline flight, not e.g. a private registration."""
    return as_column(callsign).rlike(_AIRLINE_CALLSIGN_PATTERN)


def carrier_code(callsign: ColumnOrName) -> Column:
    """Extract the carrier code from a normalized airline callsign; null for other callsigns."""
    return when(is_airline_callsign(callsign), substring(callsign, 1, 3))


def flight_number(callsign: ColumnOrName) -> Column:
    """Extract the flight number from a normalized airline callsign; null for other callsigns."""
    return when(is_airline_callsign(callsign), substring(callsign, 4, 4).cast("int"))
