"""Parse the feed's JSON responses into typed aircraft states.

A valid body is `{"time": ..., "states": [[...], ...]}`, where each inner list holds the values of
one state by position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    rint,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, IntegralType

from contrail.functions.numbers import is_finite
from contrail.functions.times import timestamp_to_snapshot_id
from contrail.operators.marks import filter_by_bitmap
from contrail.schemas import REJECTS, RESPONSES, STATE

ACCEPTED = "accepted"
EMPTY = "empty"
REQUEST_FAILED = "request_failed"
BAD_JSON = "bad_json"
BAD_SHAPE = "bad_shape"
REJECTED = (REQUEST_FAILED, BAD_JSON, BAD_SHAPE)

# Default maximum number of states per response in a capped extract.
DEFAULT_STATE_LIMIT = 200

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def _parse_body(body: Column, states_type: str) -> Column:
    """Parse a body inside an envelope, because `from_json` ignores text after the first value."""
    envelope = concat(lit('{"documents":['), body, lit('],"closed":true}'))
    schema = f"documents array<struct<states:{states_type}>>, closed boolean, unparsed string"
    return from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _is_single_json_object(parsed: Column) -> Column:
    is_complete = (
        parsed["closed"]
        & parsed["unparsed"].isNull()
        & (size(parsed["documents"]) == 1)
    )
    return coalesce(is_complete & get(parsed["documents"], 0).isNotNull(), lit(False))


def _classify_outcome(is_failed: Column, parsed: Column, states: Column) -> Column:
    # Reparse only the bodies that failed to parse, to tell invalid JSON from malformed `states`.
    parse_error = when(
        _is_single_json_object(_parse_body(col("body"), "string")), BAD_SHAPE
    )
    state_lengths = transform(states, array_size)
    has_valid_shape = forall(state_lengths, isnotnull) & (
        array_max(state_lengths) == len(STATE)
    )
    return (
        when(is_failed, REQUEST_FAILED)
        .when(~_is_single_json_object(parsed), parse_error.otherwise(BAD_JSON))
        .when(states.isNull() | (size(states) == 0), EMPTY)
        .when(has_valid_shape, ACCEPTED)
        .otherwise(BAD_SHAPE)
    )


def _is_failed_request() -> Column:
    return isnull("http_status") | col("http_status").between(400, 599)


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by `response_id` and add the number of `deliveries`.

    If deliveries differ, the earliest successful one is preferred. Duplicates are detected from
    the id column alone, so only their bodies are shuffled.
    """
    responses, id_hash = responses.select(RESPONSES.fieldNames()), xxhash64(
        "response_id"
    )
    duplicate_hashes = (
        responses.groupBy("response_id").count().where("count > 1").select(id_hash)
    )
    unique, maybe_duplicates = (
        filter_by_bitmap(responses, id_hash, duplicate_hashes, hit)
        for hit in (False, True)
    )
    value_cols = [name for name in responses.columns if name != "response_id"]
    best_delivery = F.min(
        struct(_is_failed_request().alias("failed"), *value_cols)
    ).alias("best")
    deduped = maybe_duplicates.groupBy("response_id").agg(
        best_delivery, count("*").alias("deliveries")
    )
    deduped = deduped.select(
        "response_id", *(f"best.{name}" for name in value_cols), "deliveries"
    )
    return deduped.unionByName(unique.withColumn("deliveries", lit(1)))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate the responses and label each with its outcome.

    A response is accepted or rejected as a whole. Its longest state must have exactly the declared
    number of values. `states` is kept, as text, for accepted responses, `body` for rejected ones.
    """
    is_failed = _is_failed_request()
    document = _parse_body(when(~is_failed, col("body")), "array<array<string>>")
    states = get(col("parsed.documents"), 0)["states"]
    outcome = col("outcome")
    return (
        _deduplicate_responses(responses)
        # The explode stops the optimizer from inlining the JSON parse into each downstream filter.
        .select("*", explode(array(document)).alias("parsed"))
        .withColumn("outcome", _classify_outcome(is_failed, col("parsed"), states))
        .select(
            timestamp_to_snapshot_id("fetched_at").alias("snapshot_id"),
            "response_id",
            "fetched_at",
            "http_status",
            "deliveries",
            outcome,
            when(outcome == ACCEPTED, size(states)).otherwise(0).alias("state_count"),
            when(outcome == ACCEPTED, states).alias("states"),
            when(outcome.isin(*REJECTED), col("body")).alias("body"),
        )
    )


def get_rejected_responses(classified: DataFrame) -> DataFrame:
    """Return the failed and malformed responses, with their bodies and rejection reasons."""
    rejected = classified.where(col("outcome").isin(*REJECTED))
    return rejected.withColumnRenamed("outcome", "reason").select(REJECTS.fieldNames())


def unnest_states(classified: DataFrame, limit: int | None = None) -> DataFrame:
    """Explode accepted responses into one row per state, with its position and its values as text.

    `limit` keeps the first states of each response, before any cleaning.
    """
    if limit is not None and limit < 1:
        raise ValueError(f"the state limit must be at least 1, got {limit}")
    states = col("states") if limit is None else F.slice("states", 1, limit)
    return classified.select(
        "snapshot_id",
        "response_id",
        col("state_count").alias("states_in_response"),
        posexplode(states).alias("state_pos", "state"),
    )


def _cast_json_value(text: Column, data_type: DataType) -> Column:
    """Cast JSON text to `data_type`, returning null if it cannot be converted."""
    if isinstance(data_type, ArrayType):
        elements = from_json(text, "array<string>")
        return transform(
            elements, lambda element: _cast_json_value(element, data_type.elementType)
        )
    if isinstance(data_type, BooleanType):
        return when(text.isin("true", "false"), text == "true")
    number = text.try_cast("double")
    if isinstance(data_type, DoubleType):
        return when(is_finite(number), number)
    if isinstance(data_type, IntegralType):
        # Accept 17.0 but not 17.5. Doubles lose precision beyond 2**53, so cast the text there.
        integer = when(number == rint(number), number.try_cast(data_type))
        return when(F.abs(number) < 2.0**53, integer).otherwise(
            text.try_cast(data_type)
        )
    return text


def decode_states(unnested: DataFrame) -> DataFrame:
    """Replace `state` with the named, typed state columns. Short states are padded with null."""
    raw_cols = {field.name: get("state", index) for index, field in enumerate(STATE)}
    typed_cols = {
        field.name: _cast_json_value(col(field.name), field.dataType) for field in STATE
    }
    return unnested.withColumns(raw_cols).drop("state").withColumns(typed_cols)


def extract_states(classified: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the typed states of all accepted responses, in the raw zone's schema."""
    return decode_states(unnest_states(classified, limit)).drop("states_in_response")
