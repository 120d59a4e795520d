"""Streaming jobs that populate the raw and processed zones.

Duplicates can arrive at any time. Deduplicating in a state store would retain every key ever seen,
so each micro-batch is instead checked against the stored keys of only the snapshots it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from contrail.jobs.extract import judged_once
from contrail.operators.cleaning import clean_states, get_state_key
from contrail.operators.responses import extract_states, get_rejected_responses
from contrail.operators.skew import deduplicate_by_key
from contrail.sources.zones import open_processed_zone, open_raw_zone, open_rejects_zone
from contrail.streaming.runner import start_foreach_batch


def start_extract(
    responses: DataFrame,
    raw: str,
    rejects: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append states from accepted responses to the raw zone and rejected responses to `rejects`."""
    spark = responses.sparkSession

    def extract_batch(batch: DataFrame, _: int) -> None:
        with judged_once(batch) as validated:
            open_rejects_zone(spark, rejects).add_missing(
                get_rejected_responses(validated), ["response_id"]
            )
            open_raw_zone(spark, raw).add_missing(
                extract_states(validated), ["response_id", "state_pos"]
            )

    return start_foreach_batch(responses, extract_batch, checkpoint, every)


def start_transform(
    raw: DataFrame, processed: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append cleaned states to the processed zone, deduplicating within and across batches."""
    zone = open_processed_zone(raw.sparkSession, processed)
    key = get_state_key(raw)

    def transform_batch(batch: DataFrame, _: int) -> None:
        zone.add_missing(deduplicate_by_key(batch, key), key)

    return start_foreach_batch(clean_states(raw), transform_batch, checkpoint, every)
