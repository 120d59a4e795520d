"""Tests for classifying and decoding responses. The malformed bodies are synthetic."""

import json

import pytest

from contrail.operators.responses import (
    extract_states,
    classify_responses,
    unnest_states,
)
from contrail.schemas import STATE_COLUMNS
from contrail.sources.tables import read_responses
from tests.rows import (
    FIRST,
    make_body,
    make_response,
    responses,
    collect_sorted,
    values,
)

VALID_BODY = make_body(values())

BODIES_BY_OUTCOME = {
    "accepted": [
        VALID_BODY,
        f" \n{VALID_BODY}\n",
        make_body(values(), values()[:16], []),
    ],
    "empty": ["{}", '{"states": null}', make_body(), '{"States": [[1]]}'],
    "bad_json": [
        *(
            None,
            "",
            "null",
            "7",
            "<html></html>",
            VALID_BODY[:-1],
            VALID_BODY + "}",
            VALID_BODY + " x",
        ),
        *(
            VALID_BODY + VALID_BODY,
            f"{VALID_BODY},{VALID_BODY}",
            f"[{VALID_BODY}]",
            VALID_BODY.replace('"', "'"),
        ),
        VALID_BODY.replace("250.0", "NaN"),
        '{"states": "cut off", "time":',
    ],
    "bad_shape": [
        *('{"states": "none"}', '{"states": ""}', '{"states": {}}', '{"states": [1]}'),
        *(
            make_body([]),
            make_body(values()[:16]),
            make_body(values(), [*values(), 1]),
            make_body(values(), None),
        ),
    ],
}


def decoded(spark, *states, limit=None):
    classified_df = classify_responses(
        responses(spark, [make_response(1, make_body(*states))])
    )
    return extract_states(classified_df, limit).orderBy("state_pos").collect()


def test_classifies_response_bodies_by_outcome(spark):
    cases = [
        (body, outcome)
        for outcome, bodies in BODIES_BY_OUTCOME.items()
        for body in bodies
    ]
    classified_df = classify_responses(
        responses(spark, [make_response(i, case[0]) for i, case in enumerate(cases)])
    )
    actual = collect_sorted(classified_df, "response_id", "outcome")
    assert [
        (cases[response_id][0], outcome) for response_id, outcome in actual
    ] == cases


def test_rejects_failed_requests_regardless_of_body(spark):
    statuses = [None, 400, 599, 399, 600]
    rows = [
        make_response(response_id, VALID_BODY, status=status)
        for response_id, status in enumerate(statuses)
    ]
    actual = collect_sorted(
        classify_responses(responses(spark, rows)), "response_id", "outcome", "body"
    )
    assert [row[1:] for row in actual] == [("request_failed", VALID_BODY)] * 3 + [
        ("accepted", None)
    ] * 2


def test_deduplicates_responses_but_keeps_duplicate_states(spark):
    classified_df = classify_responses(
        responses(spark, [make_response(1, make_body(values(), values()))] * 3)
    )
    assert collect_sorted(
        classified_df, "snapshot_id", "deliveries", "state_count"
    ) == [(FIRST, 3, 2)]
    assert collect_sorted(unnest_states(classified_df), "state_pos") == [(0,), (1,)]


def test_deduplication_keeps_earliest_successful_delivery(spark):
    deliveries = [
        make_response(1, make_body(*[values()] * (3 - day)), day) for day in (2, 0, 1)
    ]
    rows = [
        *deliveries,
        make_response(1, VALID_BODY, day=-1, status=503),
        make_response(2, VALID_BODY),
    ]
    classified_df = classify_responses(responses(spark, rows).repartition(3))
    actual = collect_sorted(
        classified_df, "response_id", "snapshot_id", "deliveries", "state_count"
    )
    assert actual == [(1, FIRST, 4, 3), (2, FIRST, 1, 1)]


def test_json_round_trip_preserves_values(spark):
    expected = values(
        origin_country='Côte "d\\u" 𝒁', sensors=[3, None, 3], last_contact=2**63 - 1
    )
    (state,) = decoded(spark, expected)
    assert [state[name] for name in STATE_COLUMNS] == expected


def test_invalid_values_decode_to_null(spark):
    invalid_values = {
        "time_position": 17.5,
        "last_contact": 2**63,
        "longitude": "n/a",
        "latitude": "NaN",
        "on_ground": 1,
        "velocity": [1],
        "sensors": 5,
        "position_source": 2**31,
    }
    invalid_row, coerced_row = decoded(
        spark, values(**invalid_values), values(time_position=17.0, sensors=[1.0, "x"])
    )
    assert [invalid_row[name] for name in invalid_values] == [None] * len(
        invalid_values
    )
    assert (coerced_row.time_position, coerced_row.sensors) == (17, [1, None])


def test_short_states_are_padded_with_nulls(spark):
    padded_row = decoded(spark, values(), values()[:2])[1]
    assert [padded_row[name] for name in STATE_COLUMNS] == values()[:2] + [None] * 15


def test_limit_keeps_first_states_but_validates_shape_of_all(spark):
    states = [values(icao24=str(i)) for i in range(250)]
    limited_states = decoded(spark, *states, limit=200)
    assert [state.icao24 for state in limited_states] == [str(i) for i in range(200)]
    assert decoded(spark, *states, [*values(), 1], limit=200) == []
    with pytest.raises(ValueError, match="at least 1"):
        decoded(spark, *states, limit=0)


def test_unnest_states_returns_values_as_strings(spark):
    classified_df = classify_responses(responses(spark, [make_response(1, VALID_BODY)]))
    expected = [
        v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
        for v in values()
    ]
    assert unnest_states(classified_df).first().state == expected


def test_reads_response_bodies_from_json_files(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "good.json").write_text(
        json.dumps(json.loads(VALID_BODY), indent=1)
    )
    (tmp_path / "cut.json").write_text(VALID_BODY[:30])
    (tmp_path / "notes.txt").write_text(VALID_BODY)
    classified_df = classify_responses(read_responses(spark, str(tmp_path), "json"))
    assert collect_sorted(classified_df, "outcome", "state_count") == [
        ("accepted", 1),
        ("bad_json", 0),
    ]
