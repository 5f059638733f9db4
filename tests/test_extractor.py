"""Tests for extracting landed API responses into the raw cache."""

import pytest

from cineledger import schemas
from cineledger.operators import extraction
from cineledger.operators.responses import classify_payload_shape, with_payload
from tests import builders
from tests.builders import make_page_response, make_response
from tests.support import collect_as_dict, rows

# Synthetic response bodies, most of them deliberately malformed.
PAYLOAD_SHAPE_CASES = {
    '{"results": []}': "ok",
    ' {"a": 1, "results": null}\n': "ok",
    '{"Results": [], "data": {"results": []}, "note": "results"}': "missing_key",
    "null": "not_object",
    '[{"results": []}]': "not_object",
    '"{\\"results\\": []}"': "not_object",
    None: "not_json",
    " ": "not_json",
    '{"results": [': "not_json",
    '{"results": []} <html>': "not_json",
    '{"results": []}{"results": []}': "not_json",
    '{"results": []}, {"results": []}': "not_json",
    '{"results": []}]}': "not_json",
    '{"results":[]}],"x":[1': "not_json",
    '{"results":[]}],"_complete":true} <html>': "not_json",
    '{"results":[]},"42"],"_complete":true}': "not_json",
    '{"results": [],}': "not_json",
    "{'results': []}": "not_json",
    '{"results": [], "a": NaN}': "not_json",
}


def test_payload_must_be_single_complete_json_object(spark):
    responses_df = builders.make_df(
        spark,
        schemas.GENRE_PAYLOADS,
        (make_response(i, body) for i, body in enumerate(PAYLOAD_SHAPE_CASES)),
    )
    assert (
        collect_as_dict(
            classify_payload_shape(responses_df, "results"), "body", "verdict"
        )
        == PAYLOAD_SHAPE_CASES
    )
    payloads = collect_as_dict(
        with_payload(responses_df, {"results": "array<bigint>"}), "body", "payload"
    )
    assert {body for body, payload in payloads.items() if payload} == {
        body
        for body, verdict in PAYLOAD_SHAPE_CASES.items()
        if verdict in ("ok", "missing_key")
    }


def test_genre_lookup_uses_latest_valid_response(spark):
    genres = [{"id": 1, "name": "First"}, {"id": 2}, {"id": 1, "name": " Last "}]
    responses = [
        make_response(9, {"genres": [{"id": 5, "name": "Older"}]}),
        make_response(1, {"genres": genres}, minutes=1),
        make_response(2, {"genres": None}, minutes=2),
        make_response(3, {"genres": []}, minutes=3, http_status=500),
    ]
    assert rows(
        extraction.build_genre_lookup(
            builders.make_df(spark, schemas.GENRE_PAYLOADS, responses)
        )
    ) == [(1, " Last ")]


def test_pagination_stops_at_first_page_reaching_total_pages(spark):
    pages_df = builders.make_df(
        spark,
        schemas.DISCOVER_PAGES,
        [
            make_page_response(1, 2010, [1], total_pages=9),
            make_page_response(2, 2010, [2], total_pages=9, minutes=5),
            make_page_response(3, 2010, [3], total_pages=3, page_no=4),
            make_page_response(4, 2010, [4], total_pages=9, page_no=5),
            make_page_response(5, 2011, [5], total_pages=700, page_no=500),
            make_page_response(6, 2011, [6], total_pages=700, page_no=501),
            make_page_response(7, 2012, [7], http_status=429),
        ],
    )
    assert rows(extraction.get_candidates(pages_df), "id") == [(2,), (3,), (5,)]
    assert rows(extraction.listing_gaps(pages_df)) == [
        (2010, 1, 4, 2, 2, False),
        (2011, 1, 500, 499, 1, True),
        (2012, 1, 1, 1, 1, False),
    ]
