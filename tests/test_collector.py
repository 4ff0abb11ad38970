"""Tests for ingesting endpoints and files into a topic. All responses, addresses and tokens are synthetic."""

import io
import json
import os
import time
import urllib.error

import pytest
from dewline.schemas import MESSAGE_FIELDS, SENSOR
from dewline.streaming.poller import HttpClient
from tests.building import at, collect_sorted_tuples, collect_tuples


def read_published_messages(spark, topic) -> list[tuple]:
    messages = collect_sorted_tuples(
        topic.read(spark), "source", SENSOR, "message_value"
    )
    return [
        (source, sensor_id, *map(json.loads(value).get, MESSAGE_FIELDS))
        for source, sensor_id, value in messages
    ]


def test_http_client_returns_error_body_and_handles_timeouts(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(
            (request.get_method(), request.unredirected_hdrs["Authorization"])
        )
        if request.data:
            raise urllib.error.HTTPError(
                request.full_url, 429, "too many", {}, io.BytesIO(b"slow down")
            )
        raise TimeoutError

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    client = HttpClient("Bearer made-up")
    assert [client("http://hub.example", body) for body in ("{}", None)] == [
        "slow down",
        None,
    ]
    assert requests == [("POST", "Bearer made-up"), ("GET", "Bearer made-up")]
    assert "made-up" not in repr(client)
