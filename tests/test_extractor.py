"""Tests for HTTP extraction and landing, run offline with fake URLs, responses and credentials."""

import io
import json
import socket
import time
import uuid

import pytest
from daylake.runtime import create_small_df
from daylake.workers import web
from tests.support import rows

REQUEST_SCHEMA = (
    "request_id long, requested_at long, bucket string, object_key string, url string"
)
INVENTORY_SCHEMA = "bucket string, object_key string, n_bytes long"


class FakeSocket:
    """Fake connected socket that returns canned responses in order."""

    def __init__(self):
        self.responses, self.sent = [], []

    def sendall(self, data):
        self.sent.append(data)

    def makefile(self, *_):
        return io.BufferedReader(io.BytesIO(self.responses.pop(0)))

    def setsockopt(self, *_):
        pass

    def close(self):
        pass


@pytest.fixture
def wire(monkeypatch) -> FakeSocket:
    connection = FakeSocket()
    monkeypatch.setenv("no_proxy", "*")
    monkeypatch.setattr(socket, "create_connection", lambda *_: connection)
    return connection


@pytest.mark.parametrize(
    ("response", "expected"),
    [
        (b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nA\xff", (200, b"A\xff")),
        (
            b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n1\r\nA\r\n0\r\n\r\n",
            (200, b"A"),
        ),
        (b"HTTP/1.1 204 No Content\r\n\r\n", (204, b"")),
        (b"HTTP/1.1 429 Slow down\r\n\r\n", (429, None)),
        (b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\ncut", (None, None)),
        (b"HTTP/1.1 302 Found\r\nLocation: ftp://api.example/x\r\n\r\n", (None, None)),
        (b"HTTP/1.1 302 Found\r\nLocation: file:///x\r\n\r\n", (302, None)),
        (b"nonsense", (None, None)),
    ],
)
def test_get_returns_status_and_body_from_single_request(wire, response, expected):
    wire.responses = [response]
    assert web.get("http://api.example/x", 5, {}) == expected
    assert len(wire.sent) == 1


def test_credentials_are_not_forwarded_on_redirect(wire):
    redirect = b"HTTP/1.1 302 Found\r\nLocation: http://cdn.example/x\r\n\r\n"
    wire.responses = [redirect, b"HTTP/1.1 200 OK\r\n\r\nbody"]
    assert web.get("http://api.example/x", 5, {"Authorization": "made-up"}) == (
        200,
        b"body",
    )
    assert [b"made-up" in request for request in wire.sent] == [True, False]


def test_slow_download_times_out(wire):
    wire.responses = [b"HTTP/1.1 200 OK\r\n\r\nbody"]
    assert web.get("http://api.example/x", 1e-9, {}) == (None, None)


def make_requests_df(spark, *key_url_pairs):
    request_rows = [(n, n, "b", key, url) for n, (key, url) in enumerate(key_url_pairs)]
    return create_small_df(spark, request_rows, REQUEST_SCHEMA)
