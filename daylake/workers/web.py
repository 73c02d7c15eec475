"""A minimal HTTP client for single GET requests."""

import time
import urllib.error
import urllib.request
from collections.abc import Mapping
from http.client import HTTPException, HTTPResponse

# Restrict requests to HTTP(S); the default opener also follows redirects to FTP.
_HANDLERS = (
    urllib.request.ProxyHandler,
    urllib.request.HTTPHandler,
    urllib.request.HTTPSHandler,
    urllib.request.HTTPRedirectHandler,
    urllib.request.HTTPErrorProcessor,
    urllib.request.HTTPDefaultErrorHandler,
    urllib.request.UnknownHandler,
)


def get(
    url: str, timeout_s: float, headers: Mapping[str, str]
) -> tuple[int | None, bytes | None]:
    """Send a GET request and return the status code and body.

    The status is ``None`` if no complete response arrives before the timeout. Headers are not
    forwarded on redirects, as they may contain credentials.
    """
    deadline = time.monotonic() + timeout_s
    opener = urllib.request.OpenerDirector()
    for handler in _HANDLERS:
        opener.add_handler(handler())
    try:
        request = urllib.request.Request(url)
        for name, value in headers.items():
            request.add_unredirected_header(name, value)
        with opener.open(request, timeout=timeout_s) as response:
            return response.status, _read_response_body(response, deadline)
    except urllib.error.HTTPError as error:
        error.close()
        return error.code, None
    except (OSError, HTTPException, ValueError):
        return None, None


def _read_response_body(response: HTTPResponse, deadline: float) -> bytes:
    chunks = []
    while chunk := response.read1(1024 * 1024):
        if time.monotonic() > deadline:
            raise TimeoutError("the download took too long")
        chunks.append(chunk)
    if response.length:
        raise ConnectionError("the body ended before its declared length")
    return b"".join(chunks)
