"""HTTP client for the search service, with sequential pagination."""

import json
import logging
import re
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import NamedTuple
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

from jobledger.settings import require_settings
from jobledger.sources.pages import ACCEPTED, BAD_BODY, OK

log = logging.getLogger(__name__)

TIMEOUT, HTTP_ERROR = "timeout", "http_error"

# Default search terms for a run.
DEFAULT_TERMS = ("analytics engineer", "data engineer", "sql developer")

# A transport takes a URL and a timeout and returns the response body.
Transport = Callable[[str, float], str | None]


class RequestFailedError(Exception):
    """Raised when a request fails. Its only argument is the status to record."""


class RequestRecord(NamedTuple):
    """The result of one request and the duration of the pause that followed it."""

    page: int
    status: str
    body: str | None
    outcome: str
    pause_seconds: float
    message: str | None


class SystemClock:
    """A clock backed by the system's monotonic time."""

    now = staticmethod(time.monotonic)
    sleep = staticmethod(time.sleep)


def http_get(address: str, timeout: float) -> str:
    """Send an HTTP GET request and return the decoded response body."""
    try:
        with urlopen(address, timeout=timeout) as response:
            return response.read().decode("utf-8", "replace")
    except (OSError, HTTPException) as error:
        timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
        # Suppress the original error, whose message may contain the URL and its credentials.
        raise RequestFailedError(TIMEOUT if timed_out else HTTP_ERROR) from None


@dataclass(frozen=True)
class SearchClient:
    """Client for the search service. `url` may contain `{country}` and `{page}` placeholders.

    `credentials` are sent as query parameters and never logged. With `may_echo_credentials`, they
    are redacted from response bodies where they appear under their own keys; other matching text
    is left unchanged. Each of the `connections` waits `pause_seconds` after every term.
    """

    url: str
    credentials: Mapping[str, str] = field(repr=False)
    country: str = "us"
    page_size: int = 50
    timeout_seconds: float = 15
    pause_seconds: float = 1
    connections: int = 8
    may_echo_credentials: bool = True
    transport: Transport = field(default=http_get, repr=False)
    clock: SystemClock = field(default_factory=SystemClock, repr=False)

    def __post_init__(self):
        require_settings(url=self.url, credentials=self.credentials, **self.credentials)

    def page_through(self, term: str) -> Iterator[RequestRecord]:
        """Request pages starting at 1 until one fails or `pagecount` is reached, then pause."""
        page, pagecount = 0, 1
        while page < pagecount:
            page += 1
            status, body = self._request(term, page)
            parsed_count = _parse_pagecount(body)
            outcome = (
                status
                if status != OK
                else BAD_BODY if parsed_count is None else ACCEPTED
            )
            pagecount, message = parsed_count or 0, None
            if outcome != ACCEPTED:
                message = f"term '{term}' stops at page {page}: {outcome}"
                log.warning(message)
            yield RequestRecord(
                page, status, body, outcome, self._pause(page >= pagecount), message
            )

    def _request(self, term: str, page: int) -> tuple[str, str | None]:
        parameters = {
            "results_per_page": self.page_size,
            "content-type": "application/json",
        }
        query = urlencode({**self.credentials, **parameters, "what": term})
        request_url = f"{self.url.format(country=self.country, page=page)}?{query}"
        try:
            body = self.transport(request_url, self.timeout_seconds)
        except RequestFailedError as error:
            return error.args[0], None
        return OK, self._redacted(body) if body and self.may_echo_credentials else body

    def _redacted(self, body: str) -> str:
        for name, value in self.credentials.items():
            key, as_json, as_url = map(
                re.escape, (name, json.dumps(value), quote_plus(value))
            )
            body = re.sub(
                rf"((?:\b|\\u0026){key}=){as_url}(?![\w%+.~-])", r"\1REDACTED", body
            )
            body = re.sub(rf'("{key}"\s*:\s*){as_json}', r'\1"REDACTED"', body)
        return body

    def _pause(self, should_pause: bool) -> float:
        if not should_pause:
            return 0
        start_time = self.clock.now()
        self.clock.sleep(self.pause_seconds)
        return self.clock.now() - start_time


def _parse_pagecount(body: str | None) -> int | None:
    """Return the integer `pagecount` (default 1), or None if the body is not one JSON object."""

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    try:
        # Truncate integers: thousands of digits are valid JSON but exceed Python's parsing limit.
        page = json.loads(
            body or "",
            parse_constant=reject_constant,
            parse_int=lambda text: int(text[:99]),
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(page, dict):
        return None
    return page["pagecount"] if type(page.get("pagecount")) is int else 1
