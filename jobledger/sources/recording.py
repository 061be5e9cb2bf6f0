"""Replay landed pages through the real client without network access."""

from collections.abc import Iterator
from urllib.parse import urlsplit

from jobledger.sources.pages import MISSING, OK
from jobledger.sources.service import SystemClock, RequestFailedError

# URL template for replays. The transport only needs the page number at the end of the path.
RECORDED_URL = "recorded://search/{country}/{page}"


class ReplayTransport:
    """Replays one run and term in a single pass over `pages`, which must be sorted by `page`."""

    def __init__(self, pages: Iterator[dict]):
        self._pages = pages

    def __call__(self, address: str, timeout: float) -> str | None:
        page_number = int(urlsplit(address).path.rpartition("/")[2])
        page = next((page for page in self._pages if page["page"] >= page_number), None)
        if page is None or page["page"] != page_number:
            raise RequestFailedError(MISSING)
        if page["status"] != OK:
            raise RequestFailedError(page["status"])
        return page["body"]


class SimulatedClock(SystemClock):
    """A clock whose `sleep` advances simulated time without blocking."""

    def __init__(self):
        self._seconds = 0.0

    def now(self) -> float:
        return self._seconds

    def sleep(self, seconds: float) -> None:
        self._seconds += seconds
