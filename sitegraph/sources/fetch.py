"""Download a table of frontier URLs over HTTP on the executors.

Rows are spread by ``(site, salt)``: each task keeps one HTTP session (and
its cookies) per site, and the number of salts caps how many tasks request
from one site at a time.  A task requests from several sites at once.  A failed request becomes a row with ``error``
set; it never fails the job.  Spark may run a task again, so requests are
at-least-once: callers that use the result twice should save it first.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from queue import SimpleQueue

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sitegraph.functions.media import REDIRECT_STATUSES, TEXT_TYPE_EXTENSIONS
from sitegraph.sources.tables import FETCHED

READ_CHUNK = 1 << 16
# Bodies that a task gathers before it hands them on.
BYTES_AT_ONCE = 16 << 20


def _default_session():
    import requests

    s = requests.Session()
    s.max_redirects = 9
    return s


def _wanted(status: int, content_type: str | None) -> bool:
    """Whether a crawl stores such a response."""
    media_type = (content_type or "").split(";")[0].strip().lower()
    return 200 <= status <= 299 and media_type in TEXT_TYPE_EXTENSIONS


def _get(session, url: str, timeout_s: float):
    """One GET with a deadline over the whole exchange.

    The body of a response that a crawl would not store is not read.  A redirect that
    names no target is an error, like one that never ends.
    """
    deadline = time.monotonic() + timeout_s
    resp = session.get(url, timeout=timeout_s, stream=True, allow_redirects=True)
    try:
        if resp.status_code in REDIRECT_STATUSES:
            raise ValueError("redirect without location")
        if not _wanted(resp.status_code, resp.headers.get("Content-Type")):
            return resp.status_code, resp.headers.get("Content-Type"), resp.headers.get("Location"), None
        chunks = []
        for chunk in resp.iter_content(READ_CHUNK):
            chunks.append(chunk)
            if time.monotonic() > deadline:
                raise TimeoutError(f"read exceeded {timeout_s}s")
        body = b"".join(chunks)
        return resp.status_code, resp.headers.get("Content-Type"), resp.headers.get("Location"), body
    finally:
        resp.close()


def _answer(session, row: dict, timeout_s: float, start_at: float) -> dict:
    """``row`` with the response to its URL, requested no earlier than ``start_at``."""
    time.sleep(max(0.0, start_at - time.monotonic()))
    answer = dict.fromkeys(("status", "content_type", "location", "body", "error"))
    try:
        answer["status"], answer["content_type"], answer["location"], answer["body"] = _get(session, row["url"], timeout_s)
    except Exception as exc:
        answer["error"] = f"{type(exc).__name__}: {exc}"
    return row | answer


def _fetcher(timeout_s: float, session_factory: Callable[[], object], pause_s: float, requests_at_once: int):
    schema = to_arrow_schema(FETCHED)

    def answers(rows: list[dict], pool: ThreadPoolExecutor, sessions: dict, free_at: dict) -> Iterator[dict]:
        """Request sites side by side, but the URLs of one site one after the other."""
        queues: dict[str, deque[dict]] = {}
        for row in rows:
            queues.setdefault(row["site"], deque()).append(row)
        idle, running, finished = deque(queues), {}, SimpleQueue()
        while idle or running:
            while idle and len(running) < requests_at_once:
                site = idle.popleft()
                if site not in sessions:
                    sessions[site] = session_factory()
                start_at = max(time.monotonic(), free_at.get(site, 0.0))
                free_at[site] = start_at + pause_s
                request = pool.submit(_answer, sessions[site], queues[site].popleft(), timeout_s, start_at)
                running[request] = site
                request.add_done_callback(finished.put)
            request = finished.get()
            site = running.pop(request)
            if queues[site]:
                idle.append(site)
            yield request.result()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sessions: dict[str, object] = {}
        free_at: dict[str, float] = {}
        with ThreadPoolExecutor(requests_at_once) as pool:
            for batch in batches:
                done, size = [], 0
                for row in answers(batch.to_pylist(), pool, sessions, free_at):
                    done.append(row)
                    size += len(row["body"] or b"")
                    if size > BYTES_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(done, schema)
                        done, size = [], 0
                yield pa.RecordBatch.from_pylist(done, schema)

    return run


def fetch_urls(
    frontier: DataFrame,
    timeout_s: float = 5.0,
    session_factory: Callable[[], object] | None = None,
    salts: int = 4,
    partitions: int | None = None,
    pause_s: float = 0.2,
    requests_at_once: int = 16,
) -> DataFrame:
    """GET every frontier URL; returns the frontier columns with
    ``status, content_type, location, body, error``.

    ``session_factory`` builds a ``requests``-like session (tests pass a
    fake one); ``salts`` is the most tasks that hit one site at once, and each
    leaves ``pause_s`` between the starts of two requests to it.  A task has up to
    ``requests_at_once`` requests under way, each to another site.  ``body`` is NULL
    unless the response has a success status and a text media type.
    """
    factory = session_factory or _default_session
    n = partitions or frontier.sparkSession.sparkContext.defaultParallelism
    spread = frontier.select("url", "site", "depth", "parent_url", "pos").repartition(
        n, "site", (F.abs(F.xxhash64("url")) % salts)
    )
    return spread.mapInArrow(_fetcher(timeout_s, factory, pause_s, requests_at_once), FETCHED)
