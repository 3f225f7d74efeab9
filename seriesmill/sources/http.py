"""Fetching provider APIs on executors.

A request plan (one row per request: ``run_id``, ``series_id``, ``fonte``,
``request_url`` and the requested window) is fetched with ``mapInPandas``: the
plan is spread over ``partitions`` tasks, which bounds how many requests hit a
provider at once, and every response comes back as a fetch-log row in the
same shape as the stored log, ready for the envelope checks and flattening.

The transport is injectable. :class:`HttpTransport` performs real GETs with
fixed headers and a timeout; a credential (the energy agency's API key) is
appended by the transport only, and removed from any error text.
:class:`ReplayTransport` serves recorded bodies, for tests and for re-running
a past fetch.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Headers every provider request carries.
REQUEST_HEADERS = {"Accept": "application/json, text/plain, */*", "User-Agent": "seriesmill/1.0"}
TIMEOUT_SECONDS = 30

# (http_status or None on timeout, body or None, elapsed milliseconds)
Result = tuple


class MissingCredential(RuntimeError):
    """A provider that needs an API key was asked to fetch without one."""


class HttpTransport:
    """GET over HTTP(S) with fixed headers and a timeout.

    ``credential`` maps a provider (``fonte``) to ``(query_parameter, value)``
    appended to that provider's URLs; the value never appears in results or
    errors.
    """

    def __init__(self, timeout: float = TIMEOUT_SECONDS, credential: dict[str, tuple[str, str]] | None = None):
        self.timeout = timeout
        self.credential = credential or {}

    def __call__(self, fonte: str, url: str) -> Result:
        secret = None
        if fonte in self.credential:
            name, secret = self.credential[fonte]
            sep = "&" if "?" in url else "?"
            url = f"{url}{sep}{urllib.parse.quote(name)}={urllib.parse.quote(secret)}"
        req = urllib.request.Request(url, headers=REQUEST_HEADERS)
        start = time.monotonic()
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return resp.status, body, int((time.monotonic() - start) * 1000)
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", errors="replace")
            if secret:
                body = body.replace(secret, "***")
            return e.code, body, int((time.monotonic() - start) * 1000)
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None, int((time.monotonic() - start) * 1000)


class ReplayTransport:
    """Serves recorded responses by URL; unknown URLs answer 404."""

    def __init__(self, recorded: dict[str, tuple[int | None, str | None]]):
        self.recorded = dict(recorded)

    def __call__(self, fonte: str, url: str) -> Result:
        status, body = self.recorded.get(url, (404, "not found"))
        return status, body, 0


def with_credential(fontes: tuple[str, ...], needs_key: set[str], credential: dict[str, tuple[str, str]]) -> list[str]:
    """The providers that can be asked: those that need no key, and those whose key is configured."""
    return [f for f in fontes if f not in needs_key or (credential.get(f) or ("", ""))[1]]


def require_credential(plan_fontes: set[str], needs_key: set[str], credential: dict[str, tuple[str, str]]) -> None:
    """Raise before any request when a provider that needs a key has none."""
    missing = sorted(plan_fontes.difference(with_credential(tuple(plan_fontes), needs_key, credential)))
    if missing:
        raise MissingCredential(f"no API key configured for: {', '.join(missing)}")


def response_id() -> Column:
    """A stable hash of run, series and URL, so the same request always gets the same id."""
    return F.xxhash64("run_id", "series_id", "request_url").alias("response_id")


def not_sent(plan: DataFrame) -> DataFrame:
    """Fetch-log rows of requests that can't be made: no status and no body, which fails their runs."""
    never = F.lit(None).cast("timestamp")
    return plan.select(
        response_id(), "run_id", "series_id", "fonte", "window_start", "window_end",
        never.alias("requested_at"), never.alias("logged_at"), F.lit(None).cast("int").alias("http_status"),
        F.lit(None).cast("int").alias("elapsed_ms"), F.lit(None).cast("string").alias("body"),
    )


def answered_from_log(plan: DataFrame, log: DataFrame) -> DataFrame:
    """The logged answer to each request of ``plan``: the latest attempt for its run and series.

    Picks the answers by their ids, so bodies aren't shuffled. A request without an
    answer in the log counts as not sent and gives no row.
    """
    attempts = log.groupBy("run_id", "series_id").agg(F.max(F.struct("requested_at", "response_id")).alias("last"))
    asked = attempts.join(plan.select("run_id", "series_id"), ["run_id", "series_id"], "left_semi")
    return log.join(asked.select("last.response_id"), "response_id", "left_semi")


def fetch(plan: DataFrame, transport: Callable[[str, str], Result], partitions: int) -> DataFrame:
    """Run every request of ``plan`` on executors and return fetch-log rows.

    ``plan`` needs ``run_id``, ``series_id``, ``fonte``, ``request_url``,
    ``window_start`` and ``window_end``. ``response_id`` is a stable hash of
    the run, series and URL, so a re-run of the same plan gives the same ids.
    """
    cols = ["run_id", "series_id", "fonte", "request_url", "window_start", "window_end"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            out = []
            for r in pdf.itertuples(index=False):
                requested = datetime.now(timezone.utc)
                status, body, elapsed = transport(r.fonte, r.request_url)
                out.append(
                    {
                        "run_id": r.run_id, "series_id": r.series_id, "fonte": r.fonte,
                        "window_start": r.window_start, "window_end": r.window_end,
                        "requested_at": requested, "logged_at": datetime.now(timezone.utc),
                        "http_status": status, "elapsed_ms": elapsed, "body": body, "request_url": r.request_url,
                    }
                )
            yield pd.DataFrame(out, columns=[*cols, "requested_at", "logged_at", "http_status", "elapsed_ms", "body"])

    schema = (
        "run_id bigint, series_id bigint, fonte string, request_url string, window_start date, window_end date, "
        "requested_at timestamp, logged_at timestamp, http_status int, elapsed_ms int, body string"
    )
    fetched = plan.select(*cols).repartition(partitions).mapInPandas(run, schema)
    return fetched.select(
        response_id(), "run_id", "series_id", "fonte", "window_start", "window_end", "requested_at", "logged_at",
        "http_status", "elapsed_ms", "body",
    )
