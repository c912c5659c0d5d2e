"""Read the paged sales REST API as a Spark data source.

``GET <url>?date=<YYYY-MM-DD>&page=<n>[&shop=<id>]`` with the bare token in the
``Authorization`` header. Pages 1, 2, ... are requested until a 404. The source
yields the response log (one row per HTTP response, the schema of
``sales_pages``), which ``salesflow.operators.extract`` evaluates and lands.

* One input partition per (shop, date); partitions run on the executors, so
  many days are fetched in parallel while the pages of one day stay serial
  (only a 404 reveals the last page). ``max_parallel`` caps the partitions.
* A failed request (5xx, 429, network error) is retried ``retries`` times
  (default 1) after ``retry_wait`` seconds (default 300); each attempt is logged, one
  that got no response with neither status nor body.
  A 404 or any other status ends the day, however many pages it has.
* The token is read from the environment variable named by ``token_env``, so it
  never appears in plans or logs; a missing token fails before any request.
* ``transport`` (a callable ``(url, params, headers, timeout) -> (status, text)``)
  can replace HTTP, e.g. in tests; bind it with ``paged_api_source(transport)``.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import time
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = (
    "shop_id bigint, ds date, page int, attempt int, http_status int, "
    "fetched_at timestamp, body string, run_id bigint"
)
#: Run ids count seconds from the start of the year 2000 (UTC).
RUN_IDS_SINCE = 946_684_800
#: Seconds to wait before a failed request is repeated.
RETRY_WAIT = 300.0


def is_retryable(status: int | None) -> bool:
    """Too many requests, any server error, or no response at all."""
    return status is None or status == 429 or status >= 500


def ask_pages(ask: Callable[[int], tuple[int, str]], retries: int = 1, retry_wait: float = RETRY_WAIT) -> Iterator[tuple]:
    """Asks one shop-day's pages 1, 2, … and yields ``page, attempt, status, fetched_at, body`` per request.

    ``ask(page)`` returns status and text, or raises an OSError when no response comes.
    """
    for page in itertools.count(1):
        for attempt in range(1, retries + 2):
            try:
                status, body = ask(page)
            except OSError:
                status = body = None
            yield page, attempt, status, dt.datetime.now(dt.timezone.utc), body
            if not is_retryable(status):
                break
            if attempt <= retries:
                time.sleep(retry_wait)
        if status != 200:
            return


def http_transport(url: str, params: dict, headers: dict, timeout: float):
    """GET with the standard library; returns (status, text)."""
    import urllib.error
    import urllib.parse
    import urllib.request

    req = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}", headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def run_ids(started: int, part: int) -> Iterator[int]:
    """New run ids for the shop-days of one part of an extraction.

    They grow with the second in which the extraction started, and differ between up to
    16,384 parts of 262,144 shop-days each. A part that runs again gives the same ones.
    """
    return itertools.count((started - RUN_IDS_SINCE) << 32 | part << 18)


def parse_dates(text: str) -> list[dt.date]:
    """Comma-separated ISO dates, de-duplicated and sorted; anything else is an error."""
    if not text or not text.strip():
        return []
    return sorted({dt.date.fromisoformat(d.strip()) for d in text.split(",") if d.strip()})


class _Slice(InputPartition):
    def __init__(self, part, tasks):
        self.part, self.tasks = part, tasks  # list of (shop_id or None, date)


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict, transport=None):
        self.url = options.get("url")
        if not self.url:
            raise ValueError("option 'url' is required")
        self.dates = parse_dates(options.get("dates", ""))
        shops = options.get("shops", "")
        self.shops = [int(s) for s in shops.split(",") if s.strip()] or [None]
        token_env = options.get("token_env", "SALES_API_TOKEN")
        token = os.environ.get(token_env, "")
        if not token:
            raise PermissionError(f"API token variable {token_env} is unset or empty")
        self.token_env = token_env
        self.retries = int(options.get("retries", "1"))
        self.timeout = float(options.get("timeout", "30"))
        self.retry_wait = float(options.get("retry_wait", RETRY_WAIT))
        self.max_parallel = int(options.get("max_parallel", "64"))
        self.transport = transport
        self.started = int(time.time())

    def partitions(self):
        tasks = [(shop, d) for d in self.dates for shop in self.shops]
        n = max(1, min(self.max_parallel, len(tasks)))
        return [_Slice(i, tasks[i::n]) for i in range(n)] if tasks else []

    def read(self, partition: _Slice):
        transport = self.transport or http_transport
        token = os.environ.get(self.token_env, "")
        if not token:
            raise PermissionError(f"API token variable {self.token_env} is unset or empty on this executor")
        headers = {"Authorization": token}
        for run_id, (shop, day) in zip(run_ids(self.started, partition.part), partition.tasks):
            params = {"date": day.isoformat()} | ({} if shop is None else {"shop": shop})
            ask = lambda page: transport(self.url, params | {"page": page}, headers, self.timeout)
            for page, attempt, status, fetched_at, body in ask_pages(ask, self.retries, self.retry_wait):
                yield shop, day, page, attempt, status, fetched_at, body, run_id


class PagedApiSource(DataSource):
    """``spark.read.format("paged_sales_api")``: see the module docstring for options."""

    transport = None

    @classmethod
    def name(cls):
        return "paged_sales_api"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options, transport=type(self).transport)


def paged_api_source(transport=None) -> type[PagedApiSource]:
    """A ``PagedApiSource`` subclass bound to ``transport`` (shipped to executors with it)."""
    return type("BoundPagedApiSource", (PagedApiSource,), {"transport": staticmethod(transport) if transport else None})


def read_sales_api(spark, url: str, dates, token_env: str = "SALES_API_TOKEN", transport=None, **options):
    """The API response log for ``dates`` as a DataFrame.

    Checks on the driver, before anything is planned or written, that the
    token variable is set; executors read the token from their own
    environment (set it with ``spark.executorEnv.<name>`` on a cluster).
    """
    if not os.environ.get(token_env):
        raise PermissionError(f"API token variable {token_env} is unset or empty")
    day_list = dates if isinstance(dates, str) else ",".join(str(d) for d in dates)
    source = paged_api_source(transport) if transport else PagedApiSource
    spark.dataSource.register(source)
    reader = spark.read.format("paged_sales_api").option("url", url).option("dates", day_list).option("token_env", token_env)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
