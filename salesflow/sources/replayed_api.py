"""The paged sales API, answered from its own response log.

An extraction can be rehearsed or repeated without the API: every request is answered with
what the log says was answered to it. Spark brings the responses of a shop-day together in
the order in which they are asked for, so a task reads them as a stream and holds one at a time.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.extract import distinct_responses
from salesflow.sources.paged_api import RETRY_WAIT, SCHEMA, ask_pages, run_ids


#: Responses that leave a task together.
LOGGED_TOGETHER = 200


class Answers:
    """Answers the requests of one shop-day from its logged responses, sorted by page and attempt."""

    def __init__(self, responses: Iterator[tuple[int, int, str]]):
        self.responses, self.next = responses, next(responses, None)

    def ask(self, page: int) -> tuple[int, str]:
        """The next response for this page; a network error when none is left. Pages are asked in order."""
        while self.next and self.next[0] < page:
            self.next = next(self.responses, None)
        if not self.next or self.next[0] != page:
            raise ConnectionError(f"no response is logged for this request of page {page}")
        _, status, body = self.next
        self.next = next(self.responses, None)
        return status, body


def latest_runs_of(log: DataFrame) -> DataFrame:
    """The responses of each shop-day's latest run."""
    latest = F.max("run_id").over(Window.partitionBy("shop_id", "ds"))
    runs = log.groupBy("shop_id", "ds", "run_id").count().withColumn("latest", latest).where(F.col("run_id") == F.col("latest"))
    return log.join(runs.select("run_id"), "run_id", "left_semi")


def replay_sales_api(
    answers: DataFrame, token: str, retries: int = 1, retry_wait: float = RETRY_WAIT, new_runs: bool = True,
) -> DataFrame:
    """A response log: every shop-day of ``answers`` is asked for and answered from there.

    ``answers`` are logged responses of one run for each shop-day, such as ``latest_runs_of`` gives.
    Requests, retries and waits are those of ``read_sales_api``. Each time the result is
    computed, all requests are made again under the same run ids: new ones, or with ``new_runs``
    off those of the runs that answer. An empty ``token`` is refused before any request.
    """
    if not token:
        raise PermissionError("the API token is empty")
    started, tasks = int(time.time()), int(answers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = distinct_responses(answers).repartition(tasks, "shop_id", "ds").sortWithinPartitions("shop_id", "ds", "page", "attempt")

    def requests(rows: Iterator[tuple]) -> Iterator[tuple]:
        new_ids = run_ids(started, TaskContext.get().partitionId())
        for (shop, day, run), responses in itertools.groupby(rows, key=lambda row: row[:3]):
            run_id, answered = next(new_ids) if new_runs else run, Answers(row[3:] for row in responses)
            for request in ask_pages(answered.ask, retries, retry_wait):
                yield shop, day, *request, run_id

    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = requests(itertools.chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches))
        while some := [*itertools.islice(asked, LOGGED_TOGETHER)]:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in some], schema=form)

    names = [column.split()[0] for column in SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.date32(), pa.int32(), pa.int32(), pa.int32(), pa.timestamp("us", "UTC"), pa.string(), pa.int64()]
    form = pa.schema(list(zip(names, kinds)))
    return placed.select("shop_id", "ds", "run_id", "page", "http_status", "body").mapInArrow(ask_all, SCHEMA)
