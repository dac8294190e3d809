"""Helpers for saved search and map form requests.

Requests are compiled into query plan expressions, so a single pass over the data evaluates many
requests without a join.
"""

import logging
from collections.abc import Iterator, Mapping
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession

from tocsin.functions.literals import create_local_df
from tocsin.sources.sinks import publish_json

log = logging.getLogger(__name__)

REQUESTS_PER_PASS = 200


def iter_request_chunks(requests: DataFrame) -> Iterator[list[Row]]:
    """Yield chunks of up to ``REQUESTS_PER_PASS`` requests, or one empty chunk for empty input."""
    rows = requests.toLocalIterator()
    yield list(islice(rows, REQUESTS_PER_PASS))
    while chunk := list(islice(rows, REQUESTS_PER_PASS)):
        yield chunk


def report_rejected_requests(
    spark: SparkSession, reasons: Mapping[int, str], path: str
) -> None:
    """Log rejected requests and write them as JSON with their rejection reasons."""
    records = [
        {"request_id": request_id, "reason": reason}
        for request_id, reason in reasons.items()
    ]
    for record in records:
        log.warning("Request %(request_id)d is not answered: %(reason)s", record)
    publish_json(
        create_local_df(spark, records, "request_id bigint, reason string"), path
    )
