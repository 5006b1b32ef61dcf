"""Request predicates shared by the reports.

Each coded metric keeps its own meaning of "bad": a parse failure for the
parse counts, a status other than 200 for the error endpoints, and 404 for
the not-found analysis. Outcome reports count a request as failed when its
status is 400 or above.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK_STATUS = 200
NOT_FOUND_STATUS = 404
FIRST_FAILURE_STATUS = 400


def is_non_ok(status: Column | None = None) -> Column:
    status = F.col("response_code") if status is None else status
    return status != OK_STATUS


def is_not_found(status: Column | None = None) -> Column:
    status = F.col("response_code") if status is None else status
    return status == NOT_FOUND_STATUS


def is_failed(status: Column | None = None) -> Column:
    status = F.col("response_code") if status is None else status
    return status >= FIRST_FAILURE_STATUS
