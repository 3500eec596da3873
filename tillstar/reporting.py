"""Job summary reporting through the ``tillstar`` logger."""

import logging
from collections.abc import Iterable
from itertools import islice

from pyspark.sql import DataFrame, Row

log = logging.getLogger("tillstar")

_ROWS_PER_MESSAGE = 100


def report(title: str, summary: DataFrame | Iterable[Row]) -> None:
    """Log all rows of a summary as an aligned table, one page per message."""
    rows = iter(
        summary.toLocalIterator() if isinstance(summary, DataFrame) else summary
    )
    page = list(islice(rows, _ROWS_PER_MESSAGE))
    if not page:
        log.info("%s: no rows", title)
    while page:
        lines = [list(page[0].asDict())]
        lines += [
            ["null" if cell is None else str(cell) for cell in row] for row in page
        ]
        widths = [max(map(len, column)) for column in zip(*lines)]
        aligned_lines = [
            "  ".join(map(str.ljust, line, widths)).rstrip() for line in lines
        ]
        log.info("%s\n  %s", title, "\n  ".join(aligned_lines))
        page = list(islice(rows, _ROWS_PER_MESSAGE))
