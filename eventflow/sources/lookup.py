"""A dimension table re-read on an interval for joins with a running stream.

Every read that returns rows is written to a folder of its own and used from
there, so that later changes of the lookup's source cannot reach it. A read
that fails or returns no rows is not a snapshot and never replaces the last
good one, and a job that has never loaded a snapshot refuses to process
messages.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from eventflow.session import new_work_dir
from eventflow.sinks.files import remove_own_folder

LOOKUP_REFRESH_SECONDS = 60

log = logging.getLogger(__name__)


class NoSnapshotError(RuntimeError):
    """Raised when a lookup is needed that has never had any rows."""


class RefreshingLookup:
    """Holds the latest non-empty snapshot produced by ``read``, for one stream."""

    def __init__(self, read: Callable[[], DataFrame], interval_seconds: float = LOOKUP_REFRESH_SECONDS,
                 clock: Callable[[], float] = time.monotonic):
        self._read = read
        self._interval = interval_seconds
        self._clock = clock
        self._snapshot: DataFrame | None = None
        self._folder: str | None = None
        self._loaded_at: float | None = None

    def refresh(self) -> bool:
        """Read the lookup now; returns whether a new snapshot was taken."""
        self._loaded_at = self._clock()
        folder = None
        try:
            rows = self._read()
            folder = new_work_dir(rows.sparkSession, "lookup")
            rows.write.parquet(folder)
            candidate = rows.sparkSession.read.schema(rows.schema).parquet(folder)
            filled = not candidate.isEmpty()
        except (PySparkException, Py4JJavaError) as error:
            log.warning("the lookup could not be read, the last snapshot stays: %s", error)
            filled = False
        replaced = self._folder if filled else folder
        if filled:
            self._snapshot, self._folder = candidate, folder
        if replaced:
            remove_own_folder(replaced)
        return filled

    def current(self) -> DataFrame:
        """The snapshot to join with now, re-reading when the interval has passed."""
        if self._loaded_at is None or self._clock() - self._loaded_at >= self._interval:
            self.refresh()
        if self._snapshot is None:
            raise NoSnapshotError("the lookup has never returned a non-empty snapshot")
        return self._snapshot
