"""Retry policy for failed writes."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from time import sleep
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def is_interruption(error: Exception) -> bool:
    """Return whether the error was caused by a JVM thread interrupt, as happens when a stream is stopped."""
    return (
        re.search(r"Interrupted(IO)?Exception|ClosedByInterruptException", str(error))
        is not None
    )


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of write attempts and the delay between them.

    Attempts are capped so that a persistent error fails the job visibly; on restart, it resumes
    from its checkpoint. Query and configuration errors are never retried, nor are writes that
    were interrupted to stop the job.
    """

    attempts: int = 30
    delay_seconds: float = 2.0

    def run(self, write: Callable[[], Result]) -> Result:
        """Call ``write``, which must be idempotent, until it succeeds or the attempts are exhausted."""
        for attempt in range(1, self.attempts):
            try:
                return write()
            except AnalysisException:
                raise
            except (OSError, Py4JJavaError, PySparkException) as error:
                if is_interruption(error):
                    raise
                summary = str(error).partition("\n\tat ")[0]
                log.warning(
                    "write attempt %d failed, retrying in %g s: %s",
                    attempt,
                    self.delay_seconds,
                    summary,
                )
                sleep(self.delay_seconds)
        return write()
