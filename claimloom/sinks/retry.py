"""Retry an entire write when a storage outage outlasts Spark's own task retries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Make up to ``attempts`` attempts, with exponential backoff starting at ``first_delay`` seconds."""

    attempts: int = 3
    first_delay: float = 5.0
    sleep: Callable[[float], None] = time.sleep

    def run[R](self, action: Callable[[], R], description: str) -> R:
        """Run ``action`` with retries and return its result. An error on the final attempt propagates."""
        for attempt in range(1, self.attempts):
            try:
                return action()
            except Exception as error:
                delay = self.first_delay * 2 ** (attempt - 1)
                log.warning(
                    "%s failed on attempt %d; next try in %g s: %s",
                    description,
                    attempt,
                    delay,
                    error,
                )
                self.sleep(delay)
        return action()
