"""Periodic background export for running jobs."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Event, Thread

# Default interval between exports of a running job's new records.
EXPORT_SECONDS = 30.0


@contextmanager
def repeated(export: Callable[[], None], seconds: float) -> Iterator[None]:
    """Call `export` on a background thread at the given interval, and once more on exit.

    Background failures are only logged, since the next call retries the pending records. A
    failure in the final call is raised.
    """
    stop_event = Event()

    def run_export_loop() -> None:
        while not stop_event.wait(seconds):
            try:
                export()
            except Exception:
                logging.getLogger(__name__).warning(
                    "export failed, will try again", exc_info=True
                )

    thread = Thread(target=run_export_loop, name="telemetry-export", daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
        export()
