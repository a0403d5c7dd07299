"""Fault injection helpers that simulate a cluster failure partway through a job."""

from collections.abc import Callable
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from tillbook.storage.files import Folder


class Stopped(Exception):
    pass


@contextmanager
def stop_after(commits: int):
    """Allow the first `commits` table commits. Later writes produce files but fail to commit."""
    original_publish = Folder.publish_text
    attempts = count()

    def publish_or_crash(folder, name, text):
        if next(attempts) >= commits:
            raise Stopped()
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_crash):
        yield


def run_with_crashes(job: Callable, commits_per_run: int = 1):
    """Retry the job after each simulated crash until it succeeds. Return (result, crash count)."""
    for crash_count in range(100):
        try:
            with stop_after(commits_per_run):
                return job(), crash_count
        except Stopped:
            continue
        except StreamingQueryException as error:
            if Stopped.__name__ not in str(error):
                raise
    raise AssertionError("The job makes no progress between stops")
