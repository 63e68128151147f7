"""Read leases that tell other jobs a resource is in use, on any Hadoop-compatible file system.

A lease is an empty file that its holder touches periodically, so it expires automatically if the job crashes.
"""

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from matinee.sources import files

# Lease TTL, measured from the last renewal. Must be much larger than the clock skew between any two hosts.
LEASE_SECONDS = 3600


@contextmanager
def hold(spark: SparkSession, folder: str, subject: str) -> Iterator[None]:
    """Hold a lease on ``subject`` for the duration of the ``with`` block."""
    lease_path = files.join(folder, f"{subject}.{uuid.uuid4().hex}")
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_SECONDS / 6):
            files.touch(spark, lease_path)

    files.create_owned_path(spark, lease_path, is_folder=False)
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        files.remove_owned_path(spark, lease_path)


def get_leased_subjects(spark: SparkSession, folder: str) -> set[str]:
    """Return the subjects of all unexpired leases."""
    renewals = files.get_modification_times(spark, folder).items()
    return {
        name.rpartition(".")[0]
        for name, renewed_at in renewals
        if time.time() - renewed_at < LEASE_SECONDS
    }
