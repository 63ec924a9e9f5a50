"""Test helper for measuring the shuffle data a job writes."""

from __future__ import annotations

import os
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size in bytes of the shuffle files that `action` creates in a local session."""

    def get_shuffle_file_sizes() -> dict[str, int]:
        sizes = {}
        for directory, _, file_names in os.walk(spark.conf.get("spark.local.dir")):
            for name in file_names:
                if name.startswith("shuffle_") and name.endswith(".data"):
                    with suppress(FileNotFoundError):
                        sizes[name] = os.path.getsize(os.path.join(directory, name))
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for name, size in get_shuffle_file_sizes().items()
        if name not in existing_files
    )
