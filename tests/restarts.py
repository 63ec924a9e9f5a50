"""Helpers that simulate stream interruptions, executor loss and session restarts for a namespace."""

from __future__ import annotations

import shutil
from pathlib import Path
from urllib.parse import urlparse

from moundworks.sources.namespace import Namespace


def delete_last_commit(namespace: Namespace, consumer: str) -> None:
    """Delete the last checkpoint commit, simulating a stream that stopped between writing and committing a batch."""
    commits_dir = Path(
        urlparse(namespace.path("stream-progress", consumer, "commits")).path
    )
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def write_orphan_files(namespace: Namespace, table: str) -> None:
    """Duplicate the table's data files, simulating output left by lost executors whose tasks were retried."""
    for data_file in list(Path(urlparse(namespace.path(table)).path).rglob("part-*")):
        shutil.copy(data_file, data_file.with_name(f"stray-{data_file.name}"))


def reopen_namespace(namespace: Namespace) -> Namespace:
    """Return a namespace at the same location with no tables registered in the catalog, as in a new session."""
    return Namespace(namespace.spark, f"{namespace.name}_again", namespace.location)
