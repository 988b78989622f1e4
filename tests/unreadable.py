"""Test helper for verifying that a job does not read certain files."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def unreadable(*folders: Path) -> Iterator[None]:
    """Temporarily corrupt the Parquet files under `folders`, restoring them on exit."""
    backups = {
        path: path.read_bytes()
        for folder in folders
        for path in folder.rglob("*.parquet")
    }
    assert backups
    for path, content in backups.items():
        # Simulate corruption by zero-filling the file.
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in backups.items():
            path.write_bytes(content)
