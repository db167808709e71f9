"""Task-side file I/O in a shared directory, for formats that Spark has no writer for.

Each task attempt writes to a unique file name and returns that name in its output. Readers only open files listed
in the table that Spark committed, so orphaned files from failed or duplicate attempts are never read.
"""

import uuid

import pyarrow as pa

from loadlens.sources.files import arrow_location


def unique_name(suffix: str) -> str:
    """Return a file name that is unique across task attempts."""
    return f"{uuid.uuid4().hex}{suffix}"


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing under the ``folder`` URI."""
    filesystem, path = arrow_location(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = arrow_location(folder)
    return filesystem.open_input_file(f"{path}/{name}")
