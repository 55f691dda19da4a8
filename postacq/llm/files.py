"""Files that tasks write to the cluster's shared folder and read back.

A task writes under a name of its own and reports the file in its output
rows.  Only rows of tasks that succeeded reach the stored list, so files of
lost or repeated attempts are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def create(folder: str, suffix: str):
    """A new file in ``folder`` (any store that Arrow can write): its path
    and an open output stream."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", store.open_output_stream(f"{root.rstrip('/')}/{name}", compression=None)


def open_file(path: str):
    """A seekable input file."""
    store, root = fs.FileSystem.from_uri(path)
    return store.open_input_file(root)
