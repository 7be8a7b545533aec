"""Binary files written and read by tasks, in any store that pyarrow can reach.

Tasks write each file under a name of their own (a retried or speculative
attempt never touches another attempt's file); readers go by a manifest of
the files whose tasks succeeded.
"""

from __future__ import annotations

import os
import uuid

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it for a URI or a plain absolute path."""
    if "://" in uri or uri.startswith("file:"):
        if uri.startswith("file:") and not uri.startswith("file://"):
            uri = "file://" + uri[len("file:"):]
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), os.path.abspath(uri)


def new_file(folder: str, suffix: str):
    """Open a fresh file in ``folder`` for writing; returns its URI and the stream."""
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", store.open_output_stream(f"{path.rstrip('/')}/{name}", compression=None)


def open_file(uri: str):
    """Open a file for random reads."""
    store, path = open_store(uri)
    return store.open_input_file(path)
