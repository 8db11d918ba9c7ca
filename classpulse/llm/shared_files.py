"""Files that tasks write to and read from the cluster's shared folder."""

from __future__ import annotations

import os
import posixpath

from pyarrow import fs


def opened(uri: str, mode: str = "r"):
    """A binary stream of a file named by a path or URI; writing makes the folder. Supports ``r`` (seekable) and ``w``."""
    system, path = fs.FileSystem.from_uri(uri if ":" in uri.split("/")[0] else os.path.abspath(uri))
    if mode == "r":
        return system.open_input_file(path)
    system.create_dir(posixpath.dirname(path), recursive=True)
    return system.open_output_stream(path)
