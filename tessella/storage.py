"""Files on any storage: local and mounted folders, HDFS, S3 and the like."""

from __future__ import annotations

import re

from pyarrow import fs


def open_store(location: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``location`` and the path within it.

    Accepts plain paths and URIs, also in the short form ``file:/folder`` that
    Spark reports for local and mounted folders.
    """
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", location))


def names_in(location: str) -> list[str]:
    """Names of the files and folders directly in a folder, none if it doesn't exist."""
    store, path = open_store(location)
    return [f.base_name for f in store.get_file_info(fs.FileSelector(path, allow_not_found=True))]
