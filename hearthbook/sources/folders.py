"""Folders whose files tasks open themselves."""

from __future__ import annotations

import re

import pyarrow.fs as pafs

from hearthbook.functions.shipping import ship_by_value

ship_by_value(__name__)


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and plain path of a local or remote folder, usable in any task."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))
