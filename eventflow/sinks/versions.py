"""A table that changes in whole versions at a location others know.

Data files are written first, to folders of their own that never change. A
version is a small text file that names them, and appears in one step under the
next number. A reader takes the highest number, so it sees the table as it was
before or after a change, and a change that breaks off leaves nothing to see.
One job may change a table at a time; a second one is refused its version.
"""

from __future__ import annotations

import json

from eventflow.sinks.files import create_text, file_names, read_text


class VersionTakenError(RuntimeError):
    """Another job published the same version first."""


def _folder(location: str) -> str:
    return f"{location.rstrip('/')}/versions"


def latest_version(location: str) -> tuple[int, dict]:
    """The number and content of the current version; 0 and nothing for a table never written."""
    names = [name for name in file_names(_folder(location)) if name.endswith(".json")]
    if not names:
        return 0, {}
    name = max(names)
    return int(name.removesuffix(".json")), json.loads(read_text(f"{_folder(location)}/{name}"))


def publish_version(location: str, number: int, content: dict) -> None:
    """Make ``content`` the version ``number``."""
    if not create_text(f"{_folder(location)}/{number:012d}.json", json.dumps(content, ensure_ascii=False)):
        raise VersionTakenError(f"version {number} of {location} exists already")
