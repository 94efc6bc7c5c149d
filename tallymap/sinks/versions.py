"""Atomic replacement of a folder's contents on both file systems and object stores."""

import json
import posixpath
import re
from collections.abc import Iterator
from itertools import count
from typing import Any, NamedTuple

from tallymap import storage

MARKER = "_COMMITTED"
VERSION_NAME = "v[0-9]{6,}"
# Points to the version whose commit started last, so long-running streams avoid repeatedly listing all versions.
_LATEST = "_LATEST"


class Version(NamedTuple):
    folder: str
    note: dict[str, Any]


class Versions:
    """Versions stored as numbered subfolders of ``root``. The highest committed version is current.

    A writer populates a new subfolder and commits it by writing a small marker file. If it fails before the
    commit, the previous version stays current, so readers never see a partial write. A version can reference
    data from earlier versions through its ``parts`` metadata. Concurrent writers are not supported.
    """

    def __init__(self, root: str):
        self.root = storage.uri(root)

    def current(self) -> Version | None:
        for number in self._newest_first():
            marker = storage.uri(self._folder(number), MARKER)
            if storage.exists(marker):
                return Version(
                    self._folder(number), json.loads(storage.read_text(marker))
                )
        return None

    def draft(self) -> str:
        """Return an unused folder path for the next version."""
        candidates = map(self._folder, count(next(self._newest_first(), 0) + 1))
        return next(folder for folder in candidates if not storage.exists(folder))

    def commit(self, version_dir: str, **metadata: Any) -> None:
        """Commit ``version_dir`` as the current version, storing ``metadata`` in its marker file."""
        storage.write_text(
            storage.uri(self.root, _LATEST), posixpath.basename(version_dir)
        )
        storage.write_text(storage.uri(version_dir, MARKER), json.dumps(metadata))

    def noted(self, key: str) -> Any:
        """Return the current version's metadata value for ``key``, or None."""
        version = self.current()
        return version.note.get(key) if version else None

    def superseded(self) -> list[str]:
        """List older version folders that the current version does not reference. Cleanup is left to the operator."""
        version = self.current()
        if version is None:
            return []
        referenced = {
            storage.uri(self.root, part.split("/")[0])
            for part in version.note.get("parts", [])
        }
        folders = [self._folder(number) for number in sorted(self._numbers())]
        return [
            folder
            for folder in folders[: folders.index(version.folder)]
            if folder not in referenced
        ]

    def _newest_first(self) -> Iterator[int]:
        if storage.exists(pointer_path := storage.uri(self.root, _LATEST)):
            yield int(storage.read_text(pointer_path)[1:])
        yield from sorted(self._numbers(), reverse=True)

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in storage.list_folder(self.root)
            if re.fullmatch(VERSION_NAME, name)
        ]

    def _folder(self, number: int) -> str:
        return storage.uri(self.root, f"v{number:06d}")
