"""Table manifests: small versioned files, the latest of which defines the table's contents."""

import json
import re
import uuid
from typing import NamedTuple

from spreadline.sources.files import Location

# Version numbers are split into two-digit path segments, so no folder exceeds 100 entries.
_MANIFEST_TREE_DEPTH = 5


class Commit(NamedTuple):
    """A subfolder of data files.

    `level` is the compaction level, or None for a full table load. `newest` is the commit's
    maximum timestamp as an ISO string, for tables whose rows expire.
    """

    name: str
    level: int | None
    newest: str | None


class Version(NamedTuple):
    """A table snapshot: its active commits, oldest first, and the writer's metadata."""

    number: int
    commits: list[Commit]
    note: dict


def get_latest_version(table_dir: Location) -> Version:
    """Return the latest version, or an empty version 0 if nothing has been written."""
    manifest = _find_latest_manifest(table_dir / "_versions", _MANIFEST_TREE_DEPTH)
    version_num, commits, metadata = (
        json.loads(manifest.read_text()) if manifest else (0, [], {})
    )
    return Version(version_num, [Commit(*commit) for commit in commits], metadata)


def publish_version(table_dir: Location, version: Version) -> Location:
    """Atomically publish a version as the latest, and return its manifest location."""
    *folders, name = re.findall("..", f"{version.number:0{2 * _MANIFEST_TREE_DEPTH}d}")
    folder = table_dir / "/".join(["_versions", *folders])
    if (folder / name).exists():
        raise RuntimeError(f"{table_dir.path} has a second writer")
    staging_file = folder / f"_draft-{uuid.uuid4().hex}"
    staging_file.write_text(json.dumps(version))
    staging_file.move_to(folder / name)
    return folder / name


def _find_latest_manifest(root: Location, depth: int) -> Location | None:
    if not depth:
        return root
    candidates = (
        _find_latest_manifest(root / name, depth - 1)
        for name in reversed(root.names("[0-9]?"))
    )
    return next(filter(None, candidates), None)
