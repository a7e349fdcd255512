"""Fault injection helpers for crashing a job at critical points."""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from fairfunnel.sources import store
from fairfunnel.sources.filesystem import Location


def _read_commit_number(marker: Location) -> int:
    return json.loads(marker.read_text())["state"]["n_commits"] - 1


@contextmanager
def crash_at_commit(number: int, published: bool = False) -> Iterator[None]:
    """Inject a crash at commit ``number`` and assert that the block raises.

    The crash occurs once the commit's files are written: just before it is published, or just after if ``published``.
    """
    original_move = Location.move_to

    def move_or_crash(source: Location, target: Location) -> None:
        is_commit_marker = (
            str(target).endswith(store.MARKER) and _read_commit_number(source) == number
        )
        if published or not is_commit_marker:
            original_move(source, target)
        if is_commit_marker:
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Location, "move_to", move_or_crash)
        yield


def simulate_new_run(store_dir: str | None = None) -> None:
    """Simulate an application restart by clearing in-memory commit state for ``store_dir``, or for all stores."""
    if store_dir:
        del store._local_commits[
            json.loads(Path(store_dir, "_notes.json").read_text())["id"]
        ]
    else:
        store._local_commits.clear()


@contextmanager
def unreadable(files: Collection[Path]) -> Iterator[None]:
    """Temporarily corrupt ``files`` so that a job fails if it reads any of them."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)
