"""Fault injection for interrupting a job partway through a file commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from orderlake.sources.files import FileStore


@contextmanager
def stopping_at_move(number: int) -> Iterator[None]:
    """Make `FileStore.move` fail from its `number`th call onwards. The first rename commits the change."""
    original_move = FileStore.move
    call_counter = count(1)

    def move_or_fail(store: FileStore, source: str, target: str) -> None:
        if next(call_counter) >= number:
            raise ConnectionError
        original_move(store, source, target)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(ConnectionError):
        monkeypatch.setattr(FileStore, "move", move_or_fail)
        yield
