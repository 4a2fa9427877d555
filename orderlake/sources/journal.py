"""A write-ahead journal for crash-safe replacement of data files across tables.

New files are first written to hidden staging directories. Persisting the list of renames commits the
change: a crash before that leaves the tables untouched, and after it the next caller to open the journal
completes the remaining renames. Replaced files are moved out of their table, not deleted.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from orderlake.concurrency import run_for_each
from orderlake.sources.files import FileStore, ManagedFolder


class JournalEntry:
    """A transaction's (source, target) renames for replaced files, new files and directories that may become empty."""

    def __init__(self, spark: SparkSession):
        self.name, self._spark = uuid4().hex, spark
        self.outgoing = []
        self.incoming = []
        self.emptied = []
        self._staging: list[ManagedFolder] = []

    def staging_folder(self, parent: str) -> ManagedFolder:
        folder = ManagedFolder(self._spark, parent, "_staged")
        self._staging.append(folder)
        return folder

    def discard_staging(self) -> None:
        for folder in self._staging:
            folder.remove()


@contextmanager
def changing(spark: SparkSession, journal: str) -> Iterator[JournalEntry]:
    """Recover pending entries, yield a new one and commit it on success. Read the tables only inside the block."""
    recover(spark, journal)
    entry = JournalEntry(spark)
    fs = FileStore(spark, journal)
    try:
        yield entry
    except BaseException:
        entry.discard_staging()
        raise
    if entry.outgoing or entry.incoming:
        fs.write_text(
            f"{journal}/_{entry.name}",
            json.dumps([entry.outgoing, entry.incoming, entry.emptied]),
        )
        fs.move(f"{journal}/_{entry.name}", f"{journal}/pending/{entry.name}")
        recover(spark, journal)
    entry.discard_staging()


def recover(spark: SparkSession, journal: str) -> None:
    """Apply the remaining renames of committed journal entries."""
    fs = FileStore(spark, journal)
    for name in fs.children(f"{journal}/pending"):
        outgoing, incoming, emptied = json.loads(
            fs.read_text(f"{journal}/pending/{name}")
        )
        _move_remaining(spark, outgoing)
        _move_remaining(spark, incoming)
        _move_remaining(
            spark,
            [
                move
                for move in emptied
                if not FileStore(spark, move[0]).children(move[0])
            ],
        )
        fs.move(f"{journal}/pending/{name}", f"{journal}/done/{name}")


def _move_remaining(spark: SparkSession, moves: list[list[str]]) -> None:
    target_by_source = dict(moves)

    def move_if_exists(source: str) -> None:
        fs = FileStore(spark, source)
        if fs.exists(source):
            fs.move(source, target_by_source[source])

    run_for_each(spark, move_if_exists, target_by_source)
