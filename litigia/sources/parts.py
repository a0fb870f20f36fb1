"""Stored tables that grow by parts, so that a commit writes little more than what it changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from litigia.sources.layers import LayerStore

#: So many parts of like size are merged into one.
MOST_PARTS = 8


class PartedTable:
    """A layer made of parts that hold the rows each commit changed.

    Old and changed rows of a key may stand in different parts; `merge` turns
    any of them, in any order, into the rows that count. A commit that finds
    seven parts of its own size merges them with its rows, and so on with
    the next size. A row is thus rewritten a few times in all, however
    long the table lives, and a read opens a number of parts that grows with
    the logarithm of the commits.
    """

    def __init__(self, store: LayerStore, name: str, merge: Callable[[DataFrame], DataFrame]):
        self.store, self.name, self.merge = store, name, merge

    def _parts(self) -> list[list]:
        """[version folder, how often it was merged] of every part, oldest first."""
        version, published = self.store.current_version(self.name), self.store.metadata(self.name)
        return [*published["parts"], [version, published["merged"]]] if version else []

    def _read(self, parts: list[list]) -> DataFrame:
        return self.store.spark.read.parquet(*[f"{self.store.root}/{self.name}/{version}" for version, _ in parts])

    def add(self, rows: DataFrame, after: int, metadata: dict | None = None) -> None:
        """Publishes changed rows and metadata in one step; refused if another commit followed number `after`."""
        parts, joined, merged = self._parts(), [], 0
        while len(like := parts[1 - MOST_PARTS :]) == MOST_PARTS - 1 and all(times == merged for _, times in like):
            joined, parts, merged = like + joined, parts[: 1 - MOST_PARTS], merged + 1
        if joined:
            rows = self.merge(self._read(joined).unionByName(rows))
        published = {**(metadata or {}), "parts": parts, "merged": merged}
        self.store.write(self.name, rows, metadata=published, after=after, replaces=[version for version, _ in joined])

    def read(self) -> DataFrame:
        """The table as it stands."""
        parts = self._parts()
        if not parts:
            raise FileNotFoundError(f"nothing has been stored in {self.name!r} under {self.store.root}")
        return self.merge(self._read(parts))
