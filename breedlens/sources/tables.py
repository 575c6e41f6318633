"""Output tables with atomic commits, backed by plain Parquet files.

Each write goes to a new versioned directory and is committed once it has a ``_SUCCESS`` marker.
Readers load the latest full version plus the parts appended after it. Concurrent appends are
supported; overwrites require a single writer.

Compaction rewrites parts into a merged directory, then publishes a versioned manifest
(``ledger-*.json``) listing the active merged directories and the parts they cover. Each manifest
version can be created only once, so only one of two concurrent compactions succeeds, and a part
that is not listed in any manifest is always read.
"""

from __future__ import annotations

import io
import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from breedlens.runtime import to_arrow_table, create_local_dataframe, get_writer
from breedlens.sources import storage

# A table with an explicit schema also accepts a small sequence of in-memory records.
Rows = DataFrame | Sequence[Mapping]

_FOLDER_NAME_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<kind>full|part|merged)-\w+-?(?P<tag>.*)"
)
_MANIFEST_NAME_PATTERN = re.compile(r"ledger-(\d+)\.json")


class _Commit(NamedTuple):
    name: str
    number: int
    kind: str
    tag: str


def _parse_batch_tag(tag: str) -> tuple[str, int]:
    writer_id, _, batch_id = tag.rpartition("-")
    return writer_id, int(batch_id)


@dataclass(frozen=True)
class _Manifest:
    """Merged directories with their part counts, compacted parts, and last batch ID per writer."""

    number: int = 0
    merged: dict[str, int] = field(default_factory=dict)
    covered: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)


class _Snapshot(NamedTuple):
    """Table state derived from a single listing of the table directory."""

    attempts: list[_Commit]
    current: list[_Commit]
    ledger: _Manifest
    ledger_numbers: list[int]

    def last_batches(self) -> dict[str, int]:
        writer_batches = (
            _parse_batch_tag(commit.tag) for commit in self.current if commit.tag
        )
        return dict(sorted([*self.ledger.last_batches.items(), *writer_batches]))


@dataclass
class Table:
    """A versioned Parquet table at ``path``.

    With a ``merge`` function, the table is keyed and ``append`` is an upsert: ``merge`` reduces the
    rows of multiple commits to one row per key, both on read and during compaction.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    own: storage.OwnedPaths = field(default_factory=storage.OwnedPaths)

    def exists(self) -> bool:
        return bool(self._state().current)

    def holds(self, tag: str) -> bool:
        """Return whether the write with ``tag`` (``<writer>-<increasing batch ID>``) committed."""
        return self._holds(self._state(), tag)

    def folders(self) -> list[str]:
        """Return the active data directories for external tools. ``replace`` leaves just one."""
        return [self._at(commit.name) for commit in self._state().current]

    def superseded(self) -> list[str]:
        """Return obsolete paths that new readers won't open. The storage owner may delete them."""
        return self._superseded(self._state())

    def read(self) -> DataFrame:
        """Read the current rows. A table that has a schema but was never written reads as empty."""
        if commits := self._state().current:
            return self._read(commits)
        if not self.schema:
            raise FileNotFoundError(f"no table at {self.path}")
        return create_local_dataframe(self.spark, [], self.schema)

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.replace([])

    def replace(self, rows: Rows) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        return self._save(rows, self._next_name(self._state(), "full"))

    def append(self, rows: Rows, tag: str = "", compact_at: int | None = None) -> int:
        """Append ``rows`` unless ``tag`` is already committed. Return the number of rows written.

        If at least ``compact_at`` parts already exist, they are compacted after the write.
        """
        snapshot = self._state()
        if tag and self._holds(snapshot, tag):
            return 0
        row_count = self._save(
            rows, self._next_name(snapshot, "part") + (tag and f"-{tag}")
        )
        if (
            compact_at
            and sum(commit.kind == "part" for commit in snapshot.current) >= compact_at
        ):
            self._compact(snapshot)
        return row_count

    def _compact(self, snapshot: _Snapshot) -> None:
        """Compact the parts, along with merged directories no larger than the running part count.

        This size-tiered strategy rewrites each row O(log n) times. Paths superseded by the previous
        compaction are deleted if this process wrote them; the delay lets in-flight readers finish.
        """
        parts = [commit for commit in snapshot.current if commit.kind == "part"]
        merged_commits = [
            commit for commit in snapshot.current if commit.kind == "merged"
        ]
        to_compact, n_parts = list(parts), len(parts)
        while (
            merged_commits
            and snapshot.ledger.merged[merged_commits[-1].name] <= n_parts
        ):
            n_parts += snapshot.ledger.merged[merged_commits[-1].name]
            to_compact.append(merged_commits.pop())
        # Reuse the latest part's version so an overwrite superseding the parts supersedes this too.
        name = self._new_name(parts[-1].number, "merged")
        self._save(self._read(to_compact), name)

        covered_on_disk = {commit.name for commit in snapshot.attempts}.intersection(
            snapshot.ledger.covered
        )
        manifest = _Manifest(
            number=max(snapshot.ledger_numbers, default=0) + 1,
            merged={
                commit.name: snapshot.ledger.merged[commit.name]
                for commit in merged_commits
            }
            | {name: n_parts},
            covered=sorted(covered_on_disk) + [commit.name for commit in parts],
            last_batches=snapshot.last_batches(),
        )
        path = self._ledger_path(manifest.number)
        if storage.write_if_absent(
            self.spark, path, json.dumps(asdict(manifest)).encode()
        ):
            self.own.add(path)
            if manifest.number == snapshot.ledger.number + 1:
                self.own.remove(self.spark, self._superseded(snapshot))

    def _at(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _ledger_path(self, version: int) -> str:
        return self._at(f"ledger-{version:09d}.json")

    def _last_whole_ledger(self, versions: Sequence[int]) -> _Manifest:
        for version in reversed(versions):
            content = storage.read_bytes(self.spark, self._ledger_path(version))
            with suppress(json.JSONDecodeError):
                return _Manifest(**json.loads(content))
        return _Manifest()

    def _state(self) -> _Snapshot:
        names = storage.list_names(self.spark, self.path)
        versions = [
            int(match[1])
            for match in map(_MANIFEST_NAME_PATTERN.fullmatch, names)
            if match
        ]
        manifest = self._last_whole_ledger(versions)
        attempts = [
            _Commit(match[0], int(match["number"]), match["kind"], match["tag"])
            for match in map(_FOLDER_NAME_PATTERN.fullmatch, names)
            if match
        ]
        active_commits = []
        covered_parts = set(manifest.covered)
        for commit in reversed(attempts):
            if commit.kind == "merged":
                is_active = commit.name in manifest.merged
            else:
                is_active = commit.name not in covered_parts and self._is_complete(
                    commit
                )
            if is_active:
                active_commits.insert(0, commit)
                if commit.kind == "full":
                    break
        return _Snapshot(attempts, active_commits, manifest, versions)

    def _is_complete(self, commit: _Commit) -> bool:
        return storage.is_complete(self.spark, self._at(commit.name))

    def _holds(self, snapshot: _Snapshot, tag: str) -> bool:
        writer_id, batch_id = _parse_batch_tag(tag)
        attempts = (commit for commit in snapshot.attempts if commit.tag == tag)
        return batch_id <= snapshot.last_batches().get(writer_id, -1) or any(
            map(self._is_complete, attempts)
        )

    def _superseded(self, snapshot: _Snapshot) -> list[str]:
        """Return obsolete paths, excluding pending parts and compactions that may still commit."""
        latest_versions = {commit.kind: commit.number for commit in snapshot.current}
        folders = [
            self._at(commit.name)
            for commit in snapshot.attempts
            if commit not in snapshot.current
            and (
                commit.name in snapshot.ledger.covered
                or commit.number < latest_versions.get("full", 0)
                or (
                    commit.kind == "merged"
                    and commit.number <= latest_versions.get("merged", 0)
                )
            )
        ]
        old_manifest_versions = (
            v for v in snapshot.ledger_numbers if v < snapshot.ledger.number
        )
        return [*folders, *map(self._ledger_path, old_manifest_versions)]

    def _read(self, commits: Sequence[_Commit]) -> DataFrame:
        folders = [self._at(commit.name) for commit in commits]
        rows = self.spark.read.load(folders, "parquet", self.schema)
        if self.merge and commits[-1].kind != "full":
            return self._conformed(self.merge(rows))
        return rows

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(rows, self.schema) if self.schema else rows

    def _new_name(self, version: int, kind: str) -> str:
        return f"{version:09d}-{kind}-{uuid.uuid4().hex[:8]}"

    def _next_name(self, snapshot: _Snapshot, kind: str) -> str:
        return self._new_name(
            max((c.number for c in snapshot.attempts), default=0) + 1, kind
        )

    def _save(self, rows: Rows, name: str) -> int:
        save_fn = (
            self._save_frame if isinstance(rows, DataFrame) else self._save_records
        )
        row_count = save_fn(rows, self._at(name))
        self.own.add(self._at(name))
        return row_count

    def _save_records(self, records: Sequence[Mapping], folder: str) -> int:
        """Write records from the driver, so log entries and weights need no job or executors."""
        buffer = io.BytesIO()
        pq.write_table(
            to_arrow_table(records, self.schema), buffer, use_dictionary=False
        )
        storage.write_bytes(
            self.spark, f"{folder}/part-00000.parquet", buffer.getvalue()
        )
        storage.mark_complete(self.spark, folder)
        return len(records)

    def _save_frame(self, rows: DataFrame, folder: str) -> int:
        observation = Observation()
        (
            get_writer(
                self._conformed(rows).observe(observation, F.count("*").alias("rows"))
            )
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .parquet(folder)
        )
        return observation.get["rows"]


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select the columns in ``schema``, matching its name casing and data types."""
    target_schema = StructType.fromDDL(schema)
    return rows.select(*target_schema.names).to(target_schema)
