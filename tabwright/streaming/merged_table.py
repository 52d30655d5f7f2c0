"""Upserts and running totals on plain Parquet files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.runtime.folders import Folder
from tabwright.runtime.small import create_local_df

Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table whose parts `merge` reduces to one row per key, regardless of order.

    Each batch appends one part, so write cost scales with the batch size, not the table size.
    Once a tier has `fan_in` parts, they are compacted into a single part in the next tier.
    A batch is committed once its commit file, which lists the active parts, exists. Failed attempts
    are therefore invisible to readers, and replayed batches are skipped.

    The last `kept_commits` commits always remain readable. Older commits, and parts referenced
    only by them, are deleted if this instance wrote them. Files from earlier runs are safe to
    delete manually if no retained commit references them.
    """

    folder: Folder
    schema: StructType
    merge: Merge
    fan_in: int = 8
    kept_commits: int = 64
    _last_listed: dict[str, int] = field(default_factory=dict, init=False, repr=False)
    """Maps each path this instance wrote under `folder` to the last batch ID that references it."""

    def read(self) -> DataFrame:
        commits = [name for name in self._commits.names() if name.endswith(".json")]
        return self._merged(self._commits.read_json(commits[-1]) if commits else [])

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. Batch IDs must be consecutive from 0, as in a stream."""
        if self._commits.has(_commit_name(batch_id)):
            return
        parts = self._commits.read_json(_commit_name(batch_id - 1)) if batch_id else []
        parts.append(self._write(self.merge(changes), tier=0))
        while [part["tier"] for part in parts[-self.fan_in :]] == [
            parts[-1]["tier"]
        ] * self.fan_in:
            compacted_df = self._merged(parts[-self.fan_in :])
            parts[-self.fan_in :] = [self._write(compacted_df, parts[-1]["tier"] + 1)]
        self._commits.write_json(_commit_name(batch_id), parts)
        self._expire(parts, batch_id)

    def _expire(self, parts: list[dict], batch_id: int) -> None:
        owned_parts = [
            part["name"] for part in parts if part["name"] in self._last_listed
        ]
        for name in [*owned_parts, f"commits/{_commit_name(batch_id)}"]:
            self._last_listed[name] = batch_id
        for name, last_batch_id in list(self._last_listed.items()):
            if last_batch_id <= batch_id - self.kept_commits:
                self.folder.subfolder(name).remove()
                del self._last_listed[name]

    @property
    def _commits(self) -> Folder:
        return self.folder.subfolder("commits")

    def _merged(self, parts: list[dict]) -> DataFrame:
        spark = self.folder.spark
        if not parts:
            return create_local_df(spark, [], self.schema.toDDL())
        paths = [self.folder.child(part["name"]) for part in parts]
        return self.merge(spark.read.schema(self.schema).parquet(*paths))

    def _write(self, df: DataFrame, tier: int) -> dict:
        name = f"part-{uuid4().hex}"
        df.write.parquet(self.folder.child(name))
        self._last_listed[name] = -self.kept_commits
        return {"name": name, "tier": tier}


def _commit_name(batch_id: int) -> str:
    return f"{batch_id:012d}.json"


def latest_by(keys: Sequence[str], version: Sequence[str]) -> Merge:
    """Return a merge function that keeps the latest row per key by `version`; nulls sort lowest."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, *version)]
        latest_df = df.groupBy(*keys).agg(
            F.max(F.struct(*version, *value_cols)).alias("_latest")
        )
        return latest_df.select(*keys, "_latest.*")

    return merge


def totals_by(*keys: str) -> Merge:
    """Return a merge function that sums all non-key columns per key."""

    def merge(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sum_exprs)

    return merge
