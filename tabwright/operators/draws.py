"""Hash thresholds for selecting an exact number of random rows without sorting.

Row hashes (see `functions.hashing.draw`) define a pseudorandom order. Instead of ranking all rows,
this module uses counts per hash prefix to find the hash threshold for each cutoff. Comparing a
row's hash with that threshold is a simple projection, so no rows are shuffled and class imbalance
adds no cost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.errors import TooLargeError

# Each pass reads three more hex digits, narrowing the search range by a factor of 4,096.
DIGITS_PER_PASS = 3
MAX_STRATA = 256
_HASH_DIGITS = 32
# Sorts after every hex digit, so `prefix + _HEX_UPPER_BOUND` exceeds all hashes with that prefix.
_HEX_UPPER_BOUND = "g"

Stratum = str | None


class _Cutoff(NamedTuple):
    """A cutoff after the first `take` of a stratum's `n` rows whose hashes start with `prefix`."""

    stratum: Stratum
    prefix: str
    n: int
    take: int

    @property
    def settled(self) -> bool:
        return self.take <= 0 or self.take >= self.n or len(self.prefix) == _HASH_DIGITS

    @property
    def bound(self) -> str:
        return self.prefix if self.take <= 0 else self.prefix + _HEX_UPPER_BOUND

    def narrowed(self, buckets: list[tuple[str, int]]) -> _Cutoff:
        remaining = self.take
        for prefix, n in buckets:
            if prefix.startswith(self.prefix):
                if remaining <= n:
                    return _Cutoff(self.stratum, prefix, n, remaining)
                remaining -= n
        raise RuntimeError("the rows changed between two passes of a draw")


class StratifiedHashOrder:
    """An ordering of rows by hash within each of a small number of strata.

    Strata are identified by their string value. Rows with equal hashes always fall on the same
    side of a cutoff.
    """

    def __init__(
        self, rows: DataFrame, row_hash: Column, stratum: Column | None = None
    ):
        self._ticket = row_hash
        self._stratum = (F.lit(None) if stratum is None else stratum).cast("string")
        self._tickets = rows.select(
            self._stratum.alias("stratum"), row_hash.alias("ticket")
        )
        self._buckets = _count_prefixes(self._tickets, DIGITS_PER_PASS)
        self.sizes: dict[Stratum, int] = {
            stratum: sum(n for _, n in buckets)
            for stratum, buckets in self._buckets.items()
        }

    def among_first(self, *quotas: Mapping[Stratum, int]) -> list[Column]:
        """Return one predicate per quota, matching the first `quota[stratum]` rows per stratum."""
        cutoffs = {
            (quota_index, stratum): _Cutoff(stratum, "", size, quota.get(stratum, 0))
            for quota_index, quota in enumerate(quotas)
            for stratum, size in self.sizes.items()
        }
        while pending := {
            key: cutoff for key, cutoff in cutoffs.items() if not cutoff.settled
        }:
            buckets = self._look_closer(list(pending.values()))
            cutoffs |= {
                key: cutoff.narrowed(buckets[cutoff.stratum])
                for key, cutoff in pending.items()
            }
        return [
            self._ticket
            < self._bound([cutoffs[quota_index, stratum] for stratum in self.sizes])
            for quota_index in range(len(quotas))
        ]

    def _bound(self, cutoffs: list[_Cutoff]) -> Column:
        bounds = [
            F.when(self._stratum.eqNullSafe(cutoff.stratum), cutoff.bound)
            for cutoff in cutoffs
        ]
        return F.coalesce(*bounds, F.lit(""))

    def _look_closer(
        self, cutoffs: list[_Cutoff]
    ) -> dict[Stratum, list[tuple[str, int]]]:
        prefix_length = len(cutoffs[0].prefix)
        if prefix_length == 0:
            return self._buckets
        use_full_hash = max(cutoff.n for cutoff in cutoffs) <= 16**DIGITS_PER_PASS
        bucket = F.concat_ws("/", F.substring("ticket", 1, prefix_length), "stratum")
        target_buckets = {
            c.prefix if c.stratum is None else f"{c.prefix}/{c.stratum}"
            for c in cutoffs
        }
        return _count_prefixes(
            self._tickets.filter(bucket.isin(*sorted(target_buckets))),
            _HASH_DIGITS if use_full_hash else prefix_length + DIGITS_PER_PASS,
        )


def _count_prefixes(
    hashes_df: DataFrame, prefix_length: int
) -> dict[Stratum, list[tuple[str, int]]]:
    """Return the sorted hash prefixes and their row counts for each stratum."""
    limit = 4 * MAX_STRATA * 16**DIGITS_PER_PASS
    counts = hashes_df.groupBy(
        F.substring("ticket", 1, prefix_length).alias("prefix"), "stratum"
    ).count()
    table = counts.limit(limit + 1).toArrow().sort_by("prefix")
    buckets = defaultdict(list)
    for prefix, stratum, n in zip(*table.to_pydict().values()):
        buckets[stratum].append((prefix, n))
    if len(buckets) > MAX_STRATA or table.num_rows > limit:
        raise TooLargeError(f"more than {MAX_STRATA} strata")
    return dict(sorted(buckets.items(), key=lambda item: item[0] or ""))
