"""Reproducible random sampling of rows identified by a unique integer ID."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import build_struct
from orderlens.functions.draws import DEFAULT_SEED, draw, ticket

# Samples up to this size use a plain top-k, where each task emits its local top rows.
MAX_TOP_ROWS = 100
# Once a search is down to this many hashes, they are collected and sorted on the driver.
MAX_SORTED = 10_000
# Each histogram pass narrows the search range by this many bits.
_BITS_PER_PASS = 10


@dataclass(frozen=True)
class SampleSize:
    """An exact sample size: ``count`` rows, or ``floor(rate * n)`` of a table's ``n`` rows."""

    count: int | None = None
    rate: float | None = None

    def __post_init__(self) -> None:
        if (self.count is None) == (self.rate is None):
            raise ValueError("Give either a count or a rate")
        if self.count is not None and self.count < 0:
            raise ValueError(f"A count cannot be negative: {self.count}")
        if self.rate is not None:
            validate_rate(self.rate)

    def out_of(self, total_rows: int) -> int:
        """Return the number of rows to sample out of ``total_rows``."""
        if self.count is not None:
            return min(self.count, total_rows)
        return math.floor(Fraction(str(self.rate)) * total_rows)


def validate_rate(rate: float) -> None:
    """Raise ``ValueError`` unless ``rate`` is between 0 and 1 inclusive."""
    if not 0 <= rate <= 1:
        raise ValueError(f"A rate lies between 0 and 1, not {rate}")


def sample_rows(
    df: DataFrame, k: int = 15, seed: int = DEFAULT_SEED, row_id: str = "row_id"
) -> DataFrame:
    """Sample exactly ``k`` rows uniformly without replacement, or all rows if there are fewer."""
    size = SampleSize(count=k)
    if k <= MAX_TOP_ROWS:
        return df.orderBy(ticket(row_id, seed, "sample")).limit(k)
    return df.filter(choose_exactly(df, {"sample": size}, seed, row_id)["sample"])


def sample_by_rate(
    df: DataFrame, rate: float, seed: int = DEFAULT_SEED, row_id: str = "row_id"
) -> DataFrame:
    """Keep each row independently with probability ``rate``, without a shuffle."""
    validate_rate(rate)
    return df.filter(draw(row_id, seed, "sample") < rate)


def choose_exactly(
    df: DataFrame,
    sizes: Mapping[str, SampleSize],
    seed: int = DEFAULT_SEED,
    row_id: str = "row_id",
) -> dict[str, Column]:
    """Return a predicate for each named, independent sample that selects exactly that many rows.

    A sample of size ``k`` takes the rows with the ``k`` lowest seeded hashes. The ``k``-th hash is
    found from histograms that read only the ID column: two passes for millions of rows, four for a
    trillion. The rows themselves are neither sorted nor shuffled.
    """
    hashes = {name: ticket(row_id, seed, name) for name in sizes}
    searches = {name: _ThresholdSearch(hashes[name]) for name in sizes}
    histograms = _histograms(df, searches)
    for name, size in sizes.items():
        searches[name].rank = size.out_of(
            sum(count for _, count in histograms.get(name, []))
        )

    searches = {name: search for name, search in searches.items() if search.rank > 0}
    pending = searches
    while pending:
        for name, search in pending.items():
            search.descend(histograms[name])
        pending = {name: search for name, search in pending.items() if search.open_bits}
        histograms = _histograms(df, pending)
    return {
        name: hashes[name] <= searches[name].low if name in searches else F.lit(False)
        for name in sizes
    }


@dataclass
class _ThresholdSearch:
    """Radix selection of the ``rank``-th lowest hash in ``[low, low + 2 ** open_bits)``."""

    ticket: Column
    rank: int = 0
    low: int = -(2**63)
    open_bits: int = 64
    bucket_bits: int = 64 - _BITS_PER_PASS

    def bucket(self) -> Column:
        """Return the row's histogram bucket, or null if its hash is outside the search range."""
        in_range = self.ticket.between(self.low, self.low + 2**self.open_bits - 1)
        return F.when(in_range, F.shiftright(self.ticket, self.bucket_bits))

    def descend(self, histogram: list[tuple[int, int]]) -> None:
        """Narrow the search range to the bucket that contains the target hash."""
        for bucket, count in histogram:
            if self.rank <= count:
                self.low, self.open_bits = bucket << self.bucket_bits, self.bucket_bits
                next_bucket_bits = max(self.open_bits - _BITS_PER_PASS, 0)
                self.bucket_bits = 0 if count <= MAX_SORTED else next_bucket_bits
                return
            self.rank -= count
        raise RuntimeError("The table changed while rows were being chosen from it")


def _histograms(
    df: DataFrame, searches: Mapping[str, _ThresholdSearch]
) -> dict[str, list[tuple[int, int]]]:
    """Count rows per bucket for each search, in hash order (up to ``MAX_SORTED`` buckets each)."""
    if not searches:
        return {}
    names = list(searches)
    buckets = [
        build_struct(search=F.lit(index), bucket=searches[name].bucket())
        for index, name in enumerate(names)
    ]
    counts = (
        df.select(F.inline(F.array(*buckets)))
        .dropna()
        .groupBy("search", "bucket")
        .count()
    )
    histograms = {}
    for index, bucket, count in sorted(counts.collect()):
        histograms.setdefault(names[index], []).append((bucket, count))
    return histograms
