"""Deterministic random draws computed from a row's content and a seed.

``rand()`` changes with partitioning and with task retries. A hash of the row does not, and
numbering duplicate rows first gives each copy an independent draw.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fairfunnel.functions.arithmetic import integer_divide
from fairfunnel.functions.hashing import fingerprint
from fairfunnel.plans.skew import restrict
from fairfunnel.sources.scratch import materialize

COPIES_PER_CHUNK = 50_000
CELLS_PER_PASS = 2**16

# Initial search margin around a cutoff's expected value, in standard deviations.
SEARCH_MARGIN = 5

_RANDOM_BITS = 60
_RANDOM_RANGE_SIZE = 2**_RANDOM_BITS
_FINGERPRINT_COLUMNS = ("_print_a", "_print_b")


def _with_fingerprint(rows: DataFrame) -> DataFrame:
    """Add a 128-bit fingerprint of each row's content."""
    return rows.withColumns(
        {name: fingerprint(rows.columns, salt=name) for name in _FINGERPRINT_COLUMNS}
    )


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Add ``_copy``, a 1-based index within each group of identical rows.

    Duplicates are counted and then exploded back into rows. Large groups are repartitioned in
    chunks, so that no single task has to read or produce an entire one.
    """
    size = col("_size")
    chunk_start = col("_first")
    groups = rows.groupBy(*rows.columns).agg(F.count("*").alias("_size"))
    small_groups = groups.filter(size <= COPIES_PER_CHUNK).withColumn(
        "_first", lit(1).cast("bigint")
    )
    large_groups = (
        groups.filter(size > COPIES_PER_CHUNK)
        .withColumn("_first", explode(sequence(lit(1), size, lit(COPIES_PER_CHUNK))))
        .repartition(*_FINGERPRINT_COLUMNS, "_first")
    )
    copy_numbers = sequence(
        chunk_start, least(size, chunk_start + COPIES_PER_CHUNK - 1)
    )
    return small_groups.unionByName(large_groups).select(
        *rows.columns, explode(copy_numbers).alias("_copy")
    )


def with_sampling_keys(rows: DataFrame) -> DataFrame:
    """Add the internal key columns that uniquely identify rows for :func:`draw` and :func:`uniform`."""
    return _number_duplicates(_with_fingerprint(rows))


def _select_sampling_keys(rows: DataFrame) -> DataFrame:
    """Return only the sampling keys, which shuffles far less data than keeping the full rows."""
    return _number_duplicates(_with_fingerprint(rows).select(*_FINGERPRINT_COLUMNS))


def draw(seed: int, salt: str) -> Column:
    """Return a uniform 60-bit integer derived from a row's sampling keys. Different salts give independent draws."""
    bits = xxhash64(lit(seed), lit(salt), *_FINGERPRINT_COLUMNS, "_copy")
    return shiftrightunsigned(bits, 64 - _RANDOM_BITS)


def uniform(seed: int, salt: str) -> Column:
    """Return a uniform number in [0, 1) derived from a row's sampling keys."""
    return shiftright(draw(seed, salt), _RANDOM_BITS - 53) / 2.0**53


@dataclass(frozen=True)
class _SearchRange:
    """The range from ``low`` to ``high`` in which to search for the ``place``-th smallest draw overall."""

    place: int
    low: int
    high: int

    @classmethod
    def likely(cls, place: int, n_rows: int) -> _SearchRange:
        margin = math.ceil(SEARCH_MARGIN * (math.sqrt(place) + SEARCH_MARGIN))
        low, high = (
            _RANDOM_RANGE_SIZE * count // n_rows
            for count in (place - margin, place + margin)
        )
        return cls(place, max(low, 0), min(high, _RANDOM_RANGE_SIZE))

    def cell_of(self, random_value: Column) -> Column:
        """Return a draw's histogram bin: equal-width bins within the range, plus an overflow bin on either side."""
        bin_index = integer_divide(
            random_value - self.low, lit((self.high - self.low) // CELLS_PER_PASS + 1)
        )
        return (
            when(random_value < self.low, -1)
            .when(random_value > self.high, CELLS_PER_PASS)
            .otherwise(bin_index)
        )

    def narrowed(self, bins: Iterable[tuple[int, int, int]]) -> _SearchRange:
        """Return the narrowed search range, given each bin's minimum draw, maximum draw and count."""
        cumulative_count = 0
        for bin_min, bin_max, count in sorted(bins):
            if cumulative_count + count >= self.place:
                is_first = cumulative_count + 1 == self.place
                is_last = cumulative_count + count == self.place
                return _SearchRange(
                    self.place,
                    bin_max if is_last else bin_min,
                    bin_min if is_first else bin_max,
                )
            cumulative_count += count
        raise ValueError(f"cannot draw {self.place} of {cumulative_count} rows")


def _find_cutoffs(
    sampling_keys: DataFrame, searches: Mapping[str, _SearchRange], seed: int
) -> dict[str, int]:
    """Find the draw at the target rank for each salt, using histograms instead of a sort.

    One pass is enough for samples of up to about ten million rows, and two are enough for any size.
    """
    cutoffs = {}
    while searches:
        draws = posexplode(array(*(draw(seed, salt) for salt in searches))).alias(
            "search", "draw"
        )
        bin_indices = array(
            *(search.cell_of(col("draw")) for search in searches.values())
        )
        by_bin = sampling_keys.select(draws).groupBy(
            "search", get(bin_indices, "search")
        )
        bin_stats = by_bin.agg(F.min("draw"), F.max("draw"), F.count("*")).collect()
        narrowed = {
            salt: search.narrowed(row[2:] for row in bin_stats if row[0] == i)
            for i, (salt, search) in enumerate(searches.items())
        }
        cutoffs |= {
            salt: search.low
            for salt, search in narrowed.items()
            if search.low == search.high
        }
        searches = {
            salt: search for salt, search in narrowed.items() if salt not in cutoffs
        }
    return cutoffs


def flag_exact_samples(
    rows: DataFrame, n_rows: int, sizes: Mapping[str, int], seed: int
) -> DataFrame:
    """Add an independently sampled flag column per entry in ``sizes``, true for exactly that many of the ``n_rows``."""
    searches = {
        name: _SearchRange.likely(size, n_rows) for name, size in sizes.items() if size
    }
    cutoffs = _find_cutoffs(_select_sampling_keys(rows), searches, seed)
    flags = [(draw(seed, name) <= cutoffs.get(name, -1)).alias(name) for name in sizes]
    return with_sampling_keys(rows).select(*rows.columns, *flags)


def sample_exact(rows: DataFrame, n_rows: int, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` of the ``n_rows`` uniformly without replacement, or return all rows if there are fewer.

    Rows are selected by fingerprint, so a small sample never shuffles the full table.
    """
    if size < 0:
        raise ValueError(f"a sample cannot have {size} rows")
    if size >= n_rows:
        return rows
    if size == 0:
        return rows.limit(0)
    search = _SearchRange.likely(size, n_rows)
    random_value = draw(seed, "sample")
    sampling_keys = _select_sampling_keys(rows)
    candidate_keys = materialize(sampling_keys.filter(random_value <= search.high))
    if candidate_keys.count() >= size:
        sampling_keys = candidate_keys
    is_sampled = (
        random_value <= _find_cutoffs(sampling_keys, {"sample": search}, seed)["sample"]
    )
    candidates = restrict(
        _with_fingerprint(rows),
        sampling_keys.filter(is_sampled).select(*_FINGERPRINT_COLUMNS),
        size,
    )
    return _number_duplicates(candidates).filter(is_sampled).select(*rows.columns)
