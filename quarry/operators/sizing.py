"""Size-checked broadcasting and small-table lookups.

A side is broadcast only after its row count has been measured against a
bound; above the bound the plain shuffle join is kept, so correctness never
depends on a table staying small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000
# Word lists embedded as literals are searched linearly per lookup, so they
# stay small; larger lists belong in a broadcast join.
LITERAL_ROWS = 10_000


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def collect_bounded(df: DataFrame, max_rows: int = LITERAL_ROWS) -> list:
    """Collect a small table, failing loudly when it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"table exceeds {max_rows} rows; use the join form instead")
    return rows


def literal_map(pairs: list[tuple], key_type: str = "string", value_type: str = "double") -> Column:
    """A map literal from (key, value) pairs; empty pairs give an empty map."""
    if not pairs:
        return F.expr(f"cast(map() as map<{key_type},{value_type}>)")
    keys = F.array(*[F.lit(k) for k, _ in pairs]).cast(f"array<{key_type}>")
    values = F.array(*[F.lit(v) for _, v in pairs]).cast(f"array<{value_type}>")
    return F.map_from_arrays(keys, values)


def literal_array(values: list, element_type: str = "string") -> Column:
    """An array literal of ``values`` (typed even when empty)."""
    if not values:
        return F.expr(f"cast(array() as array<{element_type}>)")
    return F.array(*[F.lit(v) for v in values]).cast(f"array<{element_type}>")
