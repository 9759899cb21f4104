"""Exact equal-count tiles (``NTILE``) without a single-partition window.

``F.ntile(5).over(Window.orderBy(x))`` is exact but moves every row into one
task.  Here the rows are range-partitioned on ``(value, id)`` and sorted
within each range, so a row's position in its range plus the sizes of the
earlier ranges is its global rank.  The id breaks ties, so heavily tied
values (zero spend, a handful of frequency values) still spread over all
ranges.

With N rows, q = N div k and r = N mod k, tile t holds q + 1 rows for t <= r
and q rows otherwise, exactly like ``NTILE``.  A tile is therefore fixed by
the k - 1 rows that end the first k - 1 tiles: :func:`ntile_columns` finds
those boundary ``(value, id)`` pairs for several metrics in one range sort
and then assigns every row its tile by comparing with them, without joining
ranks back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custscope.sources.storage import checkpoint_root, checkpointed

_PID = "_rank_pid"
_POS = "_rank_pos"


def _order(value: str, id_col: str, nulls_first: bool) -> list[Column]:
    v = F.col(value).asc_nulls_first() if nulls_first else F.col(value).asc_nulls_last()
    return [v, F.col(id_col).asc()]


def ntile(
    df: DataFrame,
    value: str,
    out_col: str,
    id_col: str = "customer_id",
    tiles: int = 5,
    nulls_first: bool = True,
) -> DataFrame:
    """Add ``out_col``, the NTILE(``tiles``) bucket of ``value`` ascending, ties by ``id_col``."""
    return ntile_columns(df, [(value, out_col, nulls_first)], id_col, tiles)


def window_ntile(
    df: DataFrame,
    value: str,
    out_col: str,
    id_col: str = "customer_id",
    tiles: int = 5,
    nulls_first: bool = True,
) -> DataFrame:
    """The same tiles with Spark's ``ntile`` window, on one partition; for small inputs and tests."""
    w = Window.orderBy(*_order(value, id_col, nulls_first))
    return df.withColumn(out_col, F.ntile(tiles).over(w).cast("long"))


def _after(value: Column, ident: Column, bound_value: object, bound_id: object, nulls_first: bool) -> Column:
    """True when ``(value, ident)`` sorts after the boundary pair (ascending, nulls placed as given)."""
    later_id = ident > F.lit(bound_id)
    if bound_value is None:
        if nulls_first:
            return value.isNotNull() | (value.isNull() & later_id)
        return value.isNull() & later_id
    v = F.lit(bound_value)
    non_null = (value > v) | ((value == v) & later_id)
    return (value.isNotNull() & non_null) | (F.lit(not nulls_first) & value.isNull())


def _boundary_positions(n: int, tiles: int) -> list[int]:
    """Rank of the last row of tiles 1 .. tiles - 1 among n rows."""
    q, r = divmod(n, tiles)
    return [k * q + min(k, r) for k in range(1, tiles)]


def ntile_columns(
    df: DataFrame,
    specs: list[tuple[str, str, bool]],
    id_col: str = "customer_id",
    tiles: int = 5,
) -> DataFrame:
    """Add one NTILE(``tiles``) column per ``(value, out_col, nulls_first)`` spec.

    Each value is sorted ascending with ties broken by ``id_col`` (unique).
    ``df`` is checkpointed first, because it is read by the range sampling,
    the sort and the final projection.  One range sort serves all metrics:
    rows are keyed ``(metric, null rank, value, id)``, numbered within each
    range, and checkpointed.  Per-range counts (one row per range and metric)
    give the ranks of the boundary rows, which are fetched by position; there
    are at most ``tiles - 1`` per metric.
    """
    base = checkpointed(df)
    entries = []
    for i, (value, _, nulls_first) in enumerate(specs):
        null_rank = F.when(F.col(value).isNull(), 0 if nulls_first else 2).otherwise(1)
        entries.append(
            F.struct(
                F.lit(i).alias("_m"),
                null_rank.alias("_nr"),
                # One key column per metric, each in the metric's own type.
                *[
                    F.when(F.lit(i == j), F.col(other)).otherwise(F.lit(None)).alias(f"_v{j}")
                    for j, (other, _, _) in enumerate(specs)
                ],
            )
        )
    long = base.select(F.col(id_col).alias("_id"), F.explode(F.array(*entries)).alias("_e")).select("_id", "_e.*")
    order = [F.col("_m"), F.col("_nr"), *[F.col(f"_v{i}").asc_nulls_first() for i in range(len(specs))], F.col("_id")]
    ranged = (
        long.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
        .checkpoint(eager=True)
    )
    # One row per range partition and metric: small and bounded by the partition count.
    counts = sorted(
        (r[_PID], r["_m"], r["n"]) for r in ranged.groupBy(_PID, "_m").agg(F.count("*").alias("n")).collect()
    )
    totals: dict[int, int] = {}
    offsets: dict[tuple[int, int], int] = {}
    # A range may end one metric and start the next; positions count all its rows.
    starts: dict[tuple[int, int], int] = {}
    in_range: dict[int, int] = {}
    for pid, m, n in counts:
        offsets[(pid, m)] = totals.get(m, 0)
        totals[m] = totals.get(m, 0) + n
        starts[(pid, m)] = in_range.get(pid, 0)
        in_range[pid] = in_range.get(pid, 0) + n
    wanted: dict[tuple[int, int, int], tuple[int, int]] = {}
    for m, n in totals.items():
        for k, rank in enumerate(_boundary_positions(n, tiles), start=1):
            if rank < 1:
                continue
            for pid, mm, cnt in counts:
                off = offsets[(pid, mm)]
                if mm == m and off < rank <= off + cnt:
                    wanted[(pid, m, starts[(pid, m)] + rank - off - 1)] = (m, k)
    bounds: dict[tuple[int, int], tuple[object, object]] = {}
    if wanted:
        pick = None
        for pid, m, pos in wanted:
            c = (F.col(_PID) == pid) & (F.col("_m") == m) & (F.col(_POS) == pos)
            pick = c if pick is None else pick | c
        for r in ranged.where(pick).drop("_nr").collect():
            bounds[wanted[(r[_PID], r["_m"], r[_POS])]] = (r[f"_v{r['_m']}"], r["_id"])
    out = base
    for i, (value, out_col, nulls_first) in enumerate(specs):
        v = F.col(value)
        tile: Column = F.lit(1)
        for k in range(1, tiles):
            if (i, k) in bounds:
                bv, bid = bounds[(i, k)]
                tile = tile + F.when(_after(v, F.col(id_col), bv, bid, nulls_first), 1).otherwise(0)
        out = out.withColumn(out_col, tile.cast("long"))
    return out
