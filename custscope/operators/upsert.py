"""Apply a change feed to a keyed table: the latest change per key wins, or every version is kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keyed_upsert(
    current: DataFrame,
    changes: DataFrame,
    keys: Sequence[str] = ("customer_id",),
    order_by: str = "updated_at",
) -> DataFrame:
    """Merge ``changes`` into ``current`` by ``keys``.

    A key with change rows takes every other column from its change row with
    the greatest ``order_by``, nulls included; change rows always win over the
    current row, and keys without changes keep their row.  New keys are
    added.  The result has ``current``'s columns and is unique on ``keys``.
    Each key is reduced with partial aggregation, so a key changed many times
    never gathers its rows in one place.
    """
    cols = current.columns
    rest = [c for c in cols if c not in keys]
    order_type = changes.schema[order_by].dataType
    cur = current.select(*cols, F.lit(0).alias("_prio"), F.lit(None).cast(order_type).alias("_at"))
    chg = changes.select(*cols, F.lit(1).alias("_prio"), F.col(order_by).alias("_at"))
    both = cur.unionByName(chg)
    latest = both.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct("_prio", "_at")).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def version_history(current: DataFrame, changes: DataFrame, key: str = "customer_id", changed_at: str = "updated_at") -> DataFrame:
    """Every version of every record with the time span in which it held.

    The row in ``current`` is a record's first version and holds from ever on
    (``valid_from`` null).  Each distinct ``changed_at`` starts a further one, which
    holds until the next begins (``valid_to``, null for the last).  Repeated changes add
    nothing; of different ones at the same time the greatest wins, compared by the
    columns of ``current`` from the third on and then the second, nulls lowest.
    """
    rest = [c for c in current.columns if c != key]
    ranked = F.struct(*rest[1:], rest[0])
    first = current.select(key, F.lit(None).cast(changes.schema[changed_at].dataType).alias("valid_from"), ranked.alias("record"))
    later = changes.select(key, F.col(changed_at).alias("valid_from"), ranked.alias("record"))
    versions = first.unionByName(later).groupBy(key, "valid_from").agg(F.max("record").alias("record"))
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy(F.asc_nulls_first("valid_from")))
    return versions.select(key, "valid_from", following.alias("valid_to"), *[F.col(f"record.`{c}`") for c in rest])


def with_version_at(rows: DataFrame, at: str, history: DataFrame, columns: Sequence[str], key: str = "customer_id") -> DataFrame:
    """``rows`` with ``columns`` of the record that held at the start of date ``at``, null where there was none.

    Rows and versions meet by key and month: a version is listed under every month
    that it touches between the first and the last date of ``rows``.  So the rows of
    one heavy customer are spread over the months, and each meets few versions.
    """
    month = lambda date: F.trunc(date, "month")
    span = rows.select(F.struct(F.min(at).alias("first"), F.max(at).alias("last"))).scalar()
    begin = month(F.greatest(F.coalesce(F.to_date("valid_from"), span.getField("first")), span.getField("first")))
    end = month(F.least(F.coalesce(F.to_date("valid_to"), span.getField("last")), span.getField("last")))
    held = history.select(
        F.col(key).alias("_key"), "valid_from", "valid_to", *[F.col(c).alias(f"_held_{c}") for c in columns],
        F.explode(F.when(begin <= end, F.sequence(begin, end, F.expr("interval 1 month")))).alias("_month"),
    )
    start = F.col(at).cast("timestamp_ntz")
    inside = F.coalesce(F.col("valid_from") <= start, F.lit(True)) & F.coalesce(start < F.col("valid_to"), F.lit(True))
    joined = rows.join(held, (F.col(key) == F.col("_key")) & (month(F.col(at)) == F.col("_month")) & inside, "left")
    return joined.select(*rows.columns, *[F.col(f"_held_{c}").alias(c) for c in columns])
