"""Incremental, restartable folding of activity files with Structured Streaming.

Each activity table is read as a stream of Parquet files with its declared
schema.  The five streams are unioned into one activity frame (see
:mod:`custscope.operators.activity`) and processed in micro-batches with a
checkpoint, so a restart resumes exactly after the last committed batch.

Outputs are written by ``foreachBatch`` into one folder per batch id,
overwritten when a batch is replayed after a crash; readers combine the
parts.  This makes every write idempotent without a transactional sink, and
no watermark is needed: rows arriving months late are folded in like any
other, and nothing expires.

Every ``compact_every`` batches the parts are folded into one compacted folder,
named for the last batch that it holds; readers then combine the newest complete
one with the later parts only.  Compaction runs inside the batch, so no part is
being written meanwhile, and a replayed batch recompacts to the same contents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custscope.functions.dates import month_start
from custscope.functions.rounding import MONEY
from custscope.operators import activity, sessions
from custscope.sources.schemas import ACTIVITY_SOURCES, SCHEMAS
from custscope.sources.storage import dealt, finished_folders, new_run_id, path_exists

PARTS = "parts"
COMPACTED = "compacted"


@dataclass(frozen=True)
class StreamInput:
    """A folder of arriving Parquet files, or the file or folder in it that is named ``glob``."""

    folder: str
    glob: str | None = None


def delivered_inputs(folder: str) -> dict[str, StreamInput]:
    """Stream inputs for the activity tables delivered as ``<table>.parquet`` in ``folder``."""
    return {table: StreamInput(folder, f"{table}.parquet") for _, table, _ in ACTIVITY_SOURCES}


def table_folder_inputs(root: str) -> dict[str, StreamInput]:
    """Stream inputs with one folder of files per activity table under ``root``."""
    return {table: StreamInput(f"{root.rstrip('/')}/{table}") for _, table, _ in ACTIVITY_SOURCES}


def read_stream(spark: SparkSession, table: str, source: StreamInput, max_files_per_trigger: int | None = None) -> DataFrame:
    """One activity table as a stream of files, typed by its declared schema.

    Files count however old they are, so Spark remembers the name of every file
    it has read in the stream's checkpoint.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A name in braces matches a file and a folder of part files alike.
    return reader.parquet(f"{source.folder.rstrip('/')}/{{{source.glob}}}" if source.glob else source.folder)


def activity_stream(
    spark: SparkSession, inputs: Mapping[str, StreamInput], max_files_per_trigger: int | None = None
) -> DataFrame:
    """The five activity streams as one streaming activity frame."""
    streams = {t: read_stream(spark, t, inputs[t], max_files_per_trigger) for _, t, _ in ACTIVITY_SOURCES}
    return activity.activity_frame(streams)


def _part_path(target: str, batch_id: int) -> str:
    return f"{target.rstrip('/')}/{PARTS}/batch_id={batch_id}"


def write_part(df: DataFrame, target: str, batch_id: int) -> None:
    """Write one batch's output, replacing what an earlier attempt of the same batch left."""
    df.write.mode("overwrite").parquet(_part_path(target, batch_id))


def read_part(spark: SparkSession, target: str, batch_id: int, schema: str) -> DataFrame:
    """What one batch wrote."""
    return spark.read.schema(schema).parquet(_part_path(target, batch_id))


def read_parts(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Everything written so far under ``target`` with the ``batch_id`` that wrote it.

    The newest compacted folder (its rows tagged with the last batch it
    holds) is combined with the parts of later batches.
    """
    full = schema + ", batch_id bigint"
    parts_path = f"{target.rstrip('/')}/{PARTS}"
    if path_exists(spark, parts_path) is False:
        parts = spark.createDataFrame([], full)
    else:
        try:
            parts = spark.read.schema(full).parquet(parts_path)
        except Exception as exc:  # no batch has written anything yet
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            parts = spark.createDataFrame([], full)
    found = finished_folders(spark, f"{target.rstrip('/')}/{COMPACTED}/*")
    if not found:
        return parts
    last_batch = int(found[-1].rsplit("/", 1)[-1].split("-")[0])
    return spark.read.schema(full).parquet(found[-1]).unionByName(parts.where(F.col("batch_id") > last_batch))


def compact(spark: SparkSession, target: str, schema: str, combine: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
    """Fold everything up to ``batch_id`` into one compacted folder named for it."""
    state = combine(read_parts(spark, target, schema).where(F.col("batch_id") <= batch_id))
    folder = f"{target.rstrip('/')}/{COMPACTED}/{batch_id:012}-{new_run_id()}"
    state.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(folder)


def _batch_writer(
    spark: SparkSession,
    target: str,
    schema: str,
    combine: Callable[[DataFrame], DataFrame],
    compact_every: int | None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    after_batch: Callable[[int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    def batch(df: DataFrame, batch_id: int) -> None:
        write_part(prepare(df), target, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, target, schema, combine, batch_id)
        if after_batch:
            after_batch(batch_id)

    return batch


def run(
    stream: DataFrame,
    batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    once: bool = True,
) -> None:
    """Process everything available through ``batch`` and stop, or keep running when not ``once``."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(batch)
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    query.awaitTermination()


# --- daily rollup -------------------------------------------------------------------

ROLLUP_SCHEMA = "customer_id string, activity_date date, source string, n_rows bigint, spend decimal(38,2)"


def incremental_activity(
    spark: SparkSession,
    inputs: Mapping[str, StreamInput],
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    after_batch: Callable[[int], None] | None = None,
    once: bool = True,
    compact_every: int | None = None,
) -> None:
    """Fold newly arrived activity files into the daily rollup under ``target``.

    Each micro-batch sums its rows per customer, day and source and writes
    that part; :func:`read_rollup` adds the parts up.  ``after_batch`` is
    called with the batch id once its part is written.
    """

    batch = _batch_writer(spark, target, ROLLUP_SCHEMA, sum_rollup, compact_every, activity.daily_rollup, after_batch)
    run(activity_stream(spark, inputs, max_files_per_trigger), batch, checkpoint, once=once)


def sum_rollup(parts: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """One row per customer, day and source from the parts of several batches; ``counted`` has at least as many rows."""
    return dealt(parts, "customer_id", "activity_date", counted=counted).groupBy("customer_id", "activity_date", "source").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.sum("spend").cast(MONEY).alias("spend")
    )


def read_rollup(spark: SparkSession, target: str) -> DataFrame:
    """The daily rollup of everything folded in so far, as an activity frame."""
    return sum_rollup(read_parts(spark, target, ROLLUP_SCHEMA))


# --- first and last activity per customer ----------------------------------------------

RECENCY_SCHEMA = "customer_id string, first_activity_date date, last_activity_date date, n_rows bigint"


def streaming_recency(
    spark: SparkSession,
    inputs: Mapping[str, StreamInput],
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    compact_every: int | None = None,
) -> None:
    """Maintain first and last activity date and row count per customer id.

    A stateful streaming aggregation keeps one state row per customer; each
    batch writes the customers it changed, and :func:`read_recency` takes each
    customer's newest row.  Late rows may lower the first date.
    """
    frame = activity_stream(spark, inputs, max_files_per_trigger).where(F.col("customer_id").isNotNull())
    agg = frame.groupBy("customer_id").agg(
        F.min("activity_date").alias("first_activity_date"),
        F.max("activity_date").alias("last_activity_date"),
        F.sum("n_rows").cast("long").alias("n_rows"),
    )
    batch = _batch_writer(spark, target, RECENCY_SCHEMA, _latest_state, compact_every)
    run(agg, batch, checkpoint, output_mode="update", once=once)


def _latest_state(parts: DataFrame) -> DataFrame:
    latest = parts.groupBy("customer_id").agg(
        F.max_by(F.struct("first_activity_date", "last_activity_date", "n_rows"), "batch_id").alias("s")
    )
    return latest.select("customer_id", "s.*")


def read_recency(spark: SparkSession, target: str) -> DataFrame:
    """The newest state row of every customer id."""
    return _latest_state(read_parts(spark, target, RECENCY_SCHEMA))


# --- active customer months --------------------------------------------------------------

MONTHLY_SCHEMA = "customer_id string, activity_month date"


def streaming_monthly_activity(
    spark: SparkSession,
    inputs: Mapping[str, StreamInput],
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    compact_every: int | None = None,
) -> None:
    """Maintain the set of active (customer_id, month) pairs.

    Streaming deduplication keeps every pair seen so far in state, so each
    pair is written exactly once, by the batch that first brought it.
    """
    frame = activity_stream(spark, inputs, max_files_per_trigger)
    pairs = frame.select("customer_id", month_start("activity_date").alias("activity_month")).dropDuplicates(
        ["customer_id", "activity_month"]
    )
    batch = _batch_writer(spark, target, MONTHLY_SCHEMA, lambda parts: parts.drop("batch_id"), compact_every)
    run(pairs, batch, checkpoint, once=once)


def read_monthly(spark: SparkSession, target: str) -> DataFrame:
    """All pairs written so far."""
    return read_parts(spark, target, MONTHLY_SCHEMA).select("customer_id", "activity_month")


# --- sessions of product events -----------------------------------------------------------

SESSIONS_SCHEMA = "customer_id string, session_start timestamp_ntz, session_end timestamp_ntz, n_events bigint"


def streaming_sessions(
    spark: SparkSession,
    source: StreamInput,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    compact_every: int | None = None,
) -> None:
    """Maintain the sessions of every customer's product events.

    Streaming deduplication lets each event through once, whatever is delivered
    again later.  A batch writes the sessions that its own events form;
    :func:`read_sessions` joins those of all batches, so that a late event extends a
    session or connects two.
    """
    events = read_stream(spark, "product_events", source, max_files_per_trigger).where("customer_id is not null")
    events = events.select("customer_id", "event_id", "event_timestamp").dropDuplicates()
    form = lambda batch: sessions.merged_sessions(sessions.event_pieces(batch))
    run(events, _batch_writer(spark, target, SESSIONS_SCHEMA, sessions.merged_sessions, compact_every, form), checkpoint, once=once)


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """The sessions of everything read so far."""
    return sessions.merged_sessions(read_parts(spark, target, SESSIONS_SCHEMA), stored=True)


# --- active days ---------------------------------------------------------------------------

DAYS_SCHEMA = "customer_id string, activity_date date"


def streaming_active_days(
    spark: SparkSession,
    inputs: Mapping[str, StreamInput],
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    compact_every: int | None = None,
) -> None:
    """Maintain the set of days on which each customer id was active in any source."""
    days = activity_stream(spark, inputs, max_files_per_trigger).select("customer_id", "activity_date").dropDuplicates()
    run(days, _batch_writer(spark, target, DAYS_SCHEMA, lambda parts: parts.drop("batch_id"), compact_every), checkpoint, once=once)


def read_active_days(spark: SparkSession, target: str) -> DataFrame:
    """All active days written so far."""
    return read_parts(spark, target, DAYS_SCHEMA).select("customer_id", "activity_date")
