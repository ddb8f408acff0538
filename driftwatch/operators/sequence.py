"""Previous and next row per key, without putting a hot key's whole history in one task.

A window partitioned by the key alone sends every row of a device to one task; one
device may hold a third of all snapshots. Here rows are first split into time buckets: a
window over (key, bucket) finds neighbours inside a bucket, and each bucket's first and
last rows look across buckets through a second window over the small boundary table
(one row per key and bucket). The result equals ``lag`` and ``lead`` over the key alone,
for any order whose first column decides the bucket.

By default a bucket is one UTC day, and a (key, day) holding more than ``hot_rows`` rows
is cut into equal time slices of that day so that no slice should hold many more; the
hot (key, day) list is found with a partially aggregated count and, up to a bound,
broadcast.

By default the windowed rows are checkpointed (a reliable checkpoint in the session's
checkpoint folder), so calling this runs one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.timecols import MICROS_PER_DAY

# A (key, day) with more rows than this is cut into time slices.
HOT_ROWS = 1_000_000
_SLICES = 1_000_000


MAX_HOT_DAYS = 100_000


def _day_slices(df: DataFrame, keys: list[str], ts: str, hot_rows: int, micros: int) -> tuple[Column, DataFrame | None]:
    """The UTC day number of ``ts``, and the (key, day) pairs with more than ``hot_rows`` rows
    with the number of time slices to cut each into (None when no day is hot). A "day" here
    lasts ``micros`` microseconds.

    The count is one partially aggregated pass over key and time columns. At most
    ``MAX_HOT_DAYS`` hot pairs are brought to the driver and broadcast; beyond that the
    pairs stay distributed and are joined by a shuffle.
    """
    day = F.floor(F.unix_micros(ts) / F.lit(micros)).cast("long")
    hot = (df.groupBy(*keys, day.alias("_day")).count()
           .filter(F.col("count") > hot_rows)
           .select(*keys, "_day", F.least(F.ceil(F.col("count") / F.lit(hot_rows)), F.lit(_SLICES - 1))
                   .cast("long").alias("_parts")))
    found = hot.limit(MAX_HOT_DAYS + 1).collect()
    if not found:
        return day, None
    if len(found) > MAX_HOT_DAYS:
        return day, hot
    return day, F.broadcast(df.sparkSession.createDataFrame(found, hot.schema))


def _with_buckets(df: DataFrame, keys: list[str], ts: str, bucket: Column | None, materialize: bool,
                  hot_rows: int, days: int = 1) -> DataFrame:
    """Add ``_bkt``: the given bucket, or spans of UTC days with hot (key, span) pairs sliced."""
    if bucket is not None:
        return df.withColumn("_bkt", bucket)
    if materialize:
        # The input is read twice (hot-day count, then the window): materialise it once.
        df = df.checkpoint(eager=True)
    micros = days * MICROS_PER_DAY
    day, hot = _day_slices(df, keys, ts, hot_rows, micros)
    base = df.withColumn("_day", day)
    if hot is None:
        return base.withColumn("_bkt", F.col("_day") * F.lit(_SLICES)).drop("_day")
    base = base.join(hot, [*keys, "_day"], "left")
    offset = F.unix_micros(ts) - F.col("_day") * F.lit(micros)
    piece = F.coalesce(F.floor(offset * F.col("_parts") / F.lit(micros)), F.lit(0))
    return base.withColumn("_bkt", F.col("_day") * F.lit(_SLICES) + piece).drop("_day", "_parts")


def with_ordinal(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "seq",
                 bucket: Column | None = None, materialize: bool = True, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add the 1-based position of each row within its key in ``order`` (ascending, total).

    Rows are numbered inside (key, bucket) windows; each bucket's offset is the running
    total of the earlier buckets' counts, computed over the small per-bucket table, so no
    task numbers a whole hot key.
    """
    keys, order = list(keys), list(order)
    base = _with_buckets(df, keys, order[0], bucket, materialize, hot_rows)
    w = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    local = base.withColumn("_rn", F.row_number().over(w))
    if materialize:
        local = local.checkpoint(eager=True)
    earlier = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (local.groupBy(*keys, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    return (local.join(offsets.select(*keys, "_bkt", "_off"), [*keys, "_bkt"])
            .select(*[F.col(c) for c in df.columns], (F.col("_off") + F.col("_rn")).cast("long").alias(name)))


def with_neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                   bucket: Column | None = None, prev_prefix: str | None = "prev_",
                   next_prefix: str | None = "next_", drop_repeats_of: str | None = None,
                   materialize: bool = True, hot_rows: int = HOT_ROWS, bucket_days: int = 1) -> DataFrame:
    """Add ``<prev_prefix><c>`` and ``<next_prefix><c>`` for each ``c`` in ``carry``.

    ``order`` must be a total order within a key, ascending, and ``bucket`` non-decreasing
    along it (default: UTC days of ``order[0]``, hot ones sliced). Key columns must be non-null. A
    prefix of None skips that side. ``drop_repeats_of`` names a column whose repeated
    values are exact copies of one row (same key and order); all but one are dropped inside
    the same window partitions, so removing them costs no shuffle of its own.
    ``materialize=False`` skips the checkpoint of the windowed rows (for wide carried
    columns whose input is cheap to recompute). The carried columns of each bucket's first and
    last row are shuffled again, so wide ones want longer buckets (``bucket_days``) with fewer ``hot_rows``.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    want_prev, want_next = prev_prefix is not None, next_prefix is not None
    w = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    base = _with_buckets(df, keys, order[0], bucket, materialize, hot_rows, bucket_days)
    if drop_repeats_of is not None:
        same = F.lag(drop_repeats_of).over(w) == F.col(drop_repeats_of)
        base = base.withColumn("_repeat", F.coalesce(same, F.lit(False))).filter(~F.col("_repeat")).drop("_repeat")
    # Read two or three times below (edges and the final join): by default materialised
    # once, so the window's shuffle runs once.
    local = base.select(
        "*",
        *([F.lag(c).over(w).alias(f"_lp_{c}") for c in carry] if want_prev else []),
        *([F.lead(c).over(w).alias(f"_ln_{c}") for c in carry] if want_next else []),
        F.lag(F.lit(1)).over(w).isNull().alias("_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"))
    if materialize:
        local = local.checkpoint(eager=True)

    edge = F.struct(*[F.col(c) for c in carry])
    per_bucket = Window.partitionBy(*keys).orderBy("_bkt")
    cross = []
    if want_prev:
        lasts = local.filter("_last").select(*keys, "_bkt", edge.alias("_edge"))
        prev_edges = lasts.select(*keys, F.col("_bkt"), F.lag("_edge").over(per_bucket).alias("_prev_edge"))
        cross.append(prev_edges)
    if want_next:
        firsts = local.filter("_first").select(*keys, "_bkt", edge.alias("_edge"))
        next_edges = firsts.select(*keys, F.col("_bkt"), F.lead("_edge").over(per_bucket).alias("_next_edge"))
        cross.append(next_edges)
    joined = local
    for c in cross:
        joined = joined.join(c, [*keys, "_bkt"], "left")
    out = [F.col(c) for c in df.columns]
    if want_prev:
        out += [F.when(F.col("_first"), F.col(f"_prev_edge.{c}")).otherwise(F.col(f"_lp_{c}"))
                .alias(f"{prev_prefix}{c}") for c in carry]
    if want_next:
        out += [F.when(F.col("_last"), F.col(f"_next_edge.{c}")).otherwise(F.col(f"_ln_{c}"))
                .alias(f"{next_prefix}{c}") for c in carry]
    return joined.select(*out)


def totals_before(queries: DataFrame, events: DataFrame, keys: Sequence[str], ts: str, tie: str,
                  aggs: dict[str, tuple[str, str]], materialize: bool = True,
                  hot_rows: int = HOT_ROWS, bucket: Column | None = None) -> DataFrame:
    """For each query row, aggregates over the events of its key strictly before it.

    Both inputs carry ``keys``, ``ts`` and ``tie`` (a total order within a key); an event
    at exactly a query's position counts as after it. ``aggs`` maps an output name to
    (event column, "sum" or "max"). A key's events and queries are cut into (key, day)
    buckets (hot days sliced); running aggregates inside a bucket come from one window,
    and earlier buckets' contributions from a running aggregate over the small per-bucket
    table, so no task holds a hot key's whole history and no pairs are formed. A given
    ``bucket`` (non-decreasing along the order) replaces the day buckets and skips the
    hot-day count. Missing events give 0 for sums and null for maxima.
    """
    keys = list(keys)
    qcols = [c for c in queries.columns if c not in keys + [ts, tie]]
    ev = events.select(*keys, ts, tie, F.lit(1).alias("_kind"),
                       *[F.col(src).alias(f"_v_{name}") for name, (src, _) in aggs.items()],
                       *[F.lit(None).cast(queries.schema[c].dataType).alias(c) for c in qcols])
    qs = queries.select(*keys, ts, tie, F.lit(0).alias("_kind"),
                        *[F.lit(None).cast(events.schema[src].dataType).alias(f"_v_{name}")
                          for name, (src, _) in aggs.items()],
                        *qcols)
    both = _with_buckets(ev.unionByName(qs), keys, ts, bucket, materialize, hot_rows)
    upto = Window.partitionBy(*keys, "_bkt").orderBy(ts, tie, "_kind").rowsBetween(Window.unboundedPreceding, 0)

    def agg(kind: str, col: Column) -> Column:
        return F.sum(col) if kind == "sum" else F.max(col)

    running = both.select("*", *[agg(kind, F.col(f"_v_{name}")).over(upto).alias(f"_r_{name}")
                                 for name, (_, kind) in aggs.items()])
    if materialize:
        running = running.checkpoint(eager=True)
    earlier = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = (both.groupBy(*keys, "_bkt")
                  .agg(*[agg(kind, F.col(f"_v_{name}")).alias(f"_b_{name}") for name, (_, kind) in aggs.items()]))
    offsets = per_bucket.select(*keys, "_bkt", *[agg(kind, F.col(f"_b_{name}")).over(earlier).alias(f"_o_{name}")
                                                 for name, (_, kind) in aggs.items()])
    out = running.filter(F.col("_kind") == 0).join(offsets, [*keys, "_bkt"])
    cols = []
    for name, (_, kind) in aggs.items():
        r, o = F.col(f"_r_{name}"), F.col(f"_o_{name}")
        if kind == "sum":
            cols.append((F.coalesce(r, F.lit(0)) + F.coalesce(o, F.lit(0))).alias(name))
        else:
            cols.append(F.when(r.isNull(), o).when(o.isNull(), r).otherwise(F.greatest(r, o)).alias(name))
    return out.select(*keys, ts, tie, *qcols, *cols)


def with_position(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add each row's position (from 1) in one order over the whole frame, without a task that holds all rows.

    Rows are split by ranges of the order and numbered within each range; the ranges' sizes, one
    row each, say where each range starts. The numbered rows are checkpointed.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id counts up within a partition from 2^33 times the partition's number.
    held = ranges.withColumn("_id", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_id", 33)).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return held.join(starts, "_range").withColumn(name, place).drop("_id", "_range", "_start")
