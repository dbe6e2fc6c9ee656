"""Ordered scans per key that never put a whole key into one task.

Run detection needs, for every reading, the previous reading of the same vehicle and a running
count of state changes. ``Window.partitionBy("vin")`` would send all readings of a vehicle to
one task; one vehicle may send a large share of all readings, so that task would hold it alone.

:func:`sequence_scan` instead splits each key's ordered sequence into *chunks* that are
contiguous in the order: fixed-width time buckets for timed rows, and landing-key ranges for rows
without a time (they sort last). It then runs a two-level prefix scan:

1. A window per ``(key, chunk)`` gives each row its local position, the local previous row and a
   local running count of changes. Chunks are bounded by the bucket width, not by the key.
2. One summary row per chunk (row count, first and last row, local change count) is combined by
   a window per key over chunks. This table has one row per non-empty chunk, so even the hottest
   key contributes at most ``time span / bucket width`` rows.
3. The per-chunk carry (the previous chunk's last row, rows and changes before the chunk) is
   joined back on ``(key, chunk)``. The big side is already partitioned on exactly those columns,
   so only the small carry table moves.

The readings shuffle once, and are computed once; everything else moves summaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Width of a time chunk. It bounds one task's share of a single key to the readings that key
# sends in this span; the per-key chunk table grows as (time span / width).
DEFAULT_CHUNK_US = 15 * 60 * 1_000_000
# Width, in landing-key units, of a chunk of readings that have no time.
DEFAULT_ID_CHUNK = 1_000_000

ChangeFn = Callable[[Callable[[str], Column], Callable[[str], Column]], Column]


def chunked(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str],
    chunk_us: int = DEFAULT_CHUNK_US,
    id_chunk: int = DEFAULT_ID_CHUNK,
) -> tuple[DataFrame, list[str], WindowSpec]:
    """Assign every row with keys to a chunk of its key's sequence.

    Returns the rows, the columns that name the chunk (in the order of the sequence) and the
    ordered window over one chunk.
    """
    keys, tiebreak = list(keys), list(tiebreak)
    t = F.col(time_col)
    no_time = t.isNull()
    *tie_prefix, tie_last = tiebreak
    # Chunk columns are built non-nullable and null keys are filtered here, so the optimizer
    # infers no extra null filters for the joins on them; both consumers of the local scan then
    # share one plan and the shuffle is reused instead of recomputed.
    chunk_exprs = {
        "_c0": no_time,
        "_c1": F.coalesce(F.expr(f"unix_micros({time_col}) div {int(chunk_us)}"), F.lit(0).cast("long")),
    }
    for i, name in enumerate(tie_prefix):
        chunk_exprs[f"_cp{i}"] = F.coalesce(F.when(no_time, F.col(name)), F.lit(0).cast(df.schema[name].dataType))
    chunk_exprs["_cid"] = F.coalesce(
        F.when(no_time, F.expr(f"{tie_last} div {int(id_chunk)}")), F.lit(0).cast("long")
    )
    rows = df.where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in [*keys, *tiebreak]))).withColumns(chunk_exprs)
    order = [t.asc_nulls_last()] + [F.col(c).asc() for c in tiebreak]
    return rows, list(chunk_exprs), Window.partitionBy(*keys, *chunk_exprs).orderBy(*order)


def shuffled_once(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """``rows`` dealt by the columns ``by``, for several later steps that read them.

    Spark shares a shuffle between steps only if all of them take the same columns from it, and
    otherwise computes everything before it again for each. So the other columns pass through a
    generator behind the shuffle, from which the optimizer removes none: give only those needed.
    """
    values = [c for c in rows.columns if c not in by]
    filled = rows.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in by)))
    return filled.repartition(*by).select(*by, F.inline(F.array(F.struct(*values))))


def sequence_scan(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str],
    carry: Sequence[str],
    change: ChangeFn | None = None,
    chunk_us: int = DEFAULT_CHUNK_US,
    id_chunk: int = DEFAULT_ID_CHUNK,
) -> DataFrame:
    """Scan each key's rows in order ``time_col`` ascending (nulls last), then ``tiebreak``.

    Adds ``seq`` (1-based position within the key) and ``prev_<c>`` for every ``c`` in
    ``carry`` (the previous row's value, null on a key's first row). With ``change``, also adds
    ``changed`` (true on a key's first row, else ``change(cur, prev)``) and ``run_no``, the
    running count of ``changed``. ``change`` receives two accessors mapping a carried column
    name to its current and previous value. Keys and tiebreak columns must be non-null; the
    tiebreak must make the order total.
    """
    keys, tiebreak, carry = list(keys), list(tiebreak), list(carry)
    t = F.col(time_col)
    no_time = t.isNull()
    rows, chunk_cols, local = chunked(df, keys, time_col, tiebreak, chunk_us, id_chunk)
    rows = shuffled_once(rows, [*keys, *chunk_cols])
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    position = F.row_number().over(local)
    local_cols = {"_lpos": position, **{f"_lprev_{c}": F.lag(c).over(local) for c in carry}}
    if change is not None:
        # The change test reads the previous row through the window directly, so position, lags
        # and the flag come from one projection.
        local_flag = F.when(position > 1, change(F.col, lambda c: F.lag(c).over(local))).otherwise(F.lit(False))
        local_cols["_lflag"] = F.coalesce(local_flag, F.lit(True))
    rows = rows.withColumns(local_cols)
    if change is not None:
        rows = rows.withColumn("_lcum", F.sum(F.col("_lflag").cast("long")).over(running))

    order_key = F.struct(no_time.alias("n"), t.alias("t"), *[F.col(c) for c in tiebreak])
    row_values = F.struct(*[F.col(c) for c in carry]) if carry else F.struct(F.lit(0).alias("_"))
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.min_by(row_values, order_key).alias("_first"),
        F.max_by(row_values, order_key).alias("_last"),
    ]
    if change is not None:
        aggs.append(F.sum(F.col("_lflag").cast("long")).alias("_lflags"))
    chunks = rows.groupBy(*keys, *chunk_cols).agg(*aggs)

    by_key = Window.partitionBy(*keys).orderBy(*chunk_cols)
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last").over(by_key)
    chunk_cols_out = {"_prev_last": prev_last, "_rows_before": F.coalesce(F.sum("_n").over(before), F.lit(0))}
    carry_cols = ["_prev_last", "_rows_before"]
    if change is not None:
        chunk_cols_out["_first_flag"] = F.when(prev_last.isNull(), F.lit(True)).otherwise(
            F.coalesce(change(lambda c: F.col("_first")[c], lambda c: prev_last[c]), F.lit(True))
        )
    chunks = chunks.withColumns(chunk_cols_out)
    if change is not None:
        chunks = chunks.withColumn(
            "_flags_before",
            F.coalesce(F.sum(F.col("_lflags") + F.col("_first_flag").cast("long")).over(before), F.lit(0)),
        )
        carry_cols += ["_first_flag", "_flags_before"]
    chunks = chunks.select(*keys, *chunk_cols, *carry_cols)

    out = rows.join(chunks, on=[*keys, *chunk_cols], how="inner")
    first_in_chunk = F.col("_lpos") == 1
    result = {"seq": F.col("_rows_before") + F.col("_lpos")}
    for c in carry:
        result[f"prev_{c}"] = F.when(first_in_chunk, F.col("_prev_last")[c]).otherwise(F.col(f"_lprev_{c}"))
    if change is not None:
        result["changed"] = F.when(first_in_chunk, F.col("_first_flag")).otherwise(F.col("_lflag"))
        # The chunk's first flag counts for every row of the chunk; _lcum covers rows 2..n.
        result["run_no"] = F.col("_flags_before") + F.col("_first_flag").cast("long") + F.col("_lcum")
    return out.select(*df.columns, *[expr.alias(name) for name, expr in result.items()])
