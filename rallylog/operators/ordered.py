"""Skew-safe ordered scans: fills, running counts and neighbours per key.

Scouting logs are ordered sequences: a match's events ordered by ``seq``.
Filling gaps, numbering rallies and comparing a row with its neighbour are
prefix computations over that order.  A plain ``Window.partitionBy(key)``
would send a whole match to one task, and a single match (a training camp
log, say) may hold a large share of all rows.

Instead every sequence is cut into blocks of at most ``block_rows`` order
values (``block = floor(order / block_rows)``).  Each block is scanned on its
own, partitioned by ``(key, block)``; a small per-block summary (last non-null
value, first non-null value, count of flagged rows, first and last row) is
then scanned per key over blocks, and the carried-in values are joined back
on ``(key, block)``.  The big side keeps its ``(key, block)`` partitioning the
whole way, so a scan costs one shuffle of the rows however skewed the keys
are, and the per-key work shrinks by a factor of ``block_rows``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"
BLOCK_ROWS_CONF = "spark.rallylog.scan.blockRows"
DEFAULT_BLOCK_ROWS = 1 << 16
# Rows that a task sorts at once, about.  Larger tables get more tasks, not larger ones.
TASK_ROWS = 1 << 17


def block_rows(df: DataFrame) -> int:
    """Block size in order values, from the session (``spark.rallylog.scan.blockRows``)."""
    return int(df.sparkSession.conf.get(BLOCK_ROWS_CONF, str(DEFAULT_BLOCK_ROWS)))


def add_block(df: DataFrame, keys: Sequence[str], order: str, rows: int | None = None) -> DataFrame:
    """Tag each row with its block number; keeps an existing tag.

    Keys and order are never null in the landed tables.  Saying so here gives the
    rows and their block summary the same plan, so Spark reads and shuffles once."""
    if BLOCK not in df.columns:
        df = df.withColumn(BLOCK, F.floor(F.col(order) / F.lit(rows or block_rows(df))))
    for column in (*keys, BLOCK):
        df = df.where(F.col(column).isNotNull())
    return df


def spread(df: DataFrame, keys: Sequence[str], order: str, rows: int | None = None) -> DataFrame:
    """Deal the blocks of a stored table to as many tasks as its size needs, so that the
    memory of one task doesn't grow with the table.  Counts the rows first."""
    tasks = max(df.count() // TASK_ROWS + 1, df.sparkSession.sparkContext.defaultParallelism)
    return add_block(df, keys, order, rows).repartition(tasks, *keys, BLOCK)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _flag(src: str) -> Column:
    return F.coalesce(F.col(src).cast("long"), F.lit(0))


def _window_sql(parts: Sequence[str], order: str) -> str:
    return f"PARTITION BY {', '.join(_q(p) for p in parts)} ORDER BY {_q(order)}"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, version: str,
                   rows: int | None = None) -> DataFrame:
    """Keep, for each ``(keys, order)``, the row with the greatest ``version``.

    Rows equal in keys, order and version must be copies; one is kept.  The
    result is partitioned by ``(keys, block)`` and sorted by ``order`` inside,
    which later scans reuse without another shuffle.
    """
    b = spread(df, keys, order, rows)
    w = Window.partitionBy(*keys, BLOCK).orderBy(F.col(order), F.col(version).desc())
    prev = F.lag(order).over(w)
    return (b.withColumn("_prev_order", prev)
             .filter(F.col("_prev_order").isNull() | (F.col("_prev_order") != F.col(order)))
             .drop("_prev_order"))


def ordered_scan(df: DataFrame, keys: Sequence[str], order: str, *,
                 ffill: Mapping[str, str] | None = None,
                 ffill_before: Mapping[str, str] | None = None,
                 bfill: Mapping[str, str] | None = None,
                 before: Mapping[str, str] | None = None,
                 totals: Mapping[str, str] | None = None,
                 prev: Mapping[str, str] | None = None,
                 after: Mapping[str, str] | None = None,
                 per_key: DataFrame | None = None,
                 rows: int | None = None,
                 keep_block: bool = False) -> DataFrame:
    """Add ordered-scan columns to ``df`` in one pass.

    ``order`` must be unique within ``keys``.  Each mapping is
    ``{output column: source column}``:

    * ``ffill``: the source value of the nearest row at or before this one
      where it is not null (forward fill).
    * ``ffill_before``: the same, looking only at rows strictly before this one.
    * ``bfill``: the same, looking at or after this row (backward fill).
    * ``before``: the number of rows strictly before this one where the
      boolean source is true (an exclusive running count).
    * ``totals``: the number of rows of the key where the boolean source is true.
    * ``prev`` / ``after``: the source value on the previous / next row of the key.

    ``per_key`` is an optional frame with one row per key whose other columns
    are attached to every row (through the small per-block table, so the big
    side is not shuffled for it).
    """
    ffill, bfill = dict(ffill or {}), dict(bfill or {})
    ffill_before = dict(ffill_before or {})
    before, totals = dict(before or {}), dict(totals or {})
    prev, after = dict(prev or {}), dict(after or {})
    keys = list(keys)
    b = add_block(df, keys, order, rows)
    parts = keys + [BLOCK]
    w = Window.partitionBy(*parts).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wsql = _window_sql(parts, order)

    # 1. Inside each block.
    local: list[Column] = []
    for out, src in ffill.items():
        local.append(F.last(src, ignorenulls=True).over(running).alias(f"_lf_{out}"))
    for out, src in ffill_before.items():
        local.append(F.expr(f"lag({_q(src)}) IGNORE NULLS OVER ({wsql})").alias(f"_lg_{out}"))
    for out, src in bfill.items():
        local.append(F.expr(f"lead({_q(src)}) IGNORE NULLS OVER ({wsql})").alias(f"_lb_{out}"))
    for out, src in before.items():
        local.append(F.sum(_flag(src)).over(running).alias(f"_lc_{out}"))
    if prev:
        local.append(F.lag(order).over(w).alias("_lo_prev"))
    for out, src in prev.items():
        local.append(F.lag(src).over(w).alias(f"_lp_{out}"))
    if after:
        local.append(F.lead(order).over(w).alias("_lo_next"))
    for out, src in after.items():
        local.append(F.lead(src).over(w).alias(f"_ln_{out}"))
    scanned = b.select("*", *local)

    # 2. One summary row per block.
    order_if = {src: F.when(F.col(src).isNotNull(), F.col(order))
                for src in [*ffill.values(), *ffill_before.values(), *bfill.values()]}
    summary: list[Column] = []
    for out, src in ffill.items():
        summary.append(F.max_by(src, order_if[src]).alias(f"_sf_{out}"))
    for out, src in ffill_before.items():
        summary.append(F.max_by(src, order_if[src]).alias(f"_sg_{out}"))
    for out, src in bfill.items():
        summary.append(F.min_by(src, order_if[src]).alias(f"_sb_{out}"))
    for out, src in {**before, **{f"_t_{k}": v for k, v in totals.items()}}.items():
        summary.append(F.sum(_flag(src)).alias(f"_sc_{out}"))
    for out, src in prev.items():
        summary.append(F.max_by(src, order).alias(f"_sp_{out}"))
    for out, src in after.items():
        summary.append(F.min_by(src, order).alias(f"_sn_{out}"))
    if not summary and per_key is None:
        return scanned if keep_block else scanned.drop(BLOCK)
    if not summary:
        summary.append(F.count(F.lit(1)).alias("_s_rows"))
    blocks = b.groupBy(*parts).agg(*summary)

    # 3. Carry across blocks, per key (one row per block, so this is small).
    bw = Window.partitionBy(*keys).orderBy(BLOCK)
    bsql = _window_sql(keys, BLOCK)
    ctx: list[Column] = []
    for out in ffill:
        ctx.append(F.expr(f"lag(_sf_{out}) IGNORE NULLS OVER ({bsql})").alias(f"_cf_{out}"))
    for out in ffill_before:
        ctx.append(F.expr(f"lag(_sg_{out}) IGNORE NULLS OVER ({bsql})").alias(f"_cg_{out}"))
    for out in bfill:
        ctx.append(F.expr(f"lead(_sb_{out}) IGNORE NULLS OVER ({bsql})").alias(f"_cb_{out}"))
    for out in before:
        ctx.append(F.coalesce(F.sum(f"_sc_{out}").over(
            bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_cc_{out}"))
    for out in totals:
        ctx.append(F.coalesce(F.sum(f"_sc__t_{out}").over(
            bw.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
            F.lit(0)).alias(f"_ct_{out}"))
    for out in prev:
        ctx.append(F.lag(f"_sp_{out}").over(bw).alias(f"_cp_{out}"))
    for out in after:
        ctx.append(F.lead(f"_sn_{out}").over(bw).alias(f"_cn_{out}"))
    carried = blocks.select(*parts, *ctx)
    if per_key is not None:
        carried = carried.join(per_key, keys, "left")

    # 4. Join the carries back on (key, block) and combine.
    joined = scanned.join(carried, parts, "left")
    final: dict[str, Column] = {}
    for out, src in ffill.items():
        final[out] = F.coalesce(F.col(f"_lf_{out}"), F.col(f"_cf_{out}"))
    for out in ffill_before:
        final[out] = F.coalesce(F.col(f"_lg_{out}"), F.col(f"_cg_{out}"))
    for out, src in bfill.items():
        final[out] = F.coalesce(F.col(src), F.col(f"_lb_{out}"), F.col(f"_cb_{out}"))
    for out, src in before.items():
        final[out] = F.col(f"_lc_{out}") - _flag(src) + F.col(f"_cc_{out}")
    for out in totals:
        final[out] = F.col(f"_ct_{out}")
    for out in prev:
        final[out] = F.when(F.col("_lo_prev").isNull(), F.col(f"_cp_{out}")).otherwise(F.col(f"_lp_{out}"))
    for out in after:
        final[out] = F.when(F.col("_lo_next").isNull(), F.col(f"_cn_{out}")).otherwise(F.col(f"_ln_{out}"))
    helper = [c for c in joined.columns if c.startswith(("_lf_", "_lg_", "_cg_", "_lb_", "_lc_", "_lo_", "_lp_", "_ln_",
                                                           "_cf_", "_cb_", "_cc_", "_ct_", "_cp_", "_cn_"))]
    out_df = joined.withColumns(final).drop(*helper)
    return out_df if keep_block else out_df.drop(BLOCK)
