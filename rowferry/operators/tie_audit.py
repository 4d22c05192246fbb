"""Audit of rows skipped by keyset pagination (`cursor > last`) when the cursor column has ties.

A page boundary depends on all earlier pages, but only through the phase: the number of rows read
or skipped so far, modulo the page size. The sorted rows are therefore split into blocks, and each
block computes its exit phase for every possible entry phase. A parallel prefix scan over these
mappings gives each block its actual entry phase, and the blocks then compute their pages in
parallel. The total work is linear in the row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import quoted_col, int_div
from rowferry.operators.ordering import with_row_numbers, with_running_totals
from rowferry.session import get_parallelism
from rowferry.workspace import materialize

MAX_BLOCK_ROWS = 50_000
"""Size limit for all arrays in this module: positions per block and phases per scan tree node."""


def audit_tie_losses(
    df: DataFrame, cursor_col: str, page_size: int, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Return one row per page with page_no, first_cursor, last_cursor, rows_read and rows_lost.

    rows_lost counts rows that share the page's last cursor value but did not fit on the page.
    Rows with a null cursor are excluded.
    """
    values_df = df.select(quoted_col(cursor_col).alias("value")).filter(
        F.col("value").isNotNull()
    )
    row_count = values_df.count()
    block_rows = max(
        page_size, min(max_block_rows, row_count // get_parallelism(df.sparkSession))
    )

    # Rows with the same value form a tie group, spanning positions `start` to `end` in sort order.
    counts_df = values_df.groupBy("value").count()
    ties_df = materialize(
        with_running_totals(
            counts_df, ["value"], {"end": F.col("count")}, like=values_df
        ).select("value", (F.col("end") - F.col("count") + 1).alias("start"), "end")
    )
    blocks_df = _build_blocks(ties_df, row_count, page_size, block_rows)
    exit_phases_df = blocks_df.select("block", _exit_phases(page_size).alias("exits"))
    fan_in = max(2, max_block_rows // page_size)
    entry_phases_df = _compute_entry_phases(
        exit_phases_df, row_count // block_rows + 1, page_size, fan_in
    )

    boundaries_df = materialize(
        blocks_df.join(entry_phases_df, "block").select(
            F.inline(_page_boundaries(page_size))
        )
    )
    pages_df = with_row_numbers(boundaries_df, ["cut"], "page_no").select(
        "page_no",
        (F.col("cut") - page_size + 1).alias("start"),
        F.least("cut", F.lit(row_count)).alias("cut"),
        F.least("end", F.lit(row_count)).alias("end"),
    )
    return (
        pages_df.join(
            ties_df.select("start", F.col("value").alias("first_cursor")), "start"
        )
        .join(ties_df.select("end", F.col("value").alias("last_cursor")), "end")
        .select(
            "page_no",
            "first_cursor",
            "last_cursor",
            (F.col("cut") - F.col("start") + 1).alias("rows_read"),
            (F.col("end") - F.col("cut")).alias("rows_lost"),
        )
    )


def _build_blocks(
    ties_df: DataFrame, row_count: int, page_size: int, block_rows: int
) -> DataFrame:
    """Return each block's first position and `ends`, the tie group end for each of its positions.

    A tie group belongs to the block it starts in. `ends` is truncated at the block boundary, so it
    has at most `block_rows` items. The last tie group is padded to include a partial final page.
    """
    block = int_div(F.col("start") - 1, block_rows)
    end = F.when(F.col("end") == row_count, F.col("end") + page_size - 1).otherwise(
        F.col("end")
    )
    width = F.least(end, (block + 1) * block_rows) - F.col("start") + 1
    tie = F.struct(end.alias("end"), width.cast("int").alias("width"))
    spans = F.transform(
        F.sort_array(F.collect_list(tie)), lambda t: F.array_repeat(t.end, t.width)
    )
    return ties_df.groupBy(block.alias("block")).agg(
        F.min("start").alias("first"), F.flatten(spans).alias("ends")
    )


def _first_page_boundary(phase: Column, page_size: int) -> Column:
    return F.col("first") + F.pmod(phase - F.col("first"), page_size)


def _tie_end(cut: Column) -> Column:
    return F.get("ends", F.least(cut - F.col("first"), F.size("ends") - 1).cast("int"))


def _in_block(cut: Column) -> Column:
    return cut <= F.element_at("ends", -1)


def _next_page_boundary(cut: Column, page_size: int) -> Column:
    """Return the page boundary after `cut`, or `cut` unchanged if it is past the block."""
    return F.when(_in_block(cut), _tie_end(cut) + page_size).otherwise(cut)


def _page_steps(page_size: int) -> Column:
    """Return a sequence with one element for each page that can end in the block."""
    return F.sequence(F.lit(0), int_div(F.size("ends"), page_size) + 1)


def _all_phases(page_size: int) -> Column:
    return F.sequence(F.lit(0), F.lit(page_size - 1))


def _exit_phases(page_size: int) -> Column:
    def compute_exit_phase(phase: Column) -> Column:
        start = _first_page_boundary(phase, page_size)
        exit_boundary = F.aggregate(
            _page_steps(page_size),
            start,
            lambda cut, _: _next_page_boundary(cut, page_size),
        )
        return (exit_boundary % page_size).cast("int")

    return F.transform(_all_phases(page_size), compute_exit_phase)


def _page_boundaries(page_size: int) -> Column:
    """Return (cut, end) for each page that ends in a block, given the block's entry phase."""
    boundaries = F.aggregate(
        _page_steps(page_size),
        F.array(_first_page_boundary(F.col("phase"), page_size)),
        lambda acc, _: F.array_append(
            acc, _next_page_boundary(F.element_at(acc, -1), page_size)
        ),
    )
    return F.transform(
        F.filter(boundaries, _in_block),
        lambda cut: F.struct(cut.alias("cut"), _tie_end(cut).alias("end")),
    )


def _compute_entry_phases(
    exit_phases_df: DataFrame, block_count: int, page_size: int, fan_in: int
) -> DataFrame:
    """Return each block's entry phase as (block, phase), using a prefix scan over `exits`."""
    parents_df = exit_phases_df.groupBy(
        int_div(F.col("block"), fan_in).alias("parent")
    ).agg(F.sort_array(F.collect_list(F.struct("block", "exits"))).alias("children"))
    if block_count <= fan_in:
        with_phase_df = parents_df.withColumn("phase", F.lit(0))
    else:
        parents_df = materialize(parents_df)
        composed_exits = F.transform(
            _all_phases(page_size),
            lambda phase: F.aggregate(
                "children", phase, lambda acc, child: F.get(child.exits, acc)
            ),
        )
        parent_exits_df = parents_df.select(
            F.col("parent").alias("block"), composed_exits.alias("exits")
        )
        parent_phases_df = _compute_entry_phases(
            parent_exits_df, -(-block_count // fan_in), page_size, fan_in
        )
        with_phase_df = parents_df.join(
            parent_phases_df.toDF("parent", "phase"), "parent"
        )

    child_phases = F.aggregate(
        "children",
        F.array("phase"),
        lambda acc, child: F.array_append(
            acc, F.get(child.exits, F.element_at(acc, -1))
        ),
    )
    pairs = F.arrays_zip(
        F.col("children.block"), F.slice(child_phases, 1, F.size("children"))
    )
    return with_phase_df.select(F.inline(pairs).alias("block", "phase"))
