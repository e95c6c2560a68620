"""Follow each officer's pagination chain from offset 0, where every page points to the next offset.

A running sum of page sizes is not enough: a short page makes the chain skip other ingested pages.
Collecting all of an officer's pages in one task is also unsafe, because a nominee's history is unbounded.
Offsets are therefore partitioned into blocks. Each block is traversed from every possible entry offset,
and each officer's chain is then traversed using only the block summaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Offsets are distinct 32-bit integers, so there are at most 2^15 pages per block and 2^16 blocks per officer.
OFFSETS_PER_BLOCK = 2**15


def follow_pagination_chains(
    pages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return the pages in each officer's pagination chain, with the chain's ``first_page`` and ``last_page``.

    ``pages`` has one narrow row per ``officer_id`` and ``start_index``. Its ``next_index`` is the next page's
    (greater) offset, or null on the last page. A chain also ends when the next page is missing.
    The input is read several times, so it should be persisted or checkpointed.
    """
    page_struct = (
        f"struct({', '.join(name for name in pages.columns if name != 'officer_id')})"
    )
    # Most histories have a single page and need no traversal.
    is_single_page = "start_index = 0 AND next_index IS NULL"
    single_pages = pages.filter(is_single_page).selectExpr(
        "*", f"{page_struct} AS first_page", f"{page_struct} AS last_page"
    )
    return single_pages.unionByName(
        _traverse_blocks(
            pages.filter(f"start_index >= 0 AND NOT ({is_single_page})"),
            page_struct,
            offsets_per_block,
        )
    )


def _traverse_blocks(
    pages: DataFrame, page_struct: str, offsets_per_block: int
) -> DataFrame:
    current_block = f"start_index div {offsets_per_block}"
    next_block = f"next_index div {offsets_per_block}"
    # A page that points into a later block also emits an entry offset for that block.
    block_rows = pages.selectExpr(
        "officer_id",
        f"""inline(array_compact(array(
            struct({current_block} AS block, if(start_index = 0, 0L, NULL) AS entry, {page_struct} AS page),
            if({next_block} > {current_block}, struct({next_block} AS block, next_index AS entry, NULL AS page), NULL)
        )))""",
    )
    segments = (
        block_rows.filter("officer_id IS NOT NULL")
        .groupBy("officer_id", "block")
        .agg(
            F.expr("collect_set(entry) AS entries"),
            F.expr("collect_list(page) AS pages"),
        )
        .selectExpr(
            "officer_id",
            f"inline(transform(entries, entry -> struct(entry AS entry, {_build_traversal_sql('pages', 'entry')} AS walked)))",
        )
        .filter("size(walked) > 0")
    )
    segment_summary = """struct(
        entry AS start_index, element_at(walked, -1).next_index AS next_index,
        walked[0] AS first_page, element_at(walked, -1) AS last_page)"""
    chain_entries = (
        segments.groupBy("officer_id")
        .agg(F.expr(f"collect_list({segment_summary}) AS summaries"))
        .selectExpr("officer_id", f"{_build_traversal_sql('summaries', '0L')} AS route")
        .selectExpr(
            "officer_id",
            "try_element_at(route, 1).first_page AS first_page",
            "try_element_at(route, -1).last_page AS last_page",
            "route.start_index AS entries",
        )
        .selectExpr(
            "officer_id", "first_page", "last_page", "explode_outer(entries) AS entry"
        )
    )
    reachable_segments = segments.join(chain_entries, ["officer_id", "entry"])
    return reachable_segments.selectExpr(
        "officer_id", "inline(walked)", "first_page", "last_page"
    )


def _build_traversal_sql(steps: str, start_offset: str) -> str:
    """Build SQL that returns the elements of the array ``steps`` reachable from ``start_offset``, in order.

    A single pass in offset order finds the last visited offset and the offsets that were skipped.
    """
    sorted_steps = f"array_sort({steps}, (a, b) -> CAST(sign(a.start_index - b.start_index) AS INT))"
    return f"""aggregate(
        {sorted_steps},
        struct({start_offset} AS wanted, -1L AS reached, CAST(array() AS ARRAY<BIGINT>) AS jumped),
        (walk, step) -> CASE
            WHEN step.start_index = walk.wanted
                THEN struct(step.next_index AS wanted, walk.wanted AS reached, walk.jumped AS jumped)
            WHEN step.start_index BETWEEN {start_offset} AND walk.wanted
                THEN struct(
                    walk.wanted AS wanted, walk.reached AS reached,
                    array_append(walk.jumped, CAST(step.start_index AS BIGINT)) AS jumped)
            ELSE walk
        END,
        walk -> filter(
            {sorted_steps},
            step -> step.start_index BETWEEN {start_offset} AND walk.reached
                AND NOT array_contains(walk.jumped, CAST(step.start_index AS BIGINT))
        )
    )"""
