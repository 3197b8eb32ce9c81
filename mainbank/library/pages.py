"""Paginate directory indexes that are too large to read comfortably or to store as a single string."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    floor,
    greatest,
    lit,
    octet_length,
)

from mainbank.library import markdown
from mainbank.library.files import summarize_directories
from mainbank.library.indexes import build_index_items, concat_sorted_items
from mainbank.operators.combine import union_by_name
from mainbank.operators.ordered import running_totals

_PAGE_LINK_BYTES = 128


def build_index_pages(
    files: DataFrame, page_bytes: int, notice: str = markdown.NOTICE
) -> DataFrame:
    """Return the ``directory``, ``file_path`` and ``content`` of each index page.

    Pages are numbered consecutively (``README.md``, ``README-2.md``, ...) and link to the previous and next page.
    Items are sorted by name and never split across pages. Only a page with a single item can exceed ``page_bytes``.
    """
    items = build_index_items(files, notice)
    paged_items = items.join(
        _assign_page_numbers(items, page_bytes), ["directory", "name"]
    )
    first_pages = summarize_directories(files).selectExpr(
        "directory", "1L AS page", "1L AS pages"
    )
    pages = concat_sorted_items(
        union_by_name([paged_items, first_pages]),
        ["directory", "page"],
        F.max("pages").alias("pages"),
    )
    return pages.select(
        "directory",
        concat_ws("/", "directory", markdown.page_name(col("page"))).alias("file_path"),
        concat(
            markdown.heading("directory"),
            "link",
            "section",
            markdown.page_links("page", "pages"),
        ).alias("content"),
    )


def _assign_page_numbers(items: DataFrame, page_bytes: int) -> DataFrame:
    """Compute each item's ``page`` and its directory's total ``pages`` using only the rendered sizes.

    Greedy packing would be sequential. Instead, items are binned by start offset, with a bin width of three quarters
    of a page. The last item in a bin gets its own page if it would overflow the remaining quarter.
    """
    sizes = items.groupBy("directory", "name").agg(
        expr("sum(octet_length(link) + octet_length(section)) AS size")
    )
    capacity = greatest(
        page_bytes - _PAGE_LINK_BYTES - octet_length(markdown.heading("directory")),
        lit(2),
    )
    item_slots = (
        running_totals(sizes, ["directory"], ["name"], ["size"])
        .withColumns({"room": capacity, "stride": floor(capacity * 0.75)})
        .withColumn("stretch", expr("(size_so_far - size) div stride"))
        .selectExpr(
            "directory",
            "name",
            "2 * stretch + int(size_so_far > stretch * stride + room) AS slot",
        )
    )
    used_slots = (
        item_slots.select("directory", "slot").distinct().withColumn("used", lit(1))
    )
    page_numbers = running_totals(used_slots, ["directory"], ["slot"], ["used"])
    return item_slots.join(page_numbers, ["directory", "slot"]).selectExpr(
        "directory", "name", "used_so_far AS page", "used_total AS pages"
    )
