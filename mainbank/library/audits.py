"""Audit reports for maintainers of the query library."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
)

from mainbank.library.files import directory_of
from mainbank.library.markdown import query_anchor
from mainbank.operators.combine import with_group_totals
from mainbank.operators.ordered import running_totals
from mainbank.workspace import materialize


def audit_headers(headers: DataFrame) -> DataFrame:
    """Count malformed query files by cause for each directory, excluding its subdirectories."""
    return (
        headers.groupBy(directory_of("path").alias("directory"))
        .agg(
            count("*").alias("query_files"),
            count_if("malformed").alias("malformed"),
            count_if(isnull("title")).alias("no_title"),
        )
        .withColumns(
            {
                "bad_blocks": col("malformed") - col("no_title"),
                "malformed_share": col("malformed") / col("query_files"),
            }
        )
    )


def find_anchor_collisions(headers: DataFrame) -> DataFrame:
    """Find files with duplicate anchors within a directory. Their links all resolve to the file at ``first_path``.

    Copying a template without changing its title can create arbitrarily large groups, so no step sorts a whole group.
    """
    group_keys = ["directory", "anchor"]
    anchors = headers.select(
        "path", directory_of("path").alias("directory"), query_anchor().alias("anchor")
    )
    aggregations = {"group_size": (F.sum, lit(1)), "first_path": (F.min, "path")}
    collisions = with_group_totals(
        materialize(anchors), group_keys, aggregations, "path"
    ).filter("group_size > 1")
    return running_totals(
        collisions.withColumn("files", lit(1)), group_keys, ["path"], ["files"]
    ).selectExpr(
        "path", *group_keys, "group_size", "files_so_far AS position", "first_path"
    )


def count_source_references(
    headers: DataFrame, source_names: Iterable[str]
) -> DataFrame:
    """Count whole-word matches of each source name in each file's SQL body. Malformed files are searched in full."""
    pattern = (
        rf"(?i)(?<!\w)(?:{'|'.join(re.escape(name) for name in source_names)})(?!\w)"
    )
    matches = regexp_extract_all(coalesce("body", "content"), lit(pattern), 0)
    match_count = size("found") - size(array_remove("found", col("source")))
    return (
        headers.select(
            "path",
            "title",
            "malformed",
            transform(matches, lambda name: lower(name)).alias("found"),
        )
        .withColumn("source", explode(array_distinct("found")))
        .select(
            "source",
            "path",
            "title",
            "malformed",
            match_count.cast("bigint").alias("mentions"),
        )
    )
