"""Parse the header expected at the start of every query file::

    -- Title
    /*
    Query description
    */
    /*
    Date of last change
    */
    /*
    Change note
    */
    SELECT ...

Text before the title and between blocks is ignored. Each block comment delimiter must be alone on its line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    regexp_replace,
    regexp_substr,
    split,
    substr,
    when,
)

from mainbank.library.files import is_query_file, normalize_line_endings

FIELDS = ("description", "date_text", "change_note", "body")
HEADER_COLUMNS = {
    "path": "string",
    "title": "string",
    **dict.fromkeys(FIELDS, "string"),
    "malformed": "boolean",
}

_TITLE_PREFIX = "-- "
_TITLE_LINE_PATTERN = rf"(?md)^{_TITLE_PREFIX}.*"
# Atomic groups prevent backtracking, so a malformed file is rejected in a single pass regardless of its length.
_COMMENT_BLOCK_PATTERN = r"(?>.*?^/\*\n)(?>(.*?)^\*/\n)"
_HEADER_PATTERN = rf"(?smd)\A(?>.*?^{_TITLE_PREFIX}){_COMMENT_BLOCK_PATTERN * 3}"


def parse_headers(files: DataFrame) -> DataFrame:
    """Return the query files with ``title``, the four ``FIELDS`` and ``malformed`` added, and LF-only ``content``.

    Files without a title or three complete blocks are retained and flagged as malformed. Their ``FIELDS`` are null,
    but the title is still extracted if present.
    """
    title = substr(
        regexp_substr("content", lit(_TITLE_LINE_PATTERN)), lit(len(_TITLE_PREFIX) + 1)
    )
    # Normalized content has no carriage returns, so CR is a safe delimiter for extracting all fields in one match.
    fields = split(regexp_replace("content", _HEADER_PATTERN, "$1\r$2\r$3\r"), "\r")
    return (
        files.filter(is_query_file())
        .withColumn("content", normalize_line_endings("content"))
        .withColumns(
            {"title": title, "malformed": ~col("content").rlike(_HEADER_PATTERN)}
        )
        .withColumn("_fields", when(~col("malformed"), fields))
        .withColumns(
            {name: get("_fields", position) for position, name in enumerate(FIELDS)}
        )
        .drop("_fields")
    )
