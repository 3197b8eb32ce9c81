"""Render query files and directories as Markdown for an index. Values are not escaped."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    regexp_replace,
    replace,
    when,
)

from mainbank.library.files import basename

# Templates for the index text and layout.
HEADING = "# {name}\n\n## Listado de queries\n"
DIRECTORY_LINK = " - [{label}](./{name})\n\n"
QUERY_LINK = " - [{label}](#{anchor})\n\n"
MALFORMED_LABEL = "Query {name} con error"
MALFORMED_ANCHOR = "query-{name}-con-error"
MALFORMED_SECTION = "### {label}\n{notice}\n\n"
NOTICE = "Revisa el encabezado."
PREVIOUS_PAGE = "[Página anterior](./{name})\n\n"
NEXT_PAGE = "[Página siguiente](./{name})\n\n"
SECTION_TEMPLATE = (
    "### {title}\n"
    "- #### Descripción\n    - {description}\n\n"
    "- #### Fecha última modificación\n    - {date_text}\n\n"
    "- #### Última modificación\n    - {change_note}\n"
    "#### Query\n```sql\n{body}```\n\n"
)


def display_name(directory: str) -> Column:
    """Return the directory's basename with underscores replaced by spaces."""
    return replace(basename(directory), lit("_"), lit(" "))


def heading(directory: str) -> Column:
    """Render the heading of the directory's index."""
    return _render_template(HEADING, name=display_name(directory))


def directory_link(directory: str) -> Column:
    """Render the list item that links to the directory from its parent's index."""
    return _render_template(
        DIRECTORY_LINK, label=display_name(directory), name=basename(directory)
    )


def page_name(page: Column) -> Column:
    """Return the index file name for a 1-based page number."""
    return concat(
        lit("README"),
        when(page > 1, format_string("-%d", page)).otherwise(""),
        lit(".md"),
    )


def page_links(page_col: str, page_count_col: str) -> Column:
    """Render links to the previous and next pages, where they exist."""
    return concat_ws(
        "",
        when(
            col(page_col) > 1,
            _render_template(PREVIOUS_PAGE, name=page_name(col(page_col) - 1)),
        ),
        when(
            col(page_col) < col(page_count_col),
            _render_template(NEXT_PAGE, name=page_name(col(page_col) + 1)),
        ),
    )


def query_label() -> Column:
    """Return the index label for a ``parse_headers`` row."""
    return when(
        col("malformed"), _render_template(MALFORMED_LABEL, name=_title_or_filename())
    ).otherwise(col("title"))


def query_anchor() -> Column:
    """Return the section anchor for a ``parse_headers`` row."""
    slug = replace(lower("title"), lit(" "), lit("-"))
    return when(
        col("malformed"), _render_template(MALFORMED_ANCHOR, name=_title_or_filename())
    ).otherwise(slug)


def query_link() -> Column:
    """Render the list item that links to the section for a ``parse_headers`` row."""
    return _render_template(QUERY_LINK, label=query_label(), anchor=query_anchor())


def query_section(notice: str = NOTICE) -> Column:
    """Render the header fields and SQL of a ``parse_headers`` row, or ``notice`` if the file is malformed."""
    section = _render_template(
        SECTION_TEMPLATE,
        title=col("title"),
        description=_format_list_item("description"),
        date_text=_format_list_item("date_text"),
        change_note=_format_list_item("change_note"),
        body=regexp_replace("body", r"(?md)^", "  "),
    )
    warning = _render_template(
        MALFORMED_SECTION, label=query_label(), notice=lit(notice)
    )
    return when(col("malformed"), warning).otherwise(section)


def _title_or_filename() -> Column:
    return coalesce("title", basename("path"))


def _format_list_item(field: str) -> Column:
    """Convert internal newlines to indented hard line breaks so that the text stays in one list item."""
    return regexp_replace(field, r"\n(?!\z)", "\\\\\n     ")


def _render_template(template: str, **values: Column) -> Column:
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        parts += [lit(literal), values[field_name]] if field_name else [lit(literal)]
    return concat(*parts)
