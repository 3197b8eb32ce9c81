"""Tests for the query library: header parsing, Markdown rendering, file I/O and index generation."""

from __future__ import annotations

import re
from datetime import date
from itertools import combinations_with_replacement, product

import pytest
from pyspark.errors import PySparkException, PythonException
from pyspark.sql.functions import col

from mainbank.cli import main
from mainbank.definitions import get_statement_sql
from mainbank.library import indexes, queries
from mainbank.library.files import list_files, scan_query_files
from mainbank.library.indexes import (
    IndexStore,
    build_indexes,
    apply_library_changes,
    publish_indexes,
)
from mainbank.library.pages import build_index_pages
from mainbank.sinks.folders import write_files
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

BLOCKS = "/*\nuno\n*/\n/*\ndos\n*/\n/*\ntres\n*/\n"


def files(contents):
    return [{"path": path, "content": content} for path, content in contents.items()]


def make_titled_files(*paths):
    return files({path: f"-- {path}\n{BLOCKS}" for path in paths})


def test_header_parsing_ignores_extra_text_and_flags_malformed_delimiters(
    spark, tables
):
    # The malformed headers are synthetic test data.
    cases = {
        "a.sql": (
            f"antes\n-- Título \nentre\n{BLOCKS}x\n-- no\n",
            ("Título ", "uno\n", "x\n-- no\n", False),
        ),
        "b.sql": ("-- \r\n" + "/*\r*/\r\n" * 3, ("", "", "", False)),
        "c.sql": (BLOCKS, (None, None, None, True)),
        "d.sql": (f"-- t\n {BLOCKS}", ("t", None, None, True)),
        "e.sql": (f"-- t\n{BLOCKS}"[:-1], ("t", None, None, True)),
        "f.sql": (f"\ufeff-- t\n{BLOCKS}", (None, None, None, True)),
        "g.sql": ("-- sin fin", ("sin fin", None, None, True)),
        "h.sql": ("", (None, None, None, True)),
    }
    library = files(
        {path: text for path, (text, _) in cases.items()}
    ) + make_titled_files("x.SQL", "x.sql.bak", "d/.sql", "..sql")
    result = queries.library_headers(spark, tables(library_files=library))
    parsed = {
        path: tuple(rest)
        for path, *rest in to_sorted_tuples(
            result, "path", "title", "description", "body", "malformed"
        )
    }
    assert parsed == {path: expected for path, (_, expected) in cases.items()}


@pytest.mark.parametrize("name", ["library_headers", "library_sections"])
def test_headers_with_injected_noise_match_reference_sql(spark, tables, name):
    # The injected lines are synthetic test data.
    noise_lines = ["/*\n", "*/\n", "*/", "-- x\r", "\n", "\x85/*\u2028", "$1\\\n"]
    lines = f"-- t\n{BLOCKS}".splitlines(keepends=True)
    contents = [
        "".join(
            [
                *lines[:first_pos],
                first_noise,
                *lines[first_pos:second_pos],
                second_noise,
                *lines[second_pos:],
            ]
        )
        for first_pos, second_pos in combinations_with_replacement(
            range(len(lines) + 1), 2
        )
        for first_noise, second_noise in product(noise_lines, repeat=2)
    ]
    folder = tables(
        library_files=files({f"{i}.sql": text for i, text in enumerate(contents)})
    )
    assert_same_rows(
        getattr(queries, name)(spark, folder), run_sql(folder, get_statement_sql(name))
    )


def test_large_files_are_not_truncated(spark, tables):
    body = "select income\n" * 200_000
    library = files(
        {
            "long.sql": f"-- t\n{BLOCKS}{body}",
            "unclosed.sql": "-- t\n/*\n" * 200_000 + "merchants",
        }
    )
    result = queries.library_source_mentions(spark, tables(library_files=library))
    assert to_sorted_tuples(result, "source", "malformed", "mentions") == [
        ("income", False, 200_000),
        ("merchants", True, 1),
    ]


def test_index_lists_children_by_name_before_sections(spark, tables, tmp_path):
    library = files(
        {
            "mi_dir/c.sql": "-- Año  Uno\n/*\na\n\nb\n*/\n/*\n*/\n/*\nnota\n*/\nselect\n\n1",
            "mi_dir/a.sql": "select 1",
            "mi_dir/b_sub/README.md": "",
            "mi_dir/readme.md": "",
        }
    )
    expected_index = (
        "# mi dir\n\n## Listado de queries\n"
        " - [Query a.sql con error](#query-a.sql-con-error)\n\n - [b sub](./b_sub)\n\n - [Año  Uno](#año--uno)\n\n"
        "### Query a.sql con error\nRevisa el encabezado.\n\n"
        "### Año  Uno\n- #### Descripción\n    - a\\\n     \\\n     b\n\n\n- #### Fecha última modificación\n    - \n\n"
        "- #### Última modificación\n    - nota\n\n#### Query\n```sql\n  select\n  \n  1```\n\n"
    )
    folder = tables(library_files=library)
    target = str(tmp_path / "actions")
    for _ in range(2):
        assert to_sorted_tuples(
            queries.library_index_refresh(spark, folder, target)
        ) == [
            ("create", "mi_dir/README.md", expected_index),
            ("update", "mi_dir/b_sub/README.md", "# b sub\n\n## Listado de queries\n"),
        ]


@pytest.mark.usefixtures("many_tasks")
def test_directory_index_is_complete_and_ordered_across_partitions(
    sources, monkeypatch
):
    monkeypatch.setattr(indexes, "_CHILDREN_PER_CHUNK", 8)
    paths = [f"big/q{number:03}.sql" for number in range(300)]
    library_df = sources(library_files=make_titled_files(*paths, "big/q150_sub/a.sql"))[
        "library_files"
    ].repartition(7)
    contents = dict(to_sorted_tuples(build_indexes(library_df), "file_path", "content"))
    assert list(contents) == ["big/README.md", "big/q150_sub/README.md"]
    assert re.findall(r"^ - \[(.*)\]", contents["big/README.md"], re.MULTILINE) == [
        *paths[:151],
        "q150 sub",
        *paths[151:],
    ]
    assert re.findall(r"^### (.*)", contents["big/README.md"], re.MULTILINE) == paths

    monkeypatch.setattr(indexes, "_MAX_INDEX_BYTES", 10_000)
    with pytest.raises(
        PySparkException, match="the index of big is too large.*library_index_pages"
    ):
        build_indexes(library_df).collect()


@pytest.mark.usefixtures("many_tasks")
def test_index_pages_are_size_limited_linked_and_complete(sources):
    line_counts = {
        f"big/q{number:03}.sql": (0, 3, 40, 1, 300, 2, 9, 20_000)[number % 8]
        for number in range(120)
    }
    library = files(
        {
            path: f"-- {path}\n{BLOCKS}" + "ñ\n" * count
            for path, count in line_counts.items()
        }
    )
    pages_df = build_index_pages(
        sources(library_files=library + make_titled_files("small/a.txt"))[
            "library_files"
        ],
        page_bytes=4000,
    )
    contents = dict(to_sorted_tuples(pages_df, "file_path", "content"))
    assert contents.pop("small/README.md") == "# small\n\n## Listado de queries\n"

    names = [
        "README.md",
        *(f"README-{page}.md" for page in range(2, len(contents) + 1)),
    ]
    ordered_pages = [contents[f"big/{name}"] for name in names]
    for i, page in enumerate(ordered_pages):
        assert len(page.encode()) <= 4000 or page.count("\n### ") == 1
        assert re.findall(r"\[Página \w+\]\(\./(.*)\)", page) == [
            *names[:i][-1:],
            *names[i + 1 : i + 2],
        ]
    assert re.findall(r"^### (.*)", "".join(ordered_pages), re.MULTILINE) == list(
        line_counts
    )
    assert "".join(ordered_pages).count("  ñ\n") == sum(line_counts.values())
    assert len(ordered_pages) < len(line_counts) / 2


def test_incremental_update_rebuilds_only_affected_directories(
    spark, sources, tmp_path, monkeypatch
):
    initial = sources(
        library_files=make_titled_files(
            "Q/a/1.sql", "Q/b/gone/2.sql", "Q/b/3.txt", "Q/c/d/4.sql", "Q/e/5.sql"
        )
    )
    upserts = sources(
        library_files=make_titled_files("Q/a/new/deep/6.txt", "Q/e/7.txt")
        + files({"Q/c/d/4.sql": "edited"})
    )
    deleted_df = (
        initial["library_files"].filter(col("path").contains("/gone/")).select("path")
    )
    updated_df = apply_library_changes(
        initial["library_files"], upserts["library_files"], deleted_df
    )
    changed_paths = upserts["library_files"].select("path").union(deleted_df)
    store = IndexStore(spark, str(tmp_path / "indexes"))
    store.rebuild(initial["library_files"])

    rebuilt_dirs = []

    def build_indexes_spy(library, notice, only):
        rebuilt_dirs.extend(directory for (directory,) in to_sorted_tuples(only))
        return build_indexes(library, notice, only)

    monkeypatch.setattr(indexes, "build_indexes", build_indexes_spy)
    assert dict(to_sorted_tuples(store.apply(updated_df, changed_paths))) == {
        "Q/a/README.md": "update",
        "Q/a/new/README.md": "insert",
        "Q/a/new/deep/README.md": "insert",
        "Q/b/README.md": "update",
        "Q/b/gone/README.md": "delete",
        "Q/c/d/README.md": "update",
    }
    assert rebuilt_dirs == [
        "Q/a",
        "Q/a/new",
        "Q/a/new/deep",
        "Q/b",
        "Q/b/gone",
        "Q/c/d",
    ]
    assert store.apply(updated_df, changed_paths).isEmpty()
    assert to_sorted_tuples(store.read()) == to_sorted_tuples(
        build_indexes(updated_df), "file_path", "content"
    )


def test_file_write_and_read_round_trip(spark, sources, tmp_path):
    library = files(
        {
            "top.sql": "a\r\nb\rc",
            "_d/.e f/_g %20#.sql": "\ufeffñ\n",
            "a/b/c/d/.h.sql": "",
            "a/x=1/[y].sql": "\n\n",
            "a/no.SQL": "x",
            "a/.sql": "x",
            "a/no.sql.gz": "x",
        }
    )
    root = str(tmp_path / "check out%")
    write_files(sources(library_files=library)["library_files"], root)
    assert to_sorted_tuples(list_files(spark, root, entries_per_task=3)) == sorted(
        (file["path"],) for file in library
    )
    assert to_sorted_tuples(scan_query_files(spark, root)) == [
        ("_d/.e f/_g %20#.sql", "_d/.e f", "_g %20#.sql", "\ufeffñ\n", 1),
        ("a/b/c/d/.h.sql", "a/b/c/d", ".h.sql", "", 0),
        ("a/x=1/[y].sql", "a/x=1", "[y].sql", "\n\n", 2),
        ("top.sql", "", "top.sql", "a\nb\nc", 3),
    ]


def test_write_files_rejects_path_traversal(sources, tmp_path):
    with pytest.raises(PythonException, match="leads out of the folder"):
        write_files(
            sources(library_files=make_titled_files("a/../../escaped.sql"))[
                "library_files"
            ],
            str(tmp_path / "root"),
        )
    assert not (tmp_path / "escaped.sql").exists()


@pytest.mark.parametrize("as_subtree", [False, True])
def test_cli_indexes_specified_folder(spark, tmp_path, as_subtree):
    checkout = tmp_path / "checkout"
    target = str(tmp_path / "actions")
    for path in ("QUERIES/riesgo/mora.sql", "QUERIES/top.sql", "docs/example.sql"):
        (checkout / path).parent.mkdir(parents=True, exist_ok=True)
        (checkout / path).write_bytes(f"-- Mora del año\n{BLOCKS}".encode("latin-1"))
    folder_args = (
        [str(checkout), "--subtree", "QUERIES"]
        if as_subtree
        else [f"{checkout}/QUERIES/"]
    )
    main(
        ["index-library", "--folder", *folder_args, "--target", target, "--write-files"]
    )
    expected_paths = ["QUERIES/README.md", "QUERIES/riesgo/README.md"]
    assert to_sorted_tuples(spark.read.parquet(target), "file_path") == [
        (path,) for path in expected_paths
    ]
    assert all(
        "### Mora del a\ufffdo\n" in (checkout / path).read_text(encoding="utf-8")
        for path in expected_paths
    )


def test_publish_writes_one_index_per_directory_and_preserves_other_files(
    spark, tmp_path
):
    root = tmp_path / "equipo" / "mis_queries"
    initial_files = {
        root / "top.sql": f"-- Arriba\n{BLOCKS}",
        root / "a/README.md": "viejo " * 500,
        root / "a/roto.sql": "",
        root / "b/readme.md": "notas",
        tmp_path / "otros/fuera.sql": f"-- Fuera\n{BLOCKS}",
    }
    for path, content in initial_files.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    (root / "b/sin_nada").mkdir()
    (root / "enlace").symlink_to(tmp_path / "otros")

    first_run = to_sorted_tuples(
        publish_indexes(spark, str(root)), "file_path", "action", "content"
    )
    assert [row[:2] for row in first_run] == [
        ("mis_queries/README.md", "create"),
        ("mis_queries/a/README.md", "update"),
        ("mis_queries/b/README.md", "create"),
        ("mis_queries/b/sin_nada/README.md", "create"),
    ]
    root_index, _, parent_index, empty_index = (content for _, _, content in first_run)
    assert (
        " - [a](./a)\n\n - [b](./b)\n\n - [Arriba](#arriba)\n\n### Arriba\n"
        in root_index
    )
    assert parent_index == "# b\n\n## Listado de queries\n - [sin nada](./sin_nada)\n\n"
    assert empty_index == "# sin nada\n\n## Listado de queries\n"

    second_run = to_sorted_tuples(
        publish_indexes(spark, str(root)), "file_path", "action", "content"
    )
    assert second_run == [(path, "update", content) for path, _, content in first_run]
    on_disk = {
        path: path.read_text(encoding="utf-8")
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert on_disk == initial_files | {
        root.parent / path: content for path, _, content in first_run
    }


def test_publish_rejects_missing_folder_and_symlinked_index(spark, tmp_path):
    with pytest.raises(ValueError, match="there is no folder"):
        publish_indexes(spark, str(tmp_path / "root"))
    (tmp_path / "root").mkdir()
    (tmp_path / "notes.md").write_text("notas")
    (tmp_path / "root/README.md").symlink_to(tmp_path / "notes.md")
    with pytest.raises(PythonException, match="README.md is a link"):
        publish_indexes(spark, str(tmp_path / "root"))
    assert (tmp_path / "notes.md").read_text() == "notas"


def test_date_audit_parses_three_formats_and_compares_with_file_mtime(spark, tables):
    valid_dates = {
        "2023-3-03": (date(2023, 3, 3), 0, "current"),
        " \t1/03/2023\n": (date(2023, 3, 1), 2, "outdated"),
        "4 DE Marzo de 2023": (date(2023, 3, 4), -1, "ahead"),
        "29/2/2024": (date(2024, 2, 29), -363, "ahead"),
        "1582-10-10": (date(1582, 10, 10), 160_851, "outdated"),
    }
    invalid_dates = [
        "",
        "29/2/2023",
        "1900-2-29",
        "0999-1-1",
        "2023-0-1",
        "3  de marzo de 2023",
        "3 de setiembre de 2023",
        "3 de abrİl de 2023",
        "٣/3/2023",
        "2023-03-03 10:00",
        "2023-03-03\nayer",
        "\x0c2023-03-03",
        "3/3/23",
    ]
    expected = valid_dates | dict.fromkeys(invalid_dates, (None, None, "unreadable"))
    library = [
        {
            "path": f"{i}.sql",
            "content": f"-- t\n{BLOCKS.replace('dos', text)}",
            "modified_at": "2023-03-03 00:30",
        }
        for i, text in enumerate(expected)
    ]
    audit_df = queries.library_date_audit(
        spark, tables(library_files=[*library, {"content": "sin encabezado"}])
    )
    assert set(
        to_sorted_tuples(audit_df, "path", "stated_date", "days_behind", "status")
    ) == {(f"{i}.sql", *row) for i, row in enumerate(expected.values())}
