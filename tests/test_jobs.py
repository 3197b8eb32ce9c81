"""Tests for the publishing jobs and the CLI."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from mainbank import DEFAULT_MODEL, ScoreTable, Sources, backfill, close_month
from mainbank.cli import main
from mainbank.jobs import close, queries
from mainbank.registry import discover_queries
from mainbank.workspace import materialize
from tests.awkward import generate_edge_case_rows
from tests.support import (
    DECEMBER,
    JANUARY,
    NOVEMBER,
    SimulatedCrash,
    assert_same_rows,
    get_parquet_mtimes,
    inject_crash_once,
    to_sorted_tuples,
)


def test_close_month_is_noop_when_not_due(spark, sources, tmp_path):
    table = ScoreTable.at(spark, str(tmp_path / "scores"))
    assert close_month(sources(holdings=[{}]), date(2024, 2, 5), table) is None
    assert not spark.catalog.tableExists(table.name)
    assert not Path(table.location).exists()


def test_backfill_resumes_unfinished_periods_after_crash(
    spark, sources, tmp_path, monkeypatch
):
    source_tables = sources(
        holdings=[{"load_date": "2023-11-30"}, {"load_date": "2024-01-31"}]
    )
    table = ScoreTable.at(spark, str(tmp_path / "scores"))

    def run_backfill():
        return backfill(
            source_tables, DECEMBER, date(2024, 2, 29), table, periods_per_pass=2
        )

    inject_crash_once(monkeypatch, ScoreTable, "replace", on_call=2, after=True)
    with pytest.raises(SimulatedCrash):
        run_backfill()
    november_mtimes = get_parquet_mtimes(f"{table.location}/period={NOVEMBER}")
    assert run_backfill() == [JANUARY]
    assert run_backfill() == []
    assert to_sorted_tuples(table.read(NOVEMBER, JANUARY), "period") == [
        (NOVEMBER,),
        (JANUARY,),
    ]
    assert (
        november_mtimes
        and get_parquet_mtimes(f"{table.location}/period={NOVEMBER}") == november_mtimes
    )


def test_backfill_checkpoint_is_scoped_to_target_and_model(
    spark, tables, tmp_path, monkeypatch
):
    data_dir = tables(holdings=[{"load_date": "2023-12-31"}, {}])
    scored_periods = []
    scores_df = materialize(
        close.primacy_scores(Sources.from_folder(spark, data_dir), [DECEMBER, JANUARY])
    )
    monkeypatch.setattr(
        close,
        "primacy_scores",
        lambda sources, periods, model: scored_periods.extend(periods) or scores_df,
    )

    def run_backfill(target, model=DEFAULT_MODEL):
        scored_periods.clear()
        run_date_range = (JANUARY, date(2024, 2, 29))
        assert (
            queries.score_history_backfill(
                spark, data_dir, *run_date_range, str(tmp_path / target), model, 1
            ).count()
            == 2
        )
        return scored_periods

    inject_crash_once(monkeypatch, ScoreTable, "replace", on_call=2, after=False)
    with pytest.raises(SimulatedCrash):
        run_backfill("one")
    assert run_backfill("one") == [JANUARY]
    assert run_backfill("one") == []
    assert run_backfill("other") == [DECEMBER, JANUARY]
    assert run_backfill("one", DEFAULT_MODEL.changed({"income": {"lowest": 1}})) == [
        DECEMBER,
        JANUARY,
    ]
    assert run_backfill("one") == [DECEMBER, JANUARY]


def test_reports_and_models_read_stored_scores_instead_of_sources(
    spark, tables, tmp_path
):
    data_dir = tables(**generate_edge_case_rows(seed=2))
    scores_path = str(tmp_path / "scores")
    queries.monthly_close(spark, data_dir, target=scores_path)
    for name in ("product_penetration_cube", "score_principal_components"):
        query = discover_queries()[name]
        assert_same_rows(
            query(spark, "/no/sources", scores=scores_path), query(spark, data_dir)
        )
    with pytest.raises(ValueError, match="no score table"):
        discover_queries()["tier_spells"](
            spark, data_dir, scores=f"{scores_path}_mistyped"
        )


def test_late_arriving_rows_affect_only_reprocessed_period(spark, tables):
    data_dir = tables(
        holdings=[{"load_date": "2023-12-31"}, {}],
        income=[{"month": "2023-12-01"}, {}],
        debit_txns=[
            {"txn_date": "2023-12-20", "loaded_at": "2024-02-04", "amount": 1_000_000}
        ],
    )
    assert to_sorted_tuples(queries.late_rows_reclose(spark, data_dir)) == [
        (DECEMBER, 1, 0, "BAJA", 0, "BAJA", False),
        (JANUARY, 1, 0, "BAJA", 160, "MEDIA", True),
    ]


def test_payment_lines_rerun_overwrites_existing_output(spark, tables, tmp_path):
    target = str(tmp_path / "lines")
    queries.payment_lines(
        spark, tables(debit_txns=[{}, {"txn_date": "2023-12-31"}]), target
    )
    assert to_sorted_tuples(
        queries.payment_lines(spark, tables(wallet_txns=[{}]), target), "channel"
    ) == [("wallet",)]
    assert [path.name for path in Path(target).glob("month=*")] == ["month=2024-01-01"]


def test_cli_closes_month_with_model_file_and_source_override(spark, tables, tmp_path):
    model_path = tmp_path / "model.json"
    model_path.write_text(json.dumps({"products": {"minor": {"points": 300}}}))
    table_args = ["--table", "cli_scores", "--location", str(tmp_path / "scores")]
    source_args = [
        "--sources",
        tables(),
        "--source",
        "holdings",
        f"{tables(holdings=[{'savings': 1}])}/holdings.parquet",
    ]
    main(
        [
            "close",
            *source_args,
            "--run-date",
            "2024-02-04",
            "--model",
            str(model_path),
            *table_args,
        ]
    )
    main(
        [
            "history",
            *table_args,
            "--first",
            "2023-01-01",
            "--last",
            "2024-01-01",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")), "max_score", "last_tier"
    ) == [(300, "ALTA")]


@pytest.mark.usefixtures("spark")
def test_cli_lists_and_runs_named_queries(tables, capsys):
    main(["list"])
    list_output = capsys.readouterr().out
    assert all(f"  {name} " in list_output for name in discover_queries())
    data_dir = tables(income=[{"month": "2023-05-01", "income": 777_777}])
    main(["query", "customer_income", "--sources", data_dir, "--period", "2023-05-01"])
    assert "777777.00" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(
            [
                "query",
                "key_conflict_audit",
                "--sources",
                data_dir,
                "--period",
                "2023-05-01",
            ]
        )
    assert "takes no period" in capsys.readouterr().err
