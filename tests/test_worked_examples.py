"""Small test cases with expected rows computed by hand, independently of both the DataFrame code and the SQL."""

from __future__ import annotations

import hashlib
from datetime import date

import pytest

from mainbank.registry import discover_queries
from tests.support import DECEMBER, JANUARY, NOVEMBER, to_sorted_tuples

HEADER_BLOCKS = "/*\na\n*/\n" * 3
# Three core products score 150 points, which puts a customer in the second tier (MEDIA).
MEDIA = {"checking": 1, "credit_card": 1, "payroll": 1}


@pytest.fixture
def run(spark, tables):
    """Return a function that runs a named query on the given source rows and returns the result rows as a set."""

    def run_query(query_name, **source_rows):
        result = to_sorted_tuples(
            discover_queries()[query_name](spark, tables(**source_rows))
        )
        assert len(set(result)) == len(result)
        return set(result)

    return run_query


def files(content_by_path):
    return [
        {"path": path, "content": content} for path, content in content_by_path.items()
    ]


def test_library_header_audit(run):
    library = {
        "Q/a.sql": f"-- \n{HEADER_BLOCKS}",
        "Q/b.sql": "-- b\n",
        "Q/c.sql": "",
        "Q/d.sql": "1",
        "Q/e.txt": "",
    }
    library |= {
        "Q/sub/f.sql": f"-- f\n{HEADER_BLOCKS}",
        "top.sql": "",
        "Q/none/g.md": "",
    }
    assert run("library_header_audit", library_files=files(library)) == {
        ("Q", 4, 3, 2, 1, 0.75),
        ("Q/sub", 1, 0, 0, 0, 0),
        ("", 1, 1, 1, 0, 1),
    }


def test_library_anchor_collisions(run):
    titles = {
        "Q/b.sql": "Mora Alta",
        "Q/Z.sql": "mora-alta",
        "Q/c.sql": "Otra",
        "R/a.sql": "Mora Alta",
    }
    library = files(
        {path: f"-- {title}\n{HEADER_BLOCKS}" for path, title in titles.items()}
    )
    assert run("library_anchor_collisions", library_files=library) == {
        ("Q/Z.sql", "Q", "mora-alta", 2, 1, "Q/Z.sql"),
        ("Q/b.sql", "Q", "mora-alta", 2, 2, "Q/Z.sql"),
    }


def test_library_directory_tree(run):
    library = files(
        dict.fromkeys(["Q/a_b/c/x.sql", "Q/a_b/c/y.txt", "Q/z.sql", "top.sql"], "")
    )
    assert run("library_directory_tree", library_files=library) == {
        ("Q", None, 0, "Q", " - [Q](./Q)\n\n", 3, 2),
        ("Q/a_b", "Q", 1, "a b", " - [a b](./a_b)\n\n", 2, 1),
        ("Q/a_b/c", "Q/a_b", 2, "c", " - [c](./c)\n\n", 2, 1),
    }


def test_period_calendar(run):
    load_times = [
        "2024-03-04 00:00",
        "2024-03-04 23:59",
        "2024-03-05 00:00",
        "2024-02-03 23:59",
        "2024-01-04 12:00",
    ]
    assert run(
        "period_calendar",
        account_txns=[{"loaded_at": loaded_at} for loaded_at in load_times],
    ) == {
        (
            date(2024, 1, 4),
            DECEMBER,
            date(2023, 12, 31),
            NOVEMBER,
            date(2023, 10, 1),
            date(2023, 10, 2),
        ),
        (
            date(2024, 3, 4),
            date(2024, 2, 1),
            date(2024, 2, 29),
            JANUARY,
            DECEMBER,
            date(2023, 12, 3),
        ),
    }


def test_close_readiness(run):
    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    txn_date = date(2024, 1, 10)
    result = run(
        "close_readiness",
        holdings=[{"load_date": "2024-01-15"}, {}, {}],
        accounts=[{"load_date": "2023-12-31"}],
        market_debt=[{}],
        income=[{}, {"month": "2024-01-15"}],
        debit_txns=[{}, {"txn_date": "2023-12-01"}],
    )
    assert len(result) == 90 and (JANUARY, "own_debt", 0, 0, None, False) in result
    assert {row[:5] for row in result if row[5]} == {
        (JANUARY, "holdings", 2, 1, date(2024, 1, 30)),
        (JANUARY, "accounts", 1, 1, date(2023, 12, 31)),
        (february, "accounts", 1, 1, date(2023, 12, 31)),
        (JANUARY, "market_debt", 1, 1, DECEMBER),
        (JANUARY, "income", 1, 1, JANUARY),
        (DECEMBER, "debit_txns", 1, 1, DECEMBER),
        (JANUARY, "debit_txns", 2, 2, txn_date),
        (february, "debit_txns", 2, 2, txn_date),
        (march, "debit_txns", 1, 1, txn_date),
    }


def test_category_code_coverage(run):
    assert run(
        "category_code_coverage",
        debit_txns=[
            {"category_code": code} for code in ("7", " 7\t", "007", "x", "", None)
        ],
        credit_txns=[{"category_code": 8, "amount": None}],
        category_map=[{"category_code": 7}, {"category_code": 7, "category": "B"}],
        merchants=[
            {"category_code": 8, "name": "Zurbeko"},
            {"category_code": 7, "name": "Zurbeko "},
        ],
    ) == {
        ("debit", "7", 2, 200, 2, 2, False),
        ("debit", "007", 1, 100, 0, 2, False),
        ("debit", "x", 1, 100, 0, 0, False),
        ("debit", "", 1, 100, 0, 0, False),
        ("debit", None, 1, 100, 0, 0, False),
        ("credit", "8", 1, None, 0, 0, True),
    }


def test_unscored_customers(run):
    unscored_holdings = [
        {"customer_id": 2, "load_date": day}
        for day in ("2023-12-31", "2024-01-15", "2024-02-01", "2024-02-29")
    ]
    assert run(
        "unscored_customers",
        holdings=[{}, *unscored_holdings],
        income=[
            {},
            {"customer_id": 2, "income": None},
            {"customer_id": None},
            {"customer_id": 4, "month": DECEMBER},
        ],
        market_debt=[{"customer_id": 3, "debt_thousands": 1}],
        debit_txns=[{"customer_id": 3}],
    ) == {
        (2, False, False, False, False, True, date(2024, 1, 15), date(2024, 2, 1)),
        (3, True, False, False, True, False, None, None),
    }


def test_key_conflict_audit(run):
    assert run(
        "key_conflict_audit",
        holdings=[{}, {}, {"savings": None}, {"customer_id": 2}],
        income=[{}, {}, {"month": None}, {"month": None}],
        accounts=[
            {"account_no": " 007"},
            {"account_no": "7", "customer_id": 2},
            *[{"account_no": "x"}] * 2,
        ],
        category_map=[{}, {"category": "a"}],
    ) == {
        ("holdings", "1", date(2024, 1, 30), 3, 2),
        ("income", "1", JANUARY, 2, 1),
        ("accounts", "7", JANUARY, 2, 2),
        ("category_map", "1", None, 2, 2),
    }


def test_debt_report_reconciliation(run):
    own_debts = [
        (1, "BANK", 9000),
        (1, "CARD", 1500),
        (2, "BANK", 50),
        (3, "CARD", 70),
        (3, "BANK", 9),
        (4, "BANK", 10_000),
    ]
    assert run(
        "debt_report_reconciliation",
        own_debt=[
            {"customer_id": customer, "entity": entity, "amount": amount}
            for customer, entity, amount in own_debts
        ],
        market_debt=[
            {"customer_id": customer, "debt_thousands": debt}
            for customer, debt in [(1, 10), (2, 9), (4, 10)]
        ],
    ) == {
        (1, DECEMBER, 10_500, 10_000, 500, "exceeds_market"),
        (2, DECEMBER, 50, 0, 50, "market_zero"),
        (3, DECEMBER, 70, None, 70, "missing_in_market"),
    }


def test_salary_deposit_check(run):
    def make_deposit(account_no, txn_date, description="pago Sueldo"):
        return {
            "account_no": account_no,
            "txn_date": txn_date,
            "txn_code": "0139",
            "description": description,
        }

    assert run(
        "salary_deposit_check",
        holdings=[
            {"customer_id": customer, "payroll": customer % 2}
            for customer in (1, 2, 3, 4)
        ],
        accounts=[{}, {"customer_id": 2}, {"account_no": "3", "customer_id": 3}],
        account_txns=[
            make_deposit("1", NOVEMBER),
            make_deposit("01", JANUARY),
            make_deposit("3", DECEMBER),
            make_deposit("3", DECEMBER),
            make_deposit("3", "2023-10-31"),
            make_deposit("3", JANUARY, "PENSIÓN"),
        ],
    ) == {
        (1, True, 2, JANUARY, "confirmed"),
        (2, False, 2, JANUARY, "unflagged_salary"),
        (3, True, 1, DECEMBER, "flag_without_salary"),
        (4, False, 0, None, "none"),
    }


def test_activity_scale_bounds(run):
    payments = [
        {},
        {},
        {"customer_id": 2},
        {"customer_id": 2},
        {"customer_id": 3, "step": "RV", "category_code": "9"},
    ]
    assert run("activity_scale_bounds", debit_txns=payments, category_map=[{}]) == {
        (JANUARY, "payment_txns", -1, 1, 2, 2, 3),
        (JANUARY, "categories", 0, 1, 1, 2, 3),
    }


def test_tier_outlook(run):
    # Of four customers in the lowest tier, two stay, one moves up a tier and one churns.
    december_holdings = [
        {"customer_id": customer, "load_date": "2023-12-31"}
        for customer in (1, 2, 3, 4)
    ]
    result = run(
        "tier_outlook",
        holdings=[
            *december_holdings,
            {},
            {"customer_id": 2},
            {"customer_id": 3, **MEDIA},
        ],
    )
    assert len(result) == 65
    assert {row for row in result if row[0] <= 2 and row[2]} == {
        (0, "BAJA", 2),
        (0, "MEDIA", 1),
        (1, "BAJA", 1),
        (1, "MEDIA", 1.5),
        (1, "ABSENT", 0.5),
        (2, "BAJA", 0.5),
        (2, "MEDIA", 1.75),
        (2, "ABSENT", 0.75),
    }


def test_tier_review_sample(run):
    sampled_ids = sorted(
        range(75),
        key=lambda customer: hashlib.sha256(
            f"2024-01-01:{customer}".encode()
        ).hexdigest(),
    )[:50]
    holdings = [
        *({"customer_id": customer} for customer in range(75)),
        {"customer_id": 99, **MEDIA},
    ]
    assert run("tier_review_sample", holdings=holdings) == {
        *((customer, "BAJA", 0, 1.5) for customer in sampled_ids),
        (99, "MEDIA", 150, 1),
    }


def test_debt_capture_prospects(run):
    assert run(
        "debt_capture_prospects",
        holdings=[
            *({"customer_id": customer} for customer in range(103)),
            {"customer_id": 200, **MEDIA},
        ],
        market_debt=[{"customer_id": customer} for customer in (*range(103), 102, 200)],
        own_debt=[
            {"customer_id": 0, "amount": 1000},
            {"customer_id": 200, "amount": 25_000},
        ],
    ) == {
        ("BAJA", 1, 102, 200_000, 0),
        *(("BAJA", customer + 1, customer, 100_000, 0) for customer in range(1, 100)),
        ("MEDIA", 1, 200, 75_000, 0.25),
    }


def test_product_penetration_cube(run):
    result = run(
        "product_penetration_cube",
        holdings=[
            {},
            {"checking": 1},
            {"customer_id": 2},
            {"customer_id": 3},
            {"customer_id": 4, **MEDIA},
        ],
        income=[{"income": 499_999}, {"income": 500_000}, {"customer_id": 2}],
    )
    assert len(result) == 13 * 8
    assert {row[1:] for row in result if row[0] == "checking"} == {
        ("BAJA", "middle", 2, 1, 0.5),
        ("BAJA", "unknown", 1, 0, 0),
        ("MEDIA", "unknown", 1, 1, 1),
        ("BAJA", "ALL", 3, 1, 1 / 3),
        ("MEDIA", "ALL", 1, 1, 1),
        ("ALL", "middle", 2, 1, 0.5),
        ("ALL", "unknown", 2, 1, 0.5),
        ("ALL", "ALL", 4, 2, 0.5),
    }


def test_new_customer_cohorts(run):
    snapshots = [
        (1, "2023-11-30"),
        (2, "2023-11-29"),
        (2, "2023-11-30"),
        (1, "2024-01-30"),
        (3, "2024-01-30"),
    ]
    assert run(
        "new_customer_cohorts",
        holdings=[
            {"customer_id": customer, "load_date": day} for customer, day in snapshots
        ],
        debit_txns=[
            {"customer_id": 2},
            {"customer_id": 2},
            {"customer_id": 3, "step": "RV"},
            {"txn_date": DECEMBER},
        ],
    ) == {
        (NOVEMBER, NOVEMBER, 0, 2, 2, 0),
        (NOVEMBER, JANUARY, 2, 2, 1, 1),
        (JANUARY, JANUARY, 0, 1, 1, 0),
    }


def test_spend_rollup(run):
    assert run(
        "spend_rollup",
        category_map=[{}],
        debit_txns=[
            {},
            {"customer_id": 2, "step": "RV", "amount": 30},
            {"customer_id": None, "category_code": "9"},
        ],
        credit_txns=[{"txn_date": DECEMBER, "amount": None}],
    ) == {
        (3, JANUARY, "debit", "A", 70, 0, 2),
        (3, JANUARY, "debit", None, 100, 1, 0),
        (3, DECEMBER, "credit", "A", None, 1, 1),
        (2, JANUARY, "debit", None, 170, 1, 2),
        (2, DECEMBER, "credit", None, None, 1, 1),
        (1, JANUARY, None, None, 170, 1, 2),
        (1, DECEMBER, None, None, None, 1, 1),
        (0, None, None, None, 170, 2, 2),
    }


def test_customer_top_categories(run):
    amounts = {1: 100, 2: 200, 3: 200, 4: 400, 5: -50, 9: 999}
    assert run(
        "customer_top_categories",
        category_map=[
            {"category_code": code, "category": label}
            for code, label in enumerate("AbCDE", 1)
        ],
        credit_txns=[
            {"category_code": code, "amount": amount}
            for code, amount in amounts.items()
        ],
        debit_txns=[{"category_code": "4"}, {"txn_date": "2023-10-31", "amount": 999}],
    ) == {(1, 1, "D", 500, 0.5), (1, 2, "C", 200, 0.2), (1, 3, "b", 200, 0.2)}


def test_customer_channel_mix(run):
    assert run(
        "customer_channel_mix",
        debit_txns=[
            {"step": "RV", "txn_date": "2024-01-31"},
            {"customer_id": 2, "step": "RV"},
            {"customer_id": None},
        ],
        credit_txns=[{"amount": 40}],
        wallet_txns=[
            {"txn_date": "2024-01-29", "amount": None},
            {"txn_date": "2024-02-01"},
        ],
    ) == {(1, -100, 40, 0, 2, 2, "credit", 2), (2, -100, 0, 0, 0, 0, None, None)}


def test_heavy_hitter_accounts(run):
    account_numbers = [
        "7",
        "007",
        " 7",
        "7\t",
        *["00"] * 5,
        *map(str, range(100, 2091)),
        *["x"] * 50,
        None,
    ]
    result = run(
        "heavy_hitter_accounts",
        account_txns=[{"account_no": account_no} for account_no in account_numbers],
    )
    assert result == {("7", 4, 2000), ("0", 5, 2000)}
