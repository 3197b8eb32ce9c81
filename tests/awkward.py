"""Small synthetic source tables covering the feeds' edge cases: nulls, duplicates, inconsistent formats and a hot key."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from mainbank.periods import month_range
from mainbank.sources.schemas import HOLDINGS_FLAGS

_MONTHS = month_range(date(2023, 5, 1), date(2024, 2, 1))
_MERCHANTS = [
    (3, "Zurbeko"),
    (3, "zurbeko"),
    (11, "ZURBEKO"),
    (None, "Zurbeko"),
    (4, "Zurbeko "),
    (5, None),
]
_LINES = [
    "-- Uno dos\n",
    "-- UNO DOS\n",
    "-- \n",
    "--x\n",
    "-- Año  ñ $1 \\\n",
    "/*\n",
    "*/\n",
    "/*\r\n",
    "*/\r",
    " /*\n",
    "*/",
    "/* x */\n",
    "\n",
    "from lake.INCOME, holdings_old\n",
    "join éholdings income",
    "\u2028",
    "\x85",
    "\ufeff",
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every source table, keyed by table name."""
    rng = Random(seed)

    def pick(*values):
        return rng.choice(values)

    def random_customer_id():
        return 7 if rng.random() < 0.25 else rng.randint(-2, 40)

    def format_randomly(number):
        return pick(
            *["{}"] * 5, "00{}", " {} ", "{}\t", "{}.0", "{}.5", "T{}", ""
        ).format(number)

    def random_account_no():
        return format_randomly(pick(0, 5, 5, 10**28 + 1, 10**28 + 2, *range(100, 150)))

    def random_amount():
        return pick(
            0, 4, 6, "9.99", -20, 1000, 1000, 1100, "1100.01", 90_000, 2_500_000
        )

    def random_month():
        return pick(*_MONTHS).replace(day=pick(*[1] * 9, 15))

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def make_rows(num_rows, row_factory):
        rows = [
            {name: maybe_null(value) for name, value in row_factory().items()}
            for _ in range(num_rows)
        ]
        return rows + rng.choices(rows, k=num_rows // 10)

    def make_ledger_rows(num_rows, row_factory):
        rows_by_key = {}
        for row in make_rows(
            num_rows,
            lambda: {
                "txn_date": _MONTHS[0] + timedelta(rng.randrange(305)),
                **row_factory(),
            },
        ):
            base_time = datetime.combine(
                row["txn_date"] or _MONTHS[4], datetime.min.time()
            )
            key = (
                rng.randrange(num_rows * 3),
                base_time + timedelta(hours=pick(-30, 0, 6, 23, 96, 720, 721, 2000)),
            )
            rows_by_key[key] = {**row, "txn_id": key[0], "loaded_at": key[1]}
        return [
            *rows_by_key.values(),
            *rng.choices(list(rows_by_key.values()), k=num_rows // 10),
        ]

    def make_library_file(index):
        directory = "".join(
            rng.choices(
                ["a_b/", "bajas_1/", "Ñ x/", "a_b.sql/", ".oculto/"], k=rng.randrange(4)
            )
        )
        name = pick(
            f"q{index}.sql",
            f"_q {index}.sql",
            f".q{index}..sql",
            f"q{index}.SQL",
            "..sql",
            "README.md",
        )
        template = pick(["-- Uno dos\n", *["/*\n", "*/\n"] * 3, ""], [""] * 4, [])
        content = "".join(
            "".join(rng.choices(_LINES, k=rng.randrange(3))) + line for line in template
        )
        return {
            "path": directory + name,
            "content": content,
            "modified_at": pick(*_MONTHS[-3:]),
        }

    holdings_load_dates = [
        month + timedelta(days)
        for month in _MONTHS
        if month.month != 9
        for days in (0, 27)
    ]
    account_load_dates = [
        date(2023, 6, 1),
        date(2023, 9, 1),
        date(2023, 10, 2),
        date(2023, 12, 20),
        date(2024, 1, 2),
    ]
    return {
        "holdings": make_rows(
            1100,
            lambda: {
                "customer_id": random_customer_id(),
                "load_date": pick(*holdings_load_dates),
                **{flag: pick(*[0] * 9, 1, 1, 2, -1) for flag in HOLDINGS_FLAGS},
            },
        ),
        "accounts": make_rows(
            220,
            lambda: {
                "account_no": random_account_no(),
                "customer_id": random_customer_id(),
                "load_date": pick(*account_load_dates),
            },
        ),
        "market_debt": make_rows(
            400,
            lambda: {
                "customer_id": random_customer_id(),
                "month": random_month(),
                "debt_thousands": random_amount(),
            },
        ),
        "own_debt": make_rows(
            900,
            lambda: {
                "customer_id": random_customer_id(),
                "month": random_month(),
                "entity": pick("BANK", "BANK", "CARD", "card", "LEASING"),
                "debtor_type": pick(1, 1, 1, 2),
                "credit_type": pick(2, 2, 2, 3),
                "amount": random_amount(),
            },
        ),
        "income": make_rows(
            500,
            lambda: {
                "customer_id": random_customer_id(),
                "month": random_month(),
                "income": pick(
                    -1, 0, 150_000, 300_000, 500_000, 900_000, 1_500_000, 10**9
                ),
            },
        ),
        "account_txns": make_ledger_rows(
            2500,
            lambda: {
                "account_no": random_account_no(),
                "txn_code": format_randomly(pick(9, 971, 139, 139, 1390, 8)),
                "amount": random_amount(),
                "description": pick("giro", "Sueldo", "extension", "pensión", ""),
                "reversal": pick(*"NNNNNSn"),
            },
        ),
        "debit_txns": make_ledger_rows(
            1200,
            lambda: {
                "customer_id": random_customer_id(),
                "category_code": format_randomly(rng.randrange(12)),
                "amount": random_amount(),
                "step": pick("OK", "OK", "OK", "RV", "RV", "ok", "PE"),
            },
        ),
        "credit_txns": make_ledger_rows(
            1500,
            lambda: {
                "customer_id": random_customer_id(),
                "category_code": rng.randrange(12),
                "amount": pick(1000, 1100, random_amount()),
                "merchant_code": format_randomly(
                    pick(0, 0, 0, 0, 90000001, 90000058, 90000059)
                ),
                "sign": pick(*"++++-", "- "),
                "txn_type": pick(*["COMPRAS"] * 4, " COMPRAS\t", "CAMBIO  ", "Compras"),
            },
        ),
        "wallet_txns": make_ledger_rows(
            700,
            lambda: {
                "customer_id": random_customer_id(),
                "commerce_code": pick("001", "001", "007", "008", "1"),
                "amount": random_amount(),
                "commerce_name": pick("Velmora", "Tarnuvo", "VIAJES", "Seguros"),
                "response_code": pick("000", "000", "051"),
                "message_type": pick("0210", "0210", "0430", "5210", "0800"),
                "void_amount": format_randomly(20),
                "original_txn_id": rng.randrange(2100),
            },
        ),
        "category_map": make_rows(
            14,
            lambda: {
                "category_code": rng.randrange(10),
                "category": pick("OTROS", "otros", "OTROS ", "", "Ñ.`", "SEGUROS"),
            },
        ),
        "merchants": [
            {"category_code": code, "name": name} for code, name in _MERCHANTS
        ],
        "library_files": list(
            {file["path"]: file for file in map(make_library_file, range(400))}.values()
        ),
    }
