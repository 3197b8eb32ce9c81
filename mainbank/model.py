"""Configuration for the primacy model: code lists, caps, weights and tiers.

Every setting has a default and can be overridden with ``Model.changed`` or a JSON file with the same structure.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any

from mainbank.periods import Calendar

# Product flag columns of the score table, in schema order.
PRODUCTS = (
    "credit_card",
    "transit_card",
    "card_autopay",
    "additional_card",
    "sight_account",
    "mortgage",
    "term_deposit",
    "savings",
    "mutual_funds",
    "checking",
    "payroll",
    "account_autopay",
    "insurance",
)

# Transaction codes that count as active account usage.
USAGE_CODES = (
    9,
    46,
    49,
    67,
    68,
    69,
    70,
    74,
    77,
    78,
    86,
    87,
    92,
    127,
    128,
    129,
    131,
    142,
    147,
    153,
    154,
    156,
    164,
    165,
    168,
    169,
    170,
    171,
    172,
    173,
    174,
    175,
    178,
    181,
    183,
    184,
    186,
    187,
    192,
    194,
    195,
    196,
    197,
    198,
    201,
    205,
    215,
    216,
    223,
    224,
    231,
    233,
    235,
    236,
    241,
    245,
    250,
    264,
    269,
    289,
    313,
    347,
    348,
    349,
    357,
    358,
    375,
    378,
    383,
    384,
    406,
    849,
    858,
    868,
    869,
    872,
    873,
    877,
    878,
    891,
    895,
    916,
    917,
    918,
    925,
    930,
    937,
    943,
    953,
    954,
    960,
    969,
    971,
)

# Description substrings that identify a deposit as salary, pension, fee, sick pay or advance.
SALARY_FRAGMENTS = (
    "EMUNERAC",
    "ENSION",
    "SUELDO",
    "HONORARIO",
    "LICENCIA",
    "ANTICIPO",
    "REVISIO",
)

# Credit card transaction types that count as spend: purchase, void, refund, voided refund and exchange.
CREDIT_TYPES = (
    "COMPRAS",
    "ANULACION DE COMPRAS",
    "DEVOLUCION DE DINERO",
    "ANULACION DEVOLUCION",
    "CAMBIO",
)

# Maps each of the corporate group's wallet shops to its spend category.
WALLET_CATEGORIES = (
    ("Velmora", "TIENDAS POR DEPARTAMENTO"),
    ("Tarnuvo", "MEJORAMIENTO HOGAR"),
    ("Quindal", "SUPERMERCADOS"),
    ("Viajes", "VIAJES"),
    ("Seguros", "SEGUROS"),
)


@dataclass(frozen=True)
class DebtRules:
    """Filters for debt records. Totals below ``minimum``, in the report's own unit, are treated as zero."""

    minimum: int = 10
    market_unit: int = 1000
    debtor_type: int = 1
    credit_type: int = 2
    bank_entity: str = "BANK"
    card_entity: str = "CARD"


@dataclass(frozen=True)
class AccountRules:
    """Filters for qualifying account movements, and the cap on the monthly transaction count."""

    usage_codes: tuple[int, ...] = USAGE_CODES
    deposit_code: int = 139
    salary_fragments: tuple[str, ...] = SALARY_FRAGMENTS
    not_reversed: str = "N"
    txns_cap: int = 20


@dataclass(frozen=True)
class PaymentRules:
    """Rules for identifying card and wallet payments and assigning their sign and category.

    ``override_merchant`` is a ``LIKE`` pattern for upper-cased merchant names. Every category code with a matching
    merchant is mapped to ``override_category``, including for other merchants that share the code.
    """

    debit_purchase: str = "OK"
    debit_reversal: str = "RV"
    credit_types: tuple[str, ...] = CREDIT_TYPES
    credit_purchase: str = "COMPRAS"
    credit_reversal_sign: str = "-"
    internal_merchants: tuple[int, ...] = tuple(range(90_000_001, 90_000_059))
    override_merchant: str = "ZURBEKO"
    override_category: str = "MEJORAMIENTO HOGAR"
    wallet_approved: str = "000"
    wallet_purchase: str = "0210"
    wallet_reversal: str = "0430"
    wallet_void: str = "5210"
    wallet_shops: tuple[str, ...] = ("001", "002", "003", "004", "005", "006", "007")
    wallet_categories: tuple[tuple[str, str], ...] = WALLET_CATEGORIES
    wallet_other_category: str = "OTROS"
    txns_cap: int = 12


@dataclass(frozen=True)
class IncomeRules:
    """Bounds for plausible monthly income, and the wallet share assigned when spend exceeds income."""

    lowest: int = 150_000
    highest: int = 15_000_000
    overspend_share: float = 1.0

    def __post_init__(self) -> None:
        if not 0 < self.lowest <= self.highest:
            raise ValueError("the income range must be positive and ordered")


@dataclass(frozen=True)
class ProductGroup:
    """Equally weighted products: ``points`` in the primacy score, ``holdings_points`` in the holdings score."""

    products: tuple[str, ...]
    points: float
    holdings_points: float

    def __post_init__(self) -> None:
        if unknown := set(self.products) - set(PRODUCTS):
            raise ValueError(f"unknown products: {', '.join(sorted(unknown))}")


@dataclass(frozen=True)
class ProductGroups:
    """Products grouped by their importance to the customer's relationship with the bank."""

    core: ProductGroup = ProductGroup(
        ("checking", "sight_account", "credit_card", "payroll"), 50, 130
    )
    secondary: ProductGroup = ProductGroup(
        (
            "term_deposit",
            "mutual_funds",
            "additional_card",
            "insurance",
            "account_autopay",
            "card_autopay",
            "mortgage",
        ),
        20,
        60,
    )
    minor: ProductGroup = ProductGroup(("transit_card", "savings"), 10, 30)

    def by_name(self) -> dict[str, ProductGroup]:
        return {field.name: getattr(self, field.name) for field in fields(self)}


@dataclass(frozen=True)
class Weights:
    """Weights of the behavioural features, as the points awarded for a feature value of 1."""

    debt_share: float = 0
    account_txns_norm: float = 0
    wallet_share: float = 0
    payment_txns_norm: float = 0
    categories_norm: float = 0


@dataclass(frozen=True)
class Tiers:
    """Primacy score tiers in ascending order. Upper bounds are inclusive."""

    bounds: tuple[float, ...] = (100, 250, 400)
    labels: tuple[str, ...] = ("BAJA", "MEDIA", "ALTA", "MUY ALTA")

    def __post_init__(self) -> None:
        if (
            not self.bounds
            or len(self.labels) != len(self.bounds) + 1
            or list(self.bounds) != sorted(self.bounds)
        ):
            raise ValueError(
                "tiers need ascending bounds and one more label than bounds"
            )


@dataclass(frozen=True)
class Model:
    """Complete scoring configuration. The overall score has its own weights and is not the sum of the other four."""

    calendar: Calendar = Calendar()
    debt: DebtRules = DebtRules()
    accounts: AccountRules = AccountRules()
    payments: PaymentRules = PaymentRules()
    income: IncomeRules = IncomeRules()
    products: ProductGroups = ProductGroups()
    debt_score: Weights = Weights(debt_share=1000)
    account_score: Weights = Weights(account_txns_norm=1000)
    payments_score: Weights = Weights(payment_txns_norm=200, categories_norm=400)
    primacy_score: Weights = Weights(
        debt_share=160,
        account_txns_norm=80,
        wallet_share=160,
        payment_txns_norm=80,
        categories_norm=160,
    )
    tiers: Tiers = Tiers()

    @property
    def version(self) -> str:
        """A hash of all settings, used to identify which model produced a score."""
        return hashlib.sha256(repr(self).encode()).hexdigest()

    def changed(self, overrides: Mapping[str, Any]) -> Model:
        """Return a copy with nested overrides applied, such as ``{"calendar": {"window_months": 6}}``."""
        return _apply_overrides(self, overrides)


DEFAULT_MODEL = Model()


def _apply_overrides(settings: Any, overrides: Mapping[str, Any]) -> Any:
    if not isinstance(overrides, Mapping):
        raise ValueError(
            f"{type(settings).__name__} is a group of settings and cannot be set to {overrides!r}"
        )
    if unknown := set(overrides) - {field.name for field in fields(settings)}:
        raise ValueError(
            f"{type(settings).__name__} has no setting {', '.join(sorted(unknown))}"
        )
    values = {}
    for name, value in overrides.items():
        current = getattr(settings, name)
        values[name] = (
            _apply_overrides(current, value)
            if is_dataclass(current)
            else _to_hashable(value)
        )
    return replace(settings, **values)


def _to_hashable(value: Any) -> Any:
    """Convert lists and mappings to tuples so that settings stay hashable."""
    if isinstance(value, Mapping):
        return tuple(value.items())
    if isinstance(value, list):
        return tuple(_to_hashable(item) for item in value)
    return value
