"""Tests for the scoring calendar and model settings."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from mainbank.model import DEFAULT_MODEL
from mainbank.periods import Calendar, Span, merge_spans, month_range, shift_month
from tests.support import DECEMBER, JANUARY, NOVEMBER

days = st.dates(date(2020, 1, 1), date(2025, 12, 31))


def test_period_is_due_only_on_its_close_day():
    calendar = Calendar()
    assert calendar.due_periods(date(2024, 2, 3), date(2024, 2, 3)) == []
    assert calendar.due_periods(date(2024, 1, 4), date(2024, 2, 4)) == [
        DECEMBER,
        JANUARY,
    ]
    assert calendar.due_periods(date(2024, 1, 5), date(2024, 3, 3)) == [JANUARY]


def test_span_returns_source_specific_date_range():
    get_span = Calendar().span
    assert get_span("holdings", JANUARY) == (JANUARY, date(2024, 1, 31))
    assert get_span("accounts", JANUARY) == (date(2023, 11, 2), JANUARY)
    assert (
        get_span("own_debt", JANUARY)
        == get_span("market_debt", JANUARY)
        == (DECEMBER, DECEMBER)
    )
    assert get_span("income", JANUARY) == (JANUARY, JANUARY)
    assert get_span("wallet_txns", JANUARY) == (NOVEMBER, date(2024, 1, 31))
    with pytest.raises(ValueError, match="first day"):
        get_span("income", date(2024, 1, 2))


@given(days, st.integers(0, 40))
def test_month_range_has_every_month_once(start_date, month_offset):
    months = month_range(start_date, shift_month(start_date, month_offset))
    assert len(set(months)) == month_offset + 1
    assert all(month.day == 1 for month in months)


@given(st.lists(st.tuples(days, st.integers(0, 400)), max_size=6), days)
def test_merged_spans_cover_same_dates_without_overlap(span_specs, day):
    spans = [
        Span(start_date, start_date + timedelta(length))
        for start_date, length in span_specs
    ]
    assert sum(span.holds(day) for span in merge_spans(spans)) == any(
        span.holds(day) for span in spans
    )


def test_overrides_update_nested_settings_and_preserve_other_defaults():
    model = DEFAULT_MODEL.changed(
        {
            "accounts": {"usage_codes": [1, 2]},
            "payments": {"wallet_categories": {"Shop": "FOOD"}},
            "products": {"core": {"points": 70}},
        }
    )
    assert model.accounts.usage_codes == (1, 2)
    assert model.payments.wallet_categories == (("Shop", "FOOD"),)
    assert (model.products.core.points, model.products.core.holdings_points) == (
        70,
        130,
    )
    assert len({model, DEFAULT_MODEL, DEFAULT_MODEL.changed({})}) == 2


@pytest.mark.parametrize(
    "changes",
    [
        {"weights": {}},
        {"debt": {"lag": 2}},
        {"debt": 2},
        {"tiers": {"bounds": [100, 250]}},
        {"tiers": {"bounds": [400, 250, 100]}},
        {"calendar": {"close_day": 31}},
        {"calendar": {"window_months": 0}},
        {"income": {"lowest": 0}},
        {"products": {"minor": {"products": ["yacht"]}}},
    ],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        DEFAULT_MODEL.changed(changes)
