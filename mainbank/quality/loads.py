"""Completeness checks for snapshot and monthly report loads. A period close does not reject incomplete loads."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from mainbank.operators.combine import union_by_name
from mainbank.sources import Sources
from mainbank.sources.schemas import DATE_COLUMN, MONTHLY_REPORTS, SNAPSHOTS

MAX_DROPPED_SHARE = 0.1


def audit_loads(
    sources: Sources, max_dropped_share: float = MAX_DROPPED_SHARE
) -> DataFrame:
    """Count distinct ``customers`` per source and load, and those ``added`` and ``dropped`` since the previous load.

    ``skipped`` counts dropped customers who reappear in the next load. A load is ``incomplete`` if it drops more than
    ``max_dropped_share`` of the previous load's customers. Counts are null when the previous or next load they depend
    on does not exist. Rows with a null customer or date, and report rows not dated the first of the month, are ignored.
    """
    if not 0 <= max_dropped_share <= 1:
        raise ValueError("max_dropped_share must be from 0 to 1")
    next_seen_entry = when(isnotnull("next_seen"), struct("next_seen", "customers"))
    loads = (
        _count_by_next_seen_date(sources)
        .groupBy("source", "load_date")
        .agg(
            F.sum("customers").alias("customers"),
            map_from_entries(collect_list(next_seen_entry)).alias("next_seen_on"),
        )
    )
    load_window = Window.partitionBy("source").orderBy("load_date")
    prev_count, next_seen_on = (
        lag(name).over(load_window) for name in ("customers", "next_seen_on")
    )
    next_load = lead("load_date").over(load_window)
    retained_count = zeroifnull(next_seen_on[col("load_date")])
    exceeds_drop_threshold = prev_count - retained_count > prev_count * lit(
        Decimal(str(max_dropped_share))
    )
    return loads.select(
        "source",
        "load_date",
        "customers",
        when(prev_count.isNotNull(), col("customers") - retained_count).alias("added"),
        (prev_count - retained_count).alias("dropped"),
        when(
            prev_count.isNotNull() & next_load.isNotNull(),
            zeroifnull(next_seen_on[next_load]),
        ).alias("skipped"),
        coalesce(exceeds_drop_threshold, lit(False)).alias("incomplete"),
    )


def _count_by_next_seen_date(sources: Sources) -> DataFrame:
    """Count each load's ``customers`` by ``next_seen`` date, which is null for those who never reappear.

    Avoids a self-join between loads by collecting each customer's load dates, at most one per calendar day, in a
    single shuffle.
    """

    def select_customer_loads(source: str) -> DataFrame:
        df = sources[source].selectExpr(
            f"'{source}' AS source",
            "customer_id",
            f"{DATE_COLUMN[source]} AS load_date",
        )
        return df.filter("day(load_date) = 1") if source in MONTHLY_REPORTS else df

    return (
        union_by_name(map(select_customer_loads, (*SNAPSHOTS, *MONTHLY_REPORTS)))
        .filter("customer_id IS NOT NULL AND load_date IS NOT NULL")
        .groupBy("source", "customer_id")
        .agg(sort_array(collect_set("load_date")).alias("dates"))
        .select("source", "dates", posexplode("dates").alias("position", "load_date"))
        .groupBy("source", "load_date", expr("get(dates, position + 1) AS next_seen"))
        .agg(count("*").alias("customers"))
    )
