"""Repairs of unit prices that were recorded in BRL instead of USD.

A repair multiplies ``total_price`` of the selected fact rows by a rate,
without rounding; every other row and column is unchanged. Rows are
selected by order date or by order id. The rate is either fixed or, per
row, the effective BRL->USD rate of its order date: among non-NULL rates
the latest ``rate_date`` on or before the date, and of that day's fetches
the latest (a later fetch corrects an earlier one).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.functions.money import MONEY_DECIMAL, line_revenue
from shoplane.functions.time import month_start
from shoplane.operators.joins import fits_broadcast
from shoplane.schemas import FACT_COLUMNS

# Conversion rate of the original BRL->USD repair requests.
DEFAULT_BRL_USD_RATE = 0.1771155684


def convert_price_by_date(facts: DataFrame, dates: list[dt.date], rate: float) -> DataFrame:
    hit = F.col("order_created_date").isin(list(dates))
    return facts.withColumn(
        "total_price",
        F.when(F.coalesce(hit, F.lit(False)), F.col("total_price") * F.lit(rate)).otherwise(
            F.col("total_price")
        ),
    )


def convert_price_by_id(facts: DataFrame, order_ids: list[int], rate: float) -> DataFrame:
    hit = F.col("order_id").isin(list(order_ids))
    return facts.withColumn(
        "total_price",
        F.when(F.coalesce(hit, F.lit(False)), F.col("total_price") * F.lit(rate)).otherwise(
            F.col("total_price")
        ),
    )


def daily_rates(fx: DataFrame, base: str = "BRL", quote: str = "USD") -> DataFrame:
    """One corrected rate per rate_date: the last fetch of the day with a rate."""
    rows = fx.where(
        (F.col("base_ccy") == base) & (F.col("quote_ccy") == quote) & F.col("rate").isNotNull()
    )
    return rows.groupBy("rate_date").agg(F.max_by("rate", "fetched_at").alias("rate"))


def rates_by_day(fx: DataFrame, base: str = "BRL", quote: str = "USD") -> DataFrame:
    """The effective rate of every calendar day from the first rate to the last.

    The calendar bounds the table, not the order volume.
    """
    next_rate = F.lead("rate_date").over(Window.partitionBy(F.lit(1)).orderBy("rate_date"))
    ranges = daily_rates(fx, base, quote).where("rate_date IS NOT NULL").withColumn(
        "until", F.coalesce(F.date_sub(next_rate, 1), "rate_date")
    )
    return ranges.select(F.explode(F.sequence("rate_date", "until")).alias("rate_day"), F.col("rate").alias("fx_rate"))


def with_effective_rate(
    facts: DataFrame, fx: DataFrame, date_col: str = "order_created_date", name: str = "fx_rate"
) -> DataFrame:
    """Attach the effective BRL->USD rate of each row's date (NULL if none).

    Dates after the last rate use that one.
    """
    last = F.lit(daily_rates(fx).agg(F.max("rate_date")).first()[0]).cast("date")
    rates = rates_by_day(fx).withColumnRenamed("fx_rate", name)
    if fits_broadcast(rates):
        rates = F.broadcast(rates)
    day = F.when(F.col(date_col) > last, last).otherwise(F.col(date_col))
    return facts.join(rates, day == F.col("rate_day"), "left").drop("rate_day")


def convert_price_by_rate_table(
    facts: DataFrame, fx: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Multiply prices dated in [start, end] by their day's effective rate.

    A selected row without a rate makes the job fail, so nothing is written.
    """
    selected = F.coalesce(F.col("order_created_date").between(F.lit(start), F.lit(end)), F.lit(False))
    with_rate = with_effective_rate(facts, fx)
    factor = F.when(
        selected,
        F.when(F.col("fx_rate").isNotNull(), F.col("fx_rate")).otherwise(
            F.raise_error(F.lit("no BRL->USD rate on or before a selected order date"))
        ),
    )
    return with_rate.select(
        *[
            (F.when(selected, F.col("total_price") * factor).otherwise(F.col("total_price"))).alias(c)
            if c == "total_price"
            else F.col(c)
            for c in FACT_COLUMNS
        ]
    )


def distinct_fixes(fixes: DataFrame) -> DataFrame:
    """One row per fix_id; repeated deliveries of a request are identical."""
    return fixes.dropDuplicates(["fix_id"])


def fix_selectors(fixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(date selectors, order selectors) of the fix requests.

    Each selector row: fix_id, requested_at, fixed rate (NULL = look up),
    and the selected order date or order id.
    """
    base = distinct_fixes(fixes)
    by_date = base.where(F.col("scope") == "dates").select(
        "fix_id", "requested_at", F.col("rate").alias("fix_rate"),
        F.explode("order_dates").alias("sel_date"),
    ).where(F.col("sel_date").isNotNull()).dropDuplicates(["fix_id", "sel_date"])
    by_id = base.where(F.col("scope") == "orders").select(
        "fix_id", "requested_at", F.col("rate").alias("fix_rate"),
        F.explode("order_ids").alias("sel_order_id"),
    ).where(F.col("sel_order_id").isNotNull()).dropDuplicates(["fix_id", "sel_order_id"])
    return by_date, by_id


def _maybe_broadcast(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def selected_rows(facts: DataFrame, fixes: DataFrame, fx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split facts into the rows that no fix selects, and the selected ones.

    Each distinct selected row comes once, with its number (``_mult``) and the fixes that
    select it, in request order (``_steps``: requested_at, fix_id, factor). So the sequential
    application needs no row identifier, and each group is one fact row, never a hot key.
    """
    by_date, by_id = fix_selectors(fixes)
    date_keys = _maybe_broadcast(by_date.select(F.col("sel_date").alias("_d")).distinct())
    id_keys = _maybe_broadcast(by_id.select(F.col("sel_order_id").alias("_o")).distinct())
    flagged = (
        facts.join(date_keys, F.col("order_created_date") == F.col("_d"), "left")
        .join(id_keys, F.col("order_id") == F.col("_o"), "left")
        .withColumn("_hit", F.col("_d").isNotNull() | F.col("_o").isNotNull())
        .drop("_d", "_o")
    )
    row_cols = facts.columns
    untouched = flagged.where(~F.col("_hit")).select(*row_cols)
    selected = (
        flagged.where(F.col("_hit"))
        .groupBy(*row_cols)
        .agg(F.count(F.lit(1)).alias("_mult"))
    )
    date_pairs = selected.join(
        _maybe_broadcast(by_date), F.col("order_created_date") == F.col("sel_date"), "inner"
    ).drop("sel_date")
    id_pairs = selected.join(
        _maybe_broadcast(by_id), F.col("order_id") == F.col("sel_order_id"), "inner"
    ).drop("sel_order_id")
    pairs = with_effective_rate(date_pairs.unionByName(id_pairs), fx, name="_eff")
    factor = F.coalesce("fix_rate", "_eff", F.lit(1.0))  # without any rate the price stays
    steps = F.sort_array(F.collect_list(F.struct("requested_at", "fix_id", factor.alias("factor"))))
    return untouched, pairs.groupBy(*row_cols, "_mult").agg(steps.alias("_steps"))


def price_after(steps: Column | str, price: str = "total_price") -> Column:
    """A price multiplied by the factors of some steps, one after the other."""
    return F.aggregate(steps, F.col(price), lambda so_far, step: so_far * step["factor"])


def _repeat(df: DataFrame) -> DataFrame:
    """Expand each distinct row back to its multiplicity."""
    return df.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col("_mult").cast("int")))).drop("_rep")


def repaired(selected: DataFrame) -> DataFrame:
    """Selected rows after all their fixes, as often as they occur.

    Rows that keep a record of their repairs (``price_before_fixes`` and ``price_fixes``)
    get these fixes added to it.
    """
    new = {"total_price": price_after("_steps")}
    if "price_fixes" in selected.columns:
        steps = F.transform("_steps", lambda step: F.struct(step["fix_id"].alias("fix_id"), step["factor"].alias("factor")))
        new["price_before_fixes"] = F.when(F.col("price_fixes").isNull(), F.col("total_price")).otherwise(F.col("price_before_fixes"))
        new["price_fixes"] = F.when(F.col("price_fixes").isNull(), steps).otherwise(F.concat("price_fixes", steps))
    return _repeat(selected.select(*[new.get(c, F.col(c)).alias(c) for c in selected.columns])).drop("_mult", "_steps")


def without_fixes(facts: DataFrame, fix_ids: list[str]) -> DataFrame:
    """Fact rows with their record of repairs, as if some fixes had never been made."""
    left = F.filter("price_fixes", lambda f: ~f["fix_id"].isin(fix_ids))
    hit = selected_by(fix_ids)
    new = {
        "total_price": price_after(left, "price_before_fixes"),
        "price_before_fixes": F.when(F.size(left) > 0, F.col("price_before_fixes")),
        "price_fixes": F.when(F.size(left) > 0, left),
    }
    return facts.select(*[F.when(hit, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in facts.columns])


def selected_by(fix_ids: list[str]) -> Column:
    """Whether one of the fixes changed the row, by its own record."""
    return F.coalesce(F.exists("price_fixes", lambda f: f["fix_id"].isin(fix_ids)), F.lit(False))


def apply_price_fixes(facts: DataFrame, fixes: DataFrame, fx: DataFrame) -> DataFrame:
    """All fact rows after every distinct fix request is applied once.

    Columns are those of ``facts``.
    """
    untouched, selected = selected_rows(facts, fixes, fx)
    return untouched.unionByName(repaired(selected))


def audit_rows(selected: DataFrame) -> DataFrame:
    """One row per fix and fact row it changes, with the price before and after."""
    steps = _repeat(selected).select("*", F.posexplode("_steps").alias("_place", "_step"))
    before = price_after(F.slice("_steps", F.lit(1), F.col("_place")))
    return steps.select(
        F.col("_step.fix_id").alias("fix_id"), "order_id", "product_id", "order_created_date", "quantity",
        before.alias("old_price"), (before * F.col("_step.factor")).alias("new_price"),
    )


def audit_price_fixes(facts: DataFrame, fixes: DataFrame, fx: DataFrame) -> DataFrame:
    return audit_rows(selected_rows(facts, fixes, fx)[1])


def revenue_before_and_after(facts: DataFrame, fixes: DataFrame, fx: DataFrame) -> DataFrame:
    """Per product and order month: repaired lines, and revenue before and after the repairs.

    Equal fact rows stay one row with their number, so no copies are made.
    """
    untouched, selected = selected_rows(facts, fixes, fx)
    lines = untouched.select(
        "product_id", "order_created_date", F.lit(0).cast("long").alias("n"), line_revenue().alias("before"), line_revenue().alias("after")
    ).unionByName(
        selected.withColumn("new_price", price_after("_steps")).select(
            "product_id",
            "order_created_date",
            F.col("_mult").alias("n"),
            (line_revenue() * F.col("_mult")).alias("before"),
            (line_revenue(unit_price="new_price") * F.col("_mult")).alias("after"),
        )
    )
    return lines.groupBy("product_id", month_start("order_created_date").alias("month")).agg(
        F.sum("n").alias("n_repaired_lines"),
        F.sum(F.col("before").cast(MONEY_DECIMAL)).alias("reported"),
        F.sum(F.col("after").cast(MONEY_DECIMAL)).alias("restated"),
    )


def propose_price_fixes(lines: DataFrame, times: float = 3.0) -> DataFrame:
    """Order dates and orders whose unit prices look recorded in BRL.

    lines: fact rows with ``catalog_price``, the product's catalog price when the line
    landed. A line is suspect if its price is more than ``times`` that. A date is
    proposed if all its lines with a positive catalog price are suspect and belong to
    two orders at least; suspect lines of other dates are proposed by order.

    Columns: scope, order_date, order_id, n_lines and n_suspect_lines.
    """
    comparable = F.coalesce(F.col("catalog_price") > 0, F.lit(False))
    suspect = comparable & F.coalesce(F.col("total_price") > times * F.col("catalog_price"), F.lit(False))
    per = lines.groupBy(F.col("order_created_date").alias("order_date"), "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(comparable).alias("comparable"), F.count_if(suspect).alias("suspect")
    )
    sums = [F.sum("lines").alias("n_lines"), F.sum("suspect").alias("n_suspect_lines")]
    # An order id is on one row per date here, so counting rows counts distinct ids.
    orders = F.count_if((F.col("comparable") > 0) & F.col("order_id").isNotNull())
    dates = (
        per.where("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(*sums, F.sum("comparable").alias("comparable"), orders.alias("orders"))
        .where("n_suspect_lines = comparable AND orders >= 2")
        .select("order_date", "n_lines", "n_suspect_lines")
    )
    left = per.join(dates.select("order_date", F.lit(True).alias("proposed")), "order_date", "left")
    by_order = left.groupBy("order_id").agg(*sums, F.max((F.col("suspect") > 0) & F.col("proposed").isNull()).alias("open")).where("open")
    columns = ["scope", "order_date", "order_id", "n_lines", "n_suspect_lines"]
    return (
        dates.withColumns({"scope": F.lit("dates"), "order_id": F.lit(None).cast("long")})
        .select(*columns)
        .union(by_order.withColumns({"scope": F.lit("orders"), "order_date": F.lit(None).cast("date")}).select(*columns))
    )
