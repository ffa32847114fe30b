"""How good demand forecasts would have been at earlier dates.

All dates are judged in one pass over the order lines: a line counts for each
date whose history or scored days hold its ship day, and lines are summed per
date, part and weekday before anything is joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partstock.functions.calendar import as_date, horizon, is_firm, ship_day
from partstock.plans.inventory import FORECAST_HISTORY_DAYS, placed_by
from partstock.plans.loads import order_lines, product_load

DATES = ("2025-01-01", "2025-02-01", "2025-03-01", "2025-04-01", "2025-05-01")
TODAY = "2025-06-16"


def _weekdays(first: dt.date, last: dt.date) -> list[int]:
    """How many Sundays, Mondays, ... lie between two days, both included."""
    days = [(first + dt.timedelta(days=i)).isoweekday() % 7 for i in range((last - first).days + 1)]
    return [days.count(w) for w in range(7)]


def backtest(
    products: DataFrame,
    orders: DataFrame,
    dates: tuple[dt.date | str, ...] = DATES,
    today: dt.date | str = TODAY,
    history_days: int = FORECAST_HISTORY_DAYS,
) -> DataFrame:
    """Forecast and actual firm demand per date and master part.

    A forecast is scored on the days of its horizon that lie after its date and
    before ``today``.  ``known`` is the demand already ordered by the date,
    ``expected`` what order history led to expect, and ``actual`` what all orders
    of now say.  Parts without demand have zeros, as has a date without scored days.
    """
    one_day, periods = dt.timedelta(days=1), []
    for date in sorted({as_date(d) for d in dates}):
        start, end = horizon(date)
        first, last = date + one_day, min(end, as_date(today) - one_day)
        learned = start - dt.timedelta(days=history_days)
        # Each unit of demand on a weekday of the history stands for this much in the scored days.
        shares = [s / n if n else 0.0 for s, n in zip(_weekdays(first, last), _weekdays(learned, start - one_day))]
        periods.append(F.struct(
            F.lit(date).alias("as_of"), F.lit(learned).alias("learned"), F.lit(start).alias("start"), F.lit(first).alias("first"),
            F.lit(last).alias("last"), F.array(*[F.lit(float(s)) for s in shares]).alias("shares")))
    periods = F.array(*periods)

    scored = F.col("day").between(F.col("first"), F.col("last"))
    history = (F.col("day") >= F.col("learned")) & (F.col("day") < F.col("start"))
    total = lambda rows: F.sum(F.when(rows, F.col("qty")).otherwise(0))
    sums = (
        orders.filter(is_firm(F.col("status")))
        .select("part_no", "order_date", ship_day(F.col("actual_ship_date"), F.col("estimated_ship_date")).alias("day"),
                F.coalesce("qty", F.lit(0)).cast("long").alias("qty"), F.inline(periods))
        .filter(scored | history)
        .groupBy("as_of", "part_no", F.element_at("shares", F.dayofweek("day")).alias("share"))
        .agg(total(scored & placed_by(F.col("as_of"))).alias("known"), total(history & placed_by(F.col("as_of"))).alias("learned"),
             total(scored).alias("actual"))
        .groupBy("as_of", "part_no")
        .agg(F.sum("known").alias("known"), F.sum(F.col("learned") * F.col("share")).alias("expected"), F.sum("actual").alias("actual"))
    )
    every = products.select("part_no", F.inline(periods)).select("as_of", "part_no")
    return every.join(sums, ["as_of", "part_no"], "left").select(
        "as_of", "part_no", *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in (("known", "long"), ("expected", "double"), ("actual", "long"))])


def forecast_backtest(
    spark: SparkSession, tables_dir: str, dates: tuple[dt.date | str, ...] = DATES, today: dt.date | str = TODAY
) -> DataFrame:
    """How close the demand forecasts of earlier dates came to the firm demand that followed."""
    return backtest(product_load(spark, tables_dir), order_lines(spark, tables_dir), dates, today)
