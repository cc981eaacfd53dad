"""What the monthly ledger says about stock: shortages over time, cover, losses and transfers.

All take ledger rows with their flags, one per reporting facility (``org_unit``), product and
month. Windows run over one series, one product and month, or one district and product, on rows
that are already aggregated per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["org_unit", "product"]


def stockout_days(ledger: DataFrame) -> DataFrame:
    """Days out of stock so far, months with any, and the facility's position in its month.

    The facility with most days so far comes first; equal totals share a position and the next
    one follows after a gap. Months that a facility did not report add nothing.
    """
    so_far = Window.partitionBy(*SERIES).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (F.col("days_out") > 0) | (F.col("stockout") == 1)
    rows = ledger.select(*SERIES, "date", "days_out", F.sum(F.coalesce("days_out", F.lit(0.0))).over(so_far).alias("total_days"),
                         F.count_if(out).over(so_far).alias("months_out"))
    month = Window.partitionBy("product", "date").orderBy(F.round("total_days", 6).desc())
    return rows.withColumn("position", F.rank().over(month))


def stock_cover(ledger: DataFrame) -> DataFrame:
    """How many days each facility's latest stock lasts at its use of the last three months.

    Use is counted per day in stock. Months without a report are left out, not counted as no use.
    """
    latest = (ledger.filter("closing is not null").groupBy(*SERIES)
              .agg(F.max("date").alias("date"), F.max_by("closing", "date").alias("closing")))
    days = F.dayofmonth(F.last_day("_month")).cast("double")
    in_stock = F.greatest(F.lit(0.0), F.least(days, days - F.coalesce("days_out", F.lit(0.0))))
    recent = ledger.select(*SERIES, F.col("date").alias("_month"), "dispensed", "days_out").filter("dispensed is not null")
    near = (F.col("_month") <= F.col("date")) & (F.col("_month") >= F.add_months("date", -2))
    sums = (latest.join(recent, SERIES, "left").groupBy(*SERIES, "date", "closing")
            .agg(F.coalesce(F.sum(F.when(near, F.col("dispensed"))), F.lit(0.0)).alias("used"),
                 F.coalesce(F.sum(F.when(near, in_stock)), F.lit(0.0)).alias("days_in_stock")))
    rows = sums.withColumn("daily_use", F.when(F.col("days_in_stock") != 0, F.col("used") / F.col("days_in_stock")))
    left = F.when(F.col("daily_use") > 0, F.greatest("closing", F.lit(0.0)) / F.col("daily_use"))
    return rows.withColumn("days_left", left)


def unexplained_stock(ledger: DataFrame) -> DataFrame:
    """Stock that a facility's books lose or gain without a reason, per facility and product.

    Within a month, the closing balance should follow from the other entries; between months, the
    opening balance should be the closing one of the calendar month before.
    """
    series = Window.partitionBy(*SERIES).orderBy("date")
    follows = F.lag("date").over(series) == F.add_months("date", -1)
    within = F.round(F.col("closing") - (F.col("opening") + F.col("received") - F.col("dispensed") + F.col("adjusted")), 6)
    between = F.round(F.col("opening") - F.when(follows, F.lag("closing").over(series)), 6)
    rows = ledger.select(*SERIES, "date", within.alias("within"), between.alias("between"))
    size = lambda c, sign: F.greatest(F.lit(0.0), F.coalesce(sign * F.col(c), F.lit(0.0)))
    rows = rows.withColumns({"lost": size("within", -1) + size("between", -1), "gained": size("within", 1) + size("between", 1)})
    # of months that lost as much, the earliest
    worst = F.max_by("date", F.when(F.col("lost") > 0, F.struct(F.round("lost", 6), -F.unix_date("date"))))
    return rows.groupBy(*SERIES).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("within") != 0).alias("n_within"), F.count_if(F.col("between") != 0).alias("n_between"),
        F.sum("lost").alias("vanished"), F.sum("gained").alias("appeared"), worst.alias("worst_date"))


def stock_and_need(ledger: DataFrame, clean: DataFrame, units: DataFrame) -> DataFrame:
    """Stock and expected need in the ledger's latest month: ``date``, ``district``, ``product``,
    ``org_unit``, ``stock`` and ``need``.

    Facilities take part whose row of that month balances. Need is the mean quantity dispensed in
    the series' last three clean rows; series without one, and facilities missing from the
    register, are left out.
    """
    month = ledger.agg(F.max("date")).first()[0]
    now = ledger.filter((F.col("date") == F.lit(month).cast("date")) & (F.col("balance") == 0))
    newest = Window.partitionBy(*SERIES).orderBy(F.desc("date"))
    need = (clean.filter("dispensed is not null").withColumn("_age", F.row_number().over(newest)).filter("_age <= 3")
            .groupBy(*SERIES).agg(F.avg("dispensed").alias("need")))
    district = units.select(F.col("org_unit_id").alias("org_unit"), F.col("parent_name").alias("district")).dropDuplicates(["org_unit"])
    return (now.join(need, SERIES).join(district, "org_unit")
            .select("date", "district", "product", "org_unit", F.greatest("closing", F.lit(0.0)).alias("stock"), "need"))


def transfers(stock: DataFrame, least: float = 1e-9) -> DataFrame:
    """Transfers from facilities with more stock than they need to those with less, in one district.

    Line up all surpluses of a district and product end to end, and all shortages likewise. Each
    stretch between two neighbouring ends lies in one surplus and one shortage: that is a
    transfer. The line stops where the smaller side ends, so a facility never gives more than its
    surplus or gets more than it lacks, and there are fewer transfers than facilities.
    """
    place = ["date", "district", "product"]
    line = Window.partitionBy(*place, "gives").orderBy("org_unit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = (stock.withColumn("_more", F.col("stock") - F.col("need")).filter("_more <> 0")
             .select(*place, "org_unit", (F.col("_more") > 0).alias("gives"), F.abs("_more").alias("_amount")))
    ends = sides.withColumn("_end", F.sum("_amount").over(line))
    whole = Window.partitionBy(*place)
    side_total = lambda gives: F.coalesce(F.max(F.when(F.col("gives") == gives, F.col("_end"))).over(whole), F.lit(0.0))
    ends = ends.withColumn("_end", F.least(F.col("_end"), side_total(True), side_total(False)))
    ordered = Window.partitionBy(*place).orderBy("_end", "gives", "org_unit")
    rest = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # an end is reached by the first facility of each side whose own end is not before it
    unit = lambda gives: F.first(F.when(F.col("gives") == gives, F.col("org_unit")), ignorenulls=True).over(rest)
    return (ends.select(*place, unit(True).alias("from_org_unit"), unit(False).alias("to_org_unit"),
                        (F.col("_end") - F.lag("_end", 1, 0.0).over(ordered)).alias("quantity"))
            .filter(F.col("quantity") > least))
