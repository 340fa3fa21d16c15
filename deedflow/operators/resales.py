"""What properties gained between one sale and the next.

Sales of one address are first reduced to one row per day, so however many
sales a property has, its days in order are no more than the calendar holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROPERTY = ["city", "district", "address"]


def resale_gains(sales: DataFrame) -> DataFrame:
    """Each sale with the property's previous one: the latest before its day,
    of several that day the one with the greatest serial number.

    Sales without a city, district, address, date or positive total price take
    no part; the first sales of a property have no row."""
    known = F.col("total_price_NTD") > 0
    for name in [*PROPERTY, "date"]:
        known &= F.col(name).isNotNull()
    sold = sales.where(known).select("serial_num", *PROPERTY, "date", "total_price_NTD")
    days = sold.groupBy(*PROPERTY, "date").agg(F.max(F.struct("serial_num", "date", "total_price_NTD")).alias("last"))
    before = F.lag("last").over(Window.partitionBy(*PROPERTY).orderBy("date"))
    resold = days.select(*PROPERTY, "date", before.alias("previous")).where("previous is not null")
    return sold.join(resold, [*PROPERTY, "date"]).select(
        "serial_num",
        F.col("previous.serial_num").alias("prev_serial_num"),
        F.col("previous.date").alias("prev_date"),
        F.datediff("date", "previous.date").alias("held_days"),
        (F.col("total_price_NTD") / F.col("previous.total_price_NTD")).alias("price_ratio"),
    )
