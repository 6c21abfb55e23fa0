"""Alert message text.

The message is Russian, as the alert table's readers expect it: currency
code, change, difference in roubles and the day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed parts of the alert sentence, in reading order:
# "Курс <code> изменился на <ratio>% (<diff> руб.) за день <yyyy-MM-dd>"
MESSAGE_PREFIX = "Курс "
MESSAGE_CHANGED_BY = " изменился на "
MESSAGE_PERCENT_OPEN = "% ("
MESSAGE_ROUBLES_ON_DAY = " руб.) за день "


def alert_message(char_code: Column, ratio_text: Column, change_abs: Column, full_date: Column) -> Column:
    return F.concat(
        F.lit(MESSAGE_PREFIX), char_code, F.lit(MESSAGE_CHANGED_BY), ratio_text,
        F.lit(MESSAGE_PERCENT_OPEN), change_abs.cast("decimal(18,4)").cast("string"),
        F.lit(MESSAGE_ROUBLES_ON_DAY), F.date_format(full_date, "yyyy-MM-dd"),
    )


def ratio_as_written(ratio6: Column) -> Column:
    """The 6-decimal fraction printed as is (the message then says ``%``)."""
    return ratio6.cast("decimal(18,6)").cast("string")


def ratio_as_percent(ratio6: Column) -> Column:
    """The fraction times 100 with exactly 4 decimals."""
    return (ratio6.cast("decimal(18,6)") * 100).cast("decimal(18,4)").cast("string")
