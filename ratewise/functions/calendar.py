"""Calendar expressions for the date dimension and request parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """The integer ``yyyymmdd`` of a date, computed rather than looked up."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7 (``dayofweek`` starts on Sunday)."""
    return (F.weekday(d) + 1).cast("int")


def is_weekend(d: Column) -> Column:
    return iso_weekday(d).isin(6, 7)


# Russian calendar names, lower-case nominative as a Russian-locale database
# prints them: months January to December, then days Monday to Sunday.
RU_MONTHS = ("январь", "февраль", "март", "апрель", "май", "июнь",
             "июль", "август", "сентябрь", "октябрь", "ноябрь", "декабрь")
RU_DAYS = ("понедельник", "вторник", "среда", "четверг", "пятница", "суббота", "воскресенье")


def month_name(d: Column, locale: str = "en") -> Column:
    """Full, unpadded month name: ``February`` in English, ``февраль`` in Russian."""
    if locale == "ru":
        return F.element_at(F.array(*[F.lit(m) for m in RU_MONTHS]), F.month(d))
    return F.date_format(d, "MMMM")


def day_name(d: Column, locale: str = "en") -> Column:
    """Full, unpadded day name: ``Thursday`` in English, ``четверг`` in Russian."""
    if locale == "ru":
        return F.element_at(F.array(*[F.lit(n) for n in RU_DAYS]), iso_weekday(d))
    return F.date_format(d, "EEEE")


def calendar_row(d: Column, locale: str = "en") -> list[Column]:
    """The ten columns of a date dimension row for date ``d``."""
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        month_name(d, locale).alias("month_name"),
        F.dayofmonth(d).cast("int").alias("day"),
        iso_weekday(d).alias("day_of_week"),
        day_name(d, locale).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    ]


def request_date(d: Column) -> Column:
    """The rate service's ``date_req`` parameter: ``dd/MM/yyyy``."""
    return F.date_format(d, "dd/MM/yyyy")
