"""Column expressions shared by the reports."""

from deliverlens.functions.numeric import ratio, percent, money_sum, to_decimal
from deliverlens.functions.dates import day, iso_weekday, weekday_name

__all__ = ["ratio", "percent", "money_sum", "to_decimal", "day", "iso_weekday", "weekday_name"]
