"""Column expressions used by the operators: periods, exact money and text parsing."""

from basket.functions.dates import as_date, in_period, month_start, period_start, purchase_date
from basket.functions.money import abc_class, round_money, xyz_class_exact

__all__ = [
    "abc_class",
    "as_date",
    "in_period",
    "month_start",
    "period_start",
    "purchase_date",
    "round_money",
    "xyz_class_exact",
]
