"""Column expressions shared by the operators."""

from modelyard.functions.rates import RATE_NAMES, rate_columns, ratio

__all__ = ["RATE_NAMES", "rate_columns", "ratio"]
