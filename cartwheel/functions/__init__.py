"""Column functions: costing, date validation and text normalisation."""

from cartwheel.functions.cost import line_cost, line_cost_zero_as_null, wrap_int32, overflows_int32
from cartwheel.functions.dates import valid_day, date_kind

__all__ = ["line_cost", "line_cost_zero_as_null", "wrap_int32", "overflows_int32", "valid_day", "date_kind"]
