"""Column expressions: date parsing, rental measures, money sums and name folding.

All but the Unicode folding are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from starload.functions.dates import date_key, exact_date, month_start
from starload.functions.money import cents, money_sum
from starload.functions.text import fold_apostrophe_nfc, fold_location_name

__all__ = [
    "exact_date", "date_key", "month_start",
    
    "cents", "money_sum",
    "fold_location_name", "fold_apostrophe_nfc",
]
