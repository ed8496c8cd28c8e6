"""Column -> Column building blocks: text repair, money parsing and scoring."""

from scoutlake.functions.text import utf8_text, latin1_fallback_text, is_clean_name, utc_date, path_day
from scoutlake.functions.money import strip_chars, parse_money, parse_money_decimal_aware, lenient_float
from scoutlake.functions.scoring import weighted_sum, ratio

__all__ = [
    "utf8_text", "latin1_fallback_text", "is_clean_name", "utc_date", "path_day",
    "strip_chars", "parse_money", "parse_money_decimal_aware", "lenient_float",
    "weighted_sum", "ratio",
]
