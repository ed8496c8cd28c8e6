"""Market value text -> numbers.

Values arrive as currency text such as ``$1.250.000``, ``$1,250,000`` or ``$975.00``.
Every policy here is built from ``try_cast`` and ``raise_error`` so the result does
not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed before reading an amount: the currency sign and both grouping marks.
MONEY_CHARS = "$,."

_DIGITS = r"^[0-9]+\z"
# Digits with an optional decimal point, for when the point is kept.
_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chars(c: Column | str, chars: str = MONEY_CHARS) -> Column:
    """Delete every occurrence of each character in ``chars``; NULL stays NULL."""
    return F.translate(_col(c), chars, "")


def _checked_amount(digits: Column, number: Column, original: Column, on_error: str, pattern: str = _DIGITS) -> Column:
    if on_error == "null":
        return F.when(digits.rlike(pattern), number)
    if on_error != "error":
        raise ValueError(f"on_error must be 'error' or 'null', not {on_error!r}")
    return (
        F.when(original.isNull(), F.lit(None).cast("double"))
        .when(digits.rlike(pattern), number)
        .otherwise(F.raise_error(F.concat(F.lit("unreadable market value: "), original)).cast("double"))
    )


def parse_money(c: Column | str, chars: str = MONEY_CHARS, on_error: str = "error") -> Column:
    """Amount as a double after deleting ``chars``: ``$975.00`` reads as 97500.

    Text that is empty or not all digits after the deletion raises (``on_error="error"``)
    or gives NULL (``on_error="null"``). NULL stays NULL.
    """
    original = _col(c)
    digits = strip_chars(original, chars)
    pattern = _DIGITS if "." in chars else _DECIMAL
    return _checked_amount(digits, digits.try_cast("double"), original, on_error, pattern)


def parse_money_decimal_aware(c: Column | str, on_error: str = "error") -> Column:
    """Amount as a double where a final ``.dd`` or ``,dd`` marks cents.

    After deleting ``$``, a trailing ``.`` or ``,`` followed by exactly two digits is the
    decimal point; every other ``.`` and ``,`` groups digits. ``$975.00`` reads as 975,
    ``$1.250.000`` and ``$1,250,000`` as 1250000.
    """
    original = _col(c)
    body = F.translate(original, "$", "")
    cents = F.regexp_extract(body, r"[.,]([0-9]{2})$", 1)
    has_cents = body.rlike(r"[.,][0-9]{2}$")
    whole = F.when(has_cents, F.regexp_replace(body, r"[.,][0-9]{2}$", "")).otherwise(body)
    whole_digits = F.translate(whole, ".,", "")
    text_number = F.when(has_cents, F.concat(whole_digits, F.lit("."), cents)).otherwise(whole_digits)
    number = text_number.try_cast("double")
    return _checked_amount(whole_digits, number, original, on_error)


def lenient_float(c: Column | str) -> Column:
    """32-bit float when the whole text is a plain decimal number, else NULL.

    Currency text such as ``$1.250.000`` gives NULL rather than an error.
    """
    text = _col(c)
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("float"))
