"""Column functions: each takes and returns a Spark ``Column`` and stays inside codegen."""

from tidymart.functions.dates import (DATE_FORMATS, assemble_timestamp, is_bad_date,
                                      parse_mixed_date, parse_single_date)
from tidymart.functions.ids import is_integer_text, is_uuid
from tidymart.functions.phone import (UK_PHONE_PATTERN, is_uk_phone, normalise_phone,
                                      validate_uk_phone)
from tidymart.functions.retail import (availability_flag, currency_symbol, line_revenue,
                                       parse_price, percentage, round_money, sales_channel)
from tidymart.functions.text import (NULL_TOKENS, is_null_token, keep_numeric, nullify_token,
                                     strip_characters)
from tidymart.functions.weights import weight_class, weight_to_kg

__all__ = [
    "DATE_FORMATS", "NULL_TOKENS", "UK_PHONE_PATTERN", "assemble_timestamp",
    "availability_flag", "currency_symbol", "is_bad_date", "is_integer_text", "is_null_token",
    "is_uk_phone", "is_uuid", "keep_numeric", "line_revenue", "normalise_phone",
    "nullify_token", "parse_mixed_date", "parse_price", "parse_single_date", "percentage",
    "round_money", "sales_channel", "strip_characters", "validate_uk_phone", "weight_class",
    "weight_to_kg",
]
