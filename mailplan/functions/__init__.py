"""Column expressions: parsing, normalisation and labelling rules.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from mailplan.functions.text import (
    strip_ws, name_key, parse_number_text, parse_money, parse_count,
    parse_offer_date, parse_log_date, bad_offer_date, bad_money,
)
from mailplan.functions.labels import (
    tag_priority, file_category, recency_label, last_send_date, is_new_tagged,
)

__all__ = [
    "strip_ws", "name_key", "parse_number_text", "parse_money", "parse_count",
    "parse_offer_date", "parse_log_date", "bad_offer_date", "bad_money",
    "tag_priority", "file_category", "recency_label", "last_send_date", "is_new_tagged",
]
