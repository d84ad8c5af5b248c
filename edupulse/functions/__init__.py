"""Column expressions used across the jobs; all evaluate inside the JVM."""

from edupulse.functions.dates import audit_time, day_key, day_to_date, utc_timestamp
from edupulse.functions.ip import ip_to_number
from edupulse.functions.text import (field_at, keep_ends, mask_name, mask_password, mask_phone,
                                     path_label, percent_text)
from edupulse.functions.typing import (money_amount, plain_decimal, ratio, strict_bigint,
                                       strict_signed_bigint)

__all__ = [
    "audit_time", "day_key", "day_to_date", "utc_timestamp", "ip_to_number", "field_at",
    "keep_ends", "mask_name", "mask_password", "mask_phone", "path_label", "percent_text",
    "money_amount", "plain_decimal", "ratio", "strict_bigint", "strict_signed_bigint",
]
