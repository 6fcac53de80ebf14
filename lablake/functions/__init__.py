"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from lablake.functions.text import (
    WHITESPACE_CLASS,
    is_plain_number,
    normalize_text,
    numeric_value,
    present,
    reference_range,
)
from lablake.functions.dates import days_between, parse_dmy_date, utc_day, week_start
from lablake.functions.names import (
    MONTHS_PT,
    archive_stem,
    archived_path,
    base_name,
    delivery_number,
    is_admitted,
    member_delivery,
    member_entity,
    member_object,
    object_name_fields,
    relative_name,
    run_token,
)

__all__ = [
    "WHITESPACE_CLASS", "is_plain_number", "normalize_text", "numeric_value", "present",
    "reference_range", "days_between", "parse_dmy_date", "utc_day", "week_start",
     "MONTHS_PT", "archive_stem", "archived_path", "base_name",
    "delivery_number", "is_admitted", "member_delivery", "member_entity", "member_object", "object_name_fields",
    "relative_name", "run_token",
]
