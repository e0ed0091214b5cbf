"""Column expressions: flags, coordinate texts and message fields."""

from sitelens.functions.coordinates import coordinate_pair, coordinate_text, coordinate_tuple_text
from sitelens.functions.dates import update_date, update_month
from sitelens.functions.flags import FLAG_SET_PATTERN, flag_indicator, flag_is_set
from sitelens.functions.messages import (
    RECORD_COLUMNS,
    decode_value,
    is_well_formed,
    leading_field,
    parse_int32,
    record_columns,
    split_fields,
)

__all__ = [
    "FLAG_SET_PATTERN",
    "RECORD_COLUMNS",
    "coordinate_pair",
    "coordinate_text",
    "coordinate_tuple_text",
    "decode_value",
    "flag_indicator",
    "flag_is_set",
    "is_well_formed",
    "leading_field",
    "parse_int32",
    "record_columns",
    "split_fields",
    "update_date",
    "update_month",
]
