"""Column expressions: guarded casts and text rendering."""

from tidemark.functions.casts import (
    blank_to_null,
    safe_boolean,
    safe_integer,
    safe_numeric,
    text_to_date,
    text_to_utc,
)
from tidemark.functions.render import as_raw_text, plain_number_text
