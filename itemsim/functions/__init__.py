"""Column expressions shared by the operators."""

from itemsim.functions.fields import (
    DIGITS_TEXT,
    FIELD_SEPARATOR,
    INTEGER_TEXT,
    count_text_or_null,
    field,
    int32_or_null,
    is_int32_text,
    split_fields,
)
from itemsim.functions.scores import cosine, jaccard, pearson
from itemsim.functions.text import fixed4_text, with_shortest_double_text

__all__ = [
    "DIGITS_TEXT",
    "FIELD_SEPARATOR",
    "INTEGER_TEXT",
    "count_text_or_null",
    "cosine",
    "field",
    "fixed4_text",
    "int32_or_null",
    "is_int32_text",
    "jaccard",
    "pearson",
    "with_shortest_double_text",
    "split_fields",
]
