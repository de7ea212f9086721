"""Column -> Column functions: text cleaning, code handling and numeral parsing."""

from schedkit.functions.text import (
    cap_words, clean_goods, collapse_ws, sentence_case, strip_colon, strip_dashes,
    sub_first, trim_ws,
)
from schedkit.functions.codes import (
    clean_code, clean_code_dots, code_prefix, is_roman, level_flags, pad_code,
    roman_value, strict_int, digits_int,
)

__all__ = [
    "cap_words", "clean_goods", "collapse_ws", "sentence_case", "strip_colon",
    "strip_dashes", "sub_first", "trim_ws", "clean_code", "clean_code_dots",
    "code_prefix", "is_roman", "level_flags", "pad_code", "roman_value",
    "strict_int", "digits_int",
]
