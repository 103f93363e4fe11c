"""Column-expression building blocks (pure Spark built-ins, no Python UDFs)."""

from linesmith.functions.fields import (
    LENIENT_NUMBER,
    STRICT_NUMBER,
    all_present,
    feature_name,
    parse_cells,
    parse_number,
    plain_fields,
    prefix_before_null,
    quoted_fields,
)
from linesmith.functions.signatures import (
    exact_signature,
    folded_member,
    folded_signature,
    folded_word_signature,
    sorted_chars,
)
from linesmith.functions.text import (
    ASCII_SPACE_CLASS,
    UNICODE_SPACE_CLASS,
    drop_bom_and_cr,
    is_blank,
    split_tokens,
    strip_unicode,
    word_tokens,
)
from linesmith.functions.vectors import (
    as_array,
    center_drop_missing,
    center_keep_missing,
    standardize,
    full_distance,
    prefix_distance,
)

__all__ = [
    "ASCII_SPACE_CLASS",
    "LENIENT_NUMBER",
    "STRICT_NUMBER",
    "UNICODE_SPACE_CLASS",
    "all_present",
    "as_array",
    "center_drop_missing",
    "center_keep_missing",
    "standardize",
    "drop_bom_and_cr",
    "exact_signature",
    "feature_name",
    "folded_member",
    "folded_signature",
    "folded_word_signature",
    "full_distance",
    "is_blank",
    "parse_cells",
    "parse_number",
    "plain_fields",
    "prefix_before_null",
    "prefix_distance",
    "quoted_fields",
    "sorted_chars",
    "split_tokens",
    "strip_unicode",
    "word_tokens",
]
