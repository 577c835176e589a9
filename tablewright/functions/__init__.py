"""Column expressions, all built from Spark's JVM-side functions."""

from tablewright.functions.columns import (
    char_pad, delay_slot, hashtags_joined, int_text_is_valid, int_to_text, parse_int32,
    strip_trailing_cr, text_to_int,
)

__all__ = ["char_pad", "delay_slot", "hashtags_joined", "int_text_is_valid", "int_to_text",
           "parse_int32", "strip_trailing_cr", "text_to_int"]
