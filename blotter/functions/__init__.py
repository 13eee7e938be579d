"""Column functions: field splitting, clock text, text codes and distances."""

from blotter.functions.clock import to_24h_text
from blotter.functions.codes import TIME_HASH_MODULUS, shift_xor_hash, signed_byte_sum
from blotter.functions.fields import INT_TEXT, int_or_null, split_trimmed
from blotter.functions.geometry import distance_to_own_sql, quote, sq_distance_sql, sql_double

__all__ = [
    "INT_TEXT",
    "TIME_HASH_MODULUS",
    "distance_to_own_sql",
    "int_or_null",
    "shift_xor_hash",
    "signed_byte_sum",
    "split_trimmed",
    "quote",
    "sq_distance_sql",
    "sql_double",
    "to_24h_text",
]
