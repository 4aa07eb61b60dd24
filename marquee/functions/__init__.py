"""Column expressions shared by the jobs. All run inside the JVM (no Python per row)."""

from marquee.functions.numbers import (
    NUMBER_PATTERN,
    film_number,
    parse_number,
    parse_truncated_int,
    to_float32,
)
from marquee.functions.draws import keyed_uniform
from marquee.functions.parity import halve_even_square_odd, parity_transform

__all__ = [
    "NUMBER_PATTERN",
    "film_number",
    "halve_even_square_odd",
    "keyed_uniform",
    "parity_transform",
    "parse_number",
    "parse_truncated_int",
    "to_float32",
]
