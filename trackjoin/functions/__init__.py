"""Column-level building blocks: parsing, geometry and time expressions.

Everything here returns a ``Column`` made of Spark built-ins, so it stays in
the JVM and composes into whole-stage generated code.
"""

from trackjoin.functions.geometry import (
    haversine_m,
    is_valid_position,
    make_point,
    zone_edges,
)
from trackjoin.functions.text import (
    drop_final_cr,
    field,
    parse_decimal,
    parse_int_id,
    split_fields,
    strip_blanks,
)
from trackjoin.functions.timeparse import (
    day_of,
    hour_of,
    parse_bound,
    parse_timestamp,
)

__all__ = [
    "day_of",
    "drop_final_cr",
    "field",
    "haversine_m",
    "hour_of",
    "is_valid_position",
    "make_point",
    "parse_bound",
    "parse_decimal",
    "parse_int_id",
    "parse_timestamp",
    "split_fields",
    "strip_blanks",
    "zone_edges",
]
