"""Column expressions shared by the operators: time buckets, integer averages, name keys, text."""

from fleetpulse.functions.aggregates import int_div, integer_average
from fleetpulse.functions.partitions import computed_keys, finer_for, placed
from fleetpulse.functions.text import logical_disk, name_key, padded, unpadded, utf16_slice, utf16_units
from fleetpulse.functions.time import (
    BUCKET_ORIGIN,
    as_datetime,
    boundaries_between,
    bucket_start,
    ntz,
    units_since_origin,
)

__all__ = [
    "BUCKET_ORIGIN",
    "as_datetime",
    "boundaries_between",
    "bucket_start",
    "computed_keys",
    "finer_for",
    "int_div",
    "integer_average",
    "logical_disk",
    "name_key",
    "ntz",
    "padded",
    "placed",
    "units_since_origin",
    "unpadded",
    "utf16_slice",
    "utf16_units",
]
