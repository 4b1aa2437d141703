"""Column expressions for row-level model features."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, sin, when


def cyclic_encoding(name: str, step: Column, period: float = 12) -> dict[str, Column]:
    """Encode a periodic value as ``<name>_sin`` and ``<name>_cos``, so that it is continuous at the wraparound."""
    angle = math.tau * step / period
    return {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}


def harmonic(step: Column, amplitude: float, period: float, phase: float) -> Column:
    """Return a sine wave over ``step`` as a proxy for an unmeasured cycle."""
    return amplitude * sin(math.tau * step / period + phase)


def centered_interaction(
    a: Column, b: Column, a_center: float, b_center: float
) -> Column:
    """Return the product of two columns after centering each on a fixed baseline."""
    return (a - a_center) * (b - b_center)


def flag_level(flag: Column, on_value: float, off_value: float) -> Column:
    """Map a 0/1 flag to ``off_value`` or ``on_value``. A null flag is treated as 0."""
    return when(flag == 1, on_value).otherwise(off_value)
