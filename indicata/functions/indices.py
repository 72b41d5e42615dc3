"""Development indices and derived country measures.

The goalposts follow the human development index method: life expectancy is
scaled between 20 and 85 years, expected schooling between 0 and 18 years, and
gross national income per capita between 100 and 75,000 dollars. The income
index is recovered from the composite index as the third factor of a
three-way geometric mean. Indices are not clamped, and a zero divisor gives
null rather than infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Goalposts of the development indices: (minimum, maximum).
LIFE_EXPECTANCY_GOALPOSTS = (20.0, 85.0)
SCHOOLING_GOALPOSTS = (0.0, 18.0)
GNI_PER_CAPITA_GOALPOSTS = (100.0, 75000.0)


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def safe_divide(num: Column, den: Column) -> Column:
    """num / den, null when den is null or zero."""
    return F.when(den != 0, num / den)


def total_from_per_capita(rate: Column | str, population: Column | str) -> Column:
    return _col(rate) * _col(population)


def density(population: Column | str, area: Column | str) -> Column:
    """People per unit of area; null when the area is null or zero."""
    return safe_divide(_col(population).cast("double"), _col(area))


def goalpost_index(c: Column | str, lo: float, hi: float) -> Column:
    """(x - lo) / (hi - lo), not clamped."""
    return (_col(c) - F.lit(lo)) / F.lit(hi - lo)


def income_index(hdi: Column | str, schooling_index: Column | str,
                 life_expectancy_index: Column | str) -> Column:
    """hdi^3 / (schooling_index * life_expectancy_index); null for a zero product."""
    return safe_divide(F.pow(_col(hdi), F.lit(3.0)),
                       _col(schooling_index) * _col(life_expectancy_index))


def index_to_value(index: Column | str, lo: float, hi: float) -> Column:
    """Inverse of a goalpost index: index * (hi - lo) + lo."""
    return _col(index) * F.lit(hi - lo) + F.lit(lo)
