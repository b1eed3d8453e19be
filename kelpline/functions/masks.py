"""Integer sets represented as bitmasks.

Group by ``mask_block`` and aggregate ``mask_bit`` with ``bit_or``: the result has one bit per distinct integer.
Unlike a distinct count this needs no row per value, and unlike ``collect_set`` it has a fixed size. Typical
transect numbers fit in one block, and any other bigint maps to an additional block.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, pmod, shiftright


def mask_block(number: Column) -> Column:
    """Return the index of the 64-value block that contains the number."""
    return shiftright(number, 6)


def mask_bit(number: Column) -> Column:
    """Return a mask with only the number's bit set within its block; 0 for null."""
    one = lit(1).cast("long")
    return coalesce(
        call_function("shiftleft", one, pmod(number, 64).cast("int")), lit(0)
    )
