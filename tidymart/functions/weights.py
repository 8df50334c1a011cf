"""Free-text product weights to kilograms, and the shipping weight class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
# Either "<packs>x<number><unit>", where a further "x" ends the weight, or "<number><unit>".
_WEIGHT = rf"(?s)^(?:{_NUMBER}x{_NUMBER}(kg|g|ml|)(?:x.*)?|{_NUMBER}(kg|g|ml|))\z"

# Upper bounds (exclusive, kilograms) of the weight classes, lightest first;
# anything heavier, or of unknown weight, needs a truck.
WEIGHT_CLASSES = (("Light", 2.0), ("Mid_Sized", 40.0), ("Heavy", 140.0))
HEAVIEST_CLASS = "Truck_Required"


def weight_to_kg(c: Column | str, multiply_packs: bool = False) -> Column:
    """Read ``1.6kg``, ``590g``, ``500ml``, ``77g .``, ``3`` or ``12 x 100g`` as kilograms.

    Spaces and one dot at the end do not count. A weight without a unit is in kilograms;
    a millilitre weighs a gram. Kilograms are multiplied by the number of packs; grams and
    millilitres only with ``multiply_packs``. Signs are ignored. Other text, other units
    (also ``KG``) and zero packs give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(F.replace(c, F.lit(" "), F.lit("")), r"\.\z", "")
    packs, in_pack, pack_unit, single, single_unit = (
        F.regexp_extract(text, _WEIGHT, group) for group in range(1, 6))
    small = F.concat(pack_unit, single_unit).isin("g", "ml")
    count = F.when(packs == "", 1.0).otherwise(packs.try_cast("double"))
    amount = F.abs(F.concat(in_pack, single).try_cast("double"))
    times = F.abs(count) if multiply_packs else F.when(small, 1.0).otherwise(F.abs(count))
    return F.when(text.rlike(_WEIGHT) & (count != 0),
                  amount * times / F.when(small, 1000.0).otherwise(1.0))


def weight_class(c: Column | str, null_as_unknown: bool = False) -> Column:
    """``Light`` below 2 kg, ``Mid_Sized`` below 40, ``Heavy`` below 140, else ``Truck_Required``.

    An unknown weight fails every comparison and is classed ``Truck_Required``, as the
    published load does; ``null_as_unknown=True`` leaves it NULL instead.
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for name, bound in WEIGHT_CLASSES:
        expr = F.when(c < bound, name) if expr is None else expr.when(c < bound, name)
    if null_as_unknown:
        expr = expr.when(c.isNull(), F.lit(None).cast("string"))
    return expr.otherwise(HEAVIEST_CLASS)
