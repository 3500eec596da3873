"""Column expressions for per-sale revenue, cost and discount.

Net revenue has two definitions, which differ by fractions of a cent per sale. Business metrics use
the *unrounded* net and round each total once. The enriched table and the customer features use
*booked* amounts, where the discount is rounded to a cent on every sale, as on a receipt.

The expressions read ``quantity`` and ``unit_price``, and where needed the dimension columns
``discount_pct`` and ``unit_cost``. A null discount is treated as 0; any other null input makes
the amount null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.money import MILLS_PER_UNIT, divide_rounded, to_cents, to_mills


def gross_cents() -> Column:
    """Return gross revenue in cents: quantity times unit price."""
    return F.col("quantity") * to_cents("unit_price")


def cost_cents() -> Column:
    """Return cost in cents: quantity times the product's unit cost."""
    return F.col("quantity") * to_cents("unit_cost")


def discount_mills() -> Column:
    """Return the discount rate in thousandths (0 if null), regardless of promotion type."""
    return F.coalesce(to_mills("discount_pct"), F.lit(0))


def net_millicents() -> Column:
    """Return unrounded net revenue in millicents."""
    return gross_cents() * (MILLS_PER_UNIT - discount_mills())


def booked_discount_cents(gross: Column) -> Column:
    """Return the discount on a gross amount in cents, rounded to the nearest cent."""
    return divide_rounded(gross * discount_mills(), MILLS_PER_UNIT)
