"""Derive a sale's amounts from its price and quantity using exact decimal arithmetic."""

# Tax as a fraction of the net amount, and the cost of goods as a fraction of the total.
TAX_RATE = "0.05"
COST_RATIO = "0.9524"


def derived_measures(price: str, quantity: str) -> dict[str, str]:
    """Return expressions for the five derived measures.

    Only cost and margin are rounded. The margin is null when the total is zero.
    """
    # Narrow decimal types preserve enough scale in the margin's division to avoid double rounding.
    tax = f"CAST({price} * {quantity} * {TAX_RATE} AS decimal(22,4))"
    total = f"CAST({price} * {quantity} + {tax} AS decimal(22,4))"
    cost = f"round({total} * {COST_RATIO}, 2)"
    income = f"({total} - {cost})"
    margin = f"round(try_divide(CAST({income} * 100 AS decimal(23,4)), {total}), 2)"
    return {
        "tax_5_percent": f"CAST({tax} AS decimal(24,4))",
        "total": f"CAST({total} AS decimal(24,4))",
        "cost_of_goods_sold": f"CAST({cost} AS decimal(22,2))",
        "gross_income": f"CAST({income} AS decimal(24,4))",
        "gross_margin_percentage": f"CAST({margin} AS decimal(5,2))",
    }
