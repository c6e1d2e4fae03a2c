"""Sales, product, fulfilment, refund and customer analytics for an online shop, on Spark."""

from tillbook.sources.schemas import SchemaError
from tillbook.sources.shop import Shop

__all__ = ["SchemaError", "Shop"]
