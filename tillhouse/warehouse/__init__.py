"""The warehouse: a normalized store (NDS), a star schema (DDS) and an audit log."""

from tillhouse.warehouse.layout import Warehouse

__all__ = ["Warehouse"]
