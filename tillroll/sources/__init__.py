"""Readers for landed vendor records, always with a declared schema."""

from tillroll.sources.landed import LANDED_SCHEMAS, Landed, read_landed

__all__ = ["LANDED_SCHEMAS", "Landed", "read_landed"]
