"""Batch and streaming analytics for an online shop's event feeds."""

__version__ = "0.1.0"
