"""Schemas, validation and readers for the shop's feeds."""
