"""Readers for the inputs the jobs receive."""

from sluice.sources.tables import read_input

__all__ = ["read_input"]
