"""Readers and writers at the edges of the jobs."""

from airshed.sources.tables import read_table

__all__ = ["read_table"]
