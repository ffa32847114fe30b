"""Test fixtures; the helpers live in :mod:`support`."""

from support import odd, sf001, sf01, spark

__all__ = ["odd", "sf001", "sf01", "spark"]
