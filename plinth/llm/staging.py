"""Intermediate results on shared storage."""

from plinth.session import staged

__all__ = ["staged"]
