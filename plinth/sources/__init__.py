"""Readers and writers: raw text feeds, delimited exports, typed tables."""
