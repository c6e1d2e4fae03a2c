"""Atomic writes, so that an interrupted job leaves no partial output."""
