"""Readers and schema validation for the shop tables."""
