"""Relational reports over the clean tables."""
