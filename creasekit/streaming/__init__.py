"""Streaming reports over the live ball feed."""
