"""Column expressions shared by every operator."""

from creasekit.functions import metrics, names

__all__ = ["metrics", "names"]
