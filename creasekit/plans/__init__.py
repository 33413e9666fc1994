"""Runnable jobs and named report families."""
