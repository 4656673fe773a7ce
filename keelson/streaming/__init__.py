"""Restartable streaming jobs."""
