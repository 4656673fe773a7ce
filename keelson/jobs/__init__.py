"""Whole batch jobs: validate, quarantine, write and report."""
