"""Named analyses, one module per subject area."""
