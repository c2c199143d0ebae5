"""Output formats and publishing utilities. Existing files are never overwritten or deleted."""
