"""Checkpointed streaming jobs: running totals, diagnostics, quarantine and landing."""
