"""Tables updated incrementally in micro-batches, with no cutoff for late-arriving data."""
