"""Column-level building blocks: measures, day numbers and id arrays."""
