"""Target reconciliation and repair."""
