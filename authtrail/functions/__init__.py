"""Column expressions used inside the operators: normalisation, lookups, time, bytes."""
