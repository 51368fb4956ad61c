"""Jobs that read the inputs, chain operators and write versioned tables."""
