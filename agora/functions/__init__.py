"""Column functions: boolean text and name normalisation."""
