"""Reading the forum store and persisting typed, versioned tables."""
