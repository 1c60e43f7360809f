"""Fixed-schema readers and writers for the service's tables."""
