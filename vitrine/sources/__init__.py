"""Table schemas, raw reads, validation into a store, and file round trips."""
