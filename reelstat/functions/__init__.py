"""Column expressions used by the catalogue operators and loaders."""
