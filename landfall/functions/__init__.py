"""Column expressions: field splitting, unquoting and strict typed parsing."""
