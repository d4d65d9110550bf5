"""Table definitions: columns, defaults and constraints."""
