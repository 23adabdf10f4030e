"""Column helpers: calendar parts, geometry and numeric coercion."""
