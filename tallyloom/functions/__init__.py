"""Column expressions: text decoding and tokenizing, JSON payload navigation, wire encoding."""
