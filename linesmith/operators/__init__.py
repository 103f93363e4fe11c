"""Table-level operators over lines, words, phrases and vectors."""
