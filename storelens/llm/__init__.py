"""Operators that prepare web text for language-model training: extraction, filtering, de-duplication and tokenizing."""
