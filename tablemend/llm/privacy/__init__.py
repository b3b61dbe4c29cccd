"""Finding and redacting personal data. Only built-in expressions touch the texts."""
