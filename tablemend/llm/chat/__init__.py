"""Assemble logged turns into conversations and render them with a chat template."""
