"""Readers that parse landed files and payloads into rows. A malformed payload affects only its own rows."""
