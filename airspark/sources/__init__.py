"""Landed tables and payloads to typed rows."""
