"""Readers, schema checks and writers for the provider's tables."""
