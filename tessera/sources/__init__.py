"""Readers for the raw inputs and writers for the plain-text outputs."""
