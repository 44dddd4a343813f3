"""Helpers that build small input files for the tests."""
