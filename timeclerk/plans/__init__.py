"""Whole jobs and per-folder reports built from the operators."""
