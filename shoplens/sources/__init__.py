"""Readers for raw exports, and writers for reports, checkpoints and incremental tables."""
