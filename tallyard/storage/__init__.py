"""Storage utilities for jobs: folders, file formats, staged tables and append-only tables."""
