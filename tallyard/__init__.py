"""Spark jobs that clean, validate, analyse and publish official crime statistics."""
