"""Readers and writers for data and models."""
