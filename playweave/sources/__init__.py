"""Readers that apply declared input schemas, and writers that are safe to interrupt."""
