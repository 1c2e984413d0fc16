"""Readers and writers for the order export, reference tables and reports."""
