"""Readers for invoice lines, export rows and delivered files."""
