"""Readers for the study's delivered tables and their first cleaning steps."""
