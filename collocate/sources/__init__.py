"""Readers and writers for the corpus tables and the stage text layout."""
