"""Lakehouse jobs that process raw messages through landing, bronze and silver into gold marts."""
