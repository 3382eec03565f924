"""Tillhouse: clean point-of-sale exports, load them idempotently and model them as a star schema."""

__version__ = "0.1.0"
