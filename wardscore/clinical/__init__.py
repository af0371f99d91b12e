"""Intensive-care preset: tables, categories, defaults and 54 features, built on the generic operators."""
