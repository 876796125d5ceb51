"""Declared schemas, table bundles, loaders and sinks."""
