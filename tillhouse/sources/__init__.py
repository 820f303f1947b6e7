"""Storage layer: declared schemas, tables, lake layers and scratch space."""
