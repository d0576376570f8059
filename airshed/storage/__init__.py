"""Storage layer: data lake layout, tables, JSON documents and incremental updates."""
