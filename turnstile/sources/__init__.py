"""Reading and writing tables, manifests and the swipe feed."""

from turnstile.sources.tables import Tables, table_sink, table_source, write_snapshot

__all__ = ["Tables", "table_sink", "table_source", "write_snapshot"]
