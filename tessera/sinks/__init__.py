"""sinks of tessera."""
