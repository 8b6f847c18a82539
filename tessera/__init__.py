"""tessera: a Spark-native engine for a typed metadata graph.

Programs own projects; projects hold a typed graph of entities whose links run
child -> parent.  tessera ingests submitted documents (JSON, TSV, CSV, bulk
envelopes, XML), validates them against a data dictionary, resolves their links,
merges accepted batches into node and edge tables, reconciles file catalogs,
answers traversal and deletion-impact questions, and renders exports and search
documents.  Every job is a DataFrame plan over Parquet tables.
"""

__all__ = ["jobs"]
