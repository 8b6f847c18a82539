"""Preparing a text corpus for language-model training: filtering, de-duplication, tokens, shards."""
