"""Deterministic identifiers built from Spark's own hash functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespaces of the RFC 4122 version-5 ids of programs and projects.
PROGRAM_NAMESPACE = "85b08c6a-56a6-4474-9c30-b65abfd214a8"
PROJECT_NAMESPACE = "249b4405-2c69-45d9-96bc-7410333d5d80"
# Namespace this library uses for the ids of submitted entities.
ENTITY_NAMESPACE = "6f1d2a6e-8c3b-5d47-9e0a-3b7c1f2d4e58"

UUID_PATTERN = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def uuid5(namespace: str | Column, name: Column) -> Column:
    """RFC 4122 version-5 UUID (SHA-1) of the UTF-8 bytes of ``name``.

    SHA-1 runs on the executors as a built-in; the version nibble becomes 5 and
    the variant bits become 10, as the RFC prescribes.
    """
    ns = F.unhex(F.replace(F.lit(namespace), F.lit("-"), F.lit("")))
    h = F.sha1(F.concat(ns, F.encode(name, "UTF-8")))
    variant_nibble = F.substring(
        F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.when(name.isNotNull(), F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-"),
        F.lit("5"), F.substring(h, 14, 3), F.lit("-"),
        variant_nibble, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    ))


def is_uuid(col: Column) -> Column:
    """True when the text is 8-4-4-4-12 hexadecimal digits, in any case."""
    return col.rlike(UUID_PATTERN)
