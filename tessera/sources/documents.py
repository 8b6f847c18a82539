"""Submitted documents: JSON entity parsing, delimited (TSV/CSV) rows and bulk envelopes.

Documents arrive as rows of ``submitted_docs`` (one raw body per row).  Parsing
is a per-row projection followed by an explode, so it scales with the number of
documents and never gathers a batch in one place.
"""

from __future__ import annotations

import csv
import io
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import jsonv

DOC_COLUMNS = ("batch_id", "doc_name", "doc_format", "project_id", "role", "is_dry_run",
               "submitter", "received_ts")


def documents_of_format(submitted_docs: DataFrame, *formats: str) -> DataFrame:
    """Documents whose format (any case) is one of ``formats``; exact re-sent copies count once."""
    return (submitted_docs.filter(F.lower("doc_format").isin(*formats))
            .dropDuplicates())


def json_entities(docs: DataFrame) -> DataFrame:
    """Entity rows of JSON documents, with the parsed value kept for later stages.

    Columns: the document columns, row_no, entity_v (VARIANT), is_object,
    fields (MAP<STRING, VARIANT> with ``*`` key markers stripped), label
    (the string value of ``type``) and error.  A rejected document gives one
    row with NULL row_no and entity and a non-null error.
    """
    def element(pos, v) -> F.Column:
        return F.struct(pos.alias("pos"), v.alias("v"), jsonv.strip_key_markers(jsonv.as_object_map(v)).alias("fields"),
                        F.lit(None).cast("string").alias("error"))

    root = F.col("_root")
    parsed = docs.select(*DOC_COLUMNS, jsonv.parse_single_json(F.col("body")).alias("_root"))
    parsed = parsed.select("*", F.schema_of_variant(root).alias("_kind"))
    rejected = F.array(F.struct(
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("variant").alias("v"),
        F.lit(None).cast("map<string,variant>").alias("fields"),
        F.when(root.isNull(), "document is not valid JSON")
        .otherwise("document root is neither an object nor an array").alias("error")))
    elements = (F.when(F.col("_kind").startswith("OBJECT"), F.array(element(F.lit(0), root)))
                .when(F.col("_kind").startswith("ARRAY"),
                      F.transform(jsonv.as_array(root), lambda x, i: element(i, x)))
                .otherwise(rejected))
    # All that is parsed comes out of the explode: a filter on it then runs afterwards, on the values, and
    # never repeats the parse.  An empty array explodes to one NULL: that document simply has no entity.
    staged = parsed.select(*DOC_COLUMNS, F.explode_outer(elements).alias("_e")).filter(F.col("_e").isNotNull())
    v, fields = F.col("_e.v"), F.col("_e.fields")
    return staged.select(
        *DOC_COLUMNS,
        F.col("_e.pos").alias("row_no"),
        v.alias("entity_v"),
        F.when(v.isNotNull(), fields.isNotNull()).alias("is_object"),
        fields.alias("fields"),
        F.col("_e.error").alias("error"),
    ).withColumn("label", jsonv.as_string(F.col("fields")["type"]))


def parse_json_documents(entities: DataFrame) -> DataFrame:
    """Contract view of :func:`json_entities`: one row per entity or rejected document."""
    return entities.select("batch_id", "doc_name", "row_no", "label",
                           F.to_json("entity_v").alias("entity"), "error")


def field_string(name: str) -> F.Column:
    """String value of a field of a staged entity (NULL if absent or not a string)."""
    return jsonv.as_string(F.col("fields")[name])


# ---------------------------------------------------------------- delimited

# The tokenizer below runs in Python workers; shipping it by value means the
# workers need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
]))


def _split_delimited(body: str, fmt: str):
    """Rows of one TSV or CSV body as (row_no, {header: raw cell}).

    RFC 4180 quoting; LF, CRLF or bare CR line ends; short rows leave their
    missing cells absent; extra cells are dropped; empty lines are skipped but
    counted.
    """
    text = body.strip()
    if not text:
        return []
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))  # a cell may be as long as its document
    delim = "\t" if fmt == "tsv" else ","
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=delim, quotechar='"',
                        strict=False)
    rows = list(reader)
    if not rows:
        return []
    header = rows[0]
    out = []
    for i, cells in enumerate(rows[1:], start=1):
        if not cells or (len(cells) == 1 and cells[0] == ""):
            continue
        m = {}
        for name, cell in zip(header, cells):
            m[name] = cell
        out.append({"row_no": i, "cells": m})
    return out


@F.pandas_udf(CELLS_SCHEMA)
def split_delimited_udf(body: pd.Series, fmt: pd.Series) -> pd.Series:
    """Arrow-batched splitter: one list of header-keyed rows per document."""
    return pd.Series([_split_delimited(b, f) for b, f in zip(body, fmt)])


def parse_delimited_documents(docs: DataFrame) -> DataFrame:
    """TSV and CSV documents as header-keyed rows; short rows keep missing cells absent.

    The per-document split is a small Arrow-batched helper (quoting rules need
    a real tokenizer); everything before and after it is a Spark plan.
    """
    rows = docs.select(*DOC_COLUMNS,
                       F.explode(split_delimited_udf(F.col("body"), F.lower("doc_format"))).alias("_r"))
    return rows.select(*DOC_COLUMNS, F.col("_r.row_no").alias("row_no"), F.col("_r.cells").alias("cells"))


# ---------------------------------------------------------------------- bulk

BULK_FORMATS = ("json", "tsv", "csv")


def _envelope_text(v: F.Column) -> F.Column:
    """An envelope value as text: strings as they are, other JSON values as JSON text."""
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def bulk_envelopes(docs: DataFrame) -> DataFrame:
    """Envelopes of bulk documents, one row per envelope, ``part_no`` from 0.

    Keeps the document columns and adds part_no, name, part_format (lower
    case), doc and error.  An envelope is valid when ``name``, ``doc_format``
    and ``doc`` are all JSON strings and the format is json, tsv or csv in any
    case; any other envelope keeps its row with a non-null ``error``.  A body
    that is not a JSON array gives one row with NULL ``part_no``.  Unpacking is
    a projection plus an explode per bulk document.
    """
    root = jsonv.parse_single_json(F.col("body"))
    entries = F.transform(jsonv.as_array(root), lambda x, i: F.struct(i.alias("pos"), x.alias("v")))
    parsed = docs.select(*DOC_COLUMNS, entries.alias("_entries"))
    bad_doc = parsed.filter(F.col("_entries").isNull()).select(
        *DOC_COLUMNS, F.lit(None).cast("int").alias("part_no"),
        *[F.lit(None).cast("string").alias(c) for c in ("name", "part_format", "doc")],
        F.lit("bulk body is not a JSON array").alias("error"))
    parts = parsed.select(*DOC_COLUMNS, F.explode("_entries").alias("_e"))
    m = jsonv.as_object_map(F.col("_e.v"))
    raw = {k: m[k] for k in ("name", "doc_format", "doc")}
    strings = [jsonv.as_string(v) for v in raw.values()]
    fmt = F.lower(_envelope_text(raw["doc_format"]))
    error = (F.when(m.isNull(), F.lit("bulk envelope is not a JSON object"))
             .when(F.exists(F.array(*strings), lambda x: x.isNull()),
                   F.lit("bulk envelope needs string name, doc_format and doc"))
             .when(~fmt.isin(*BULK_FORMATS), F.concat(F.lit("unsupported bulk format: "), fmt)))
    good = parts.select(*DOC_COLUMNS, F.col("_e.pos").alias("part_no"),
                        _envelope_text(raw["name"]).alias("name"), fmt.alias("part_format"),
                        _envelope_text(raw["doc"]).alias("doc"), error.alias("error"))
    return good.unionByName(bad_doc)


def unpack_bulk_documents(envelopes: DataFrame) -> DataFrame:
    """Contract view of :func:`bulk_envelopes`."""
    return envelopes.select("batch_id", "doc_name", "part_no", "name",
                            F.col("part_format").alias("doc_format"), "doc", "error")


def embedded_documents(envelopes: DataFrame) -> DataFrame:
    """Valid envelopes as ordinary documents of the bulk document's batch.

    An embedded document is named ``<bulk name>/<part_no>:<name>`` so its rows
    stay unique and trace back to the envelope (``bulk_name``).
    """
    return (envelopes.filter(F.col("error").isNull())
            .select(*[F.concat(F.col("doc_name"), F.lit("/"), F.col("part_no").cast("string"), F.lit(":"),
                               F.col("name")).alias("doc_name") if c == "doc_name"
                      else F.col("part_format").alias("doc_format") if c == "doc_format"
                      else F.col(c) for c in DOC_COLUMNS],
                    F.col("doc").alias("body"), F.col("doc_name").alias("bulk_name")))
