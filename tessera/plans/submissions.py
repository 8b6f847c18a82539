"""Whole submission batches: from raw documents to validated entities, reports and commits.

The plan stages every submitted document (JSON, TSV, CSV and the documents
embedded in bulk envelopes) into one entity frame, runs every validator over
it, and reduces the findings to one report row per entity and one summary row
per batch.

Every step is a DataFrame plan keyed by (batch_id, doc_name, row_no).  Errors
of one entity are gathered by a group-by on that key (bounded by the entity's
own fields); batch summaries are partial aggregations, so a batch holding a
third of all entities is combined map-side before its single output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import dictionary as dd
from tessera.functions import jsonv
from tessera.functions.joins import bounded_broadcast, matching_rows
from tessera.operators import delimited, files, merge, validation
from tessera.operators.requests import REQUIRED_STATE
from tessera.operators.validation import ENTITY_KEY, has_value
from tessera.session import ensure_checkpoint_dir
from tessera.sources import documents, mapped_xml
from tessera.sources.xml import _json_string as json_string

ERROR_TYPE = "struct<error_type:string,name:string,message:string>"
SUBMISSION_FORMATS = ("json", "tsv", "csv", "bulk")


# ----------------------------------------------------------------- staging

def submission_documents(submitted_docs: DataFrame) -> DataFrame:
    """Submitted JSON, TSV, CSV and XML documents plus the valid documents of bulk
    envelopes, with a ``bulk_name`` naming the envelope (NULL otherwise)."""
    docs = documents.documents_of_format(submitted_docs, *SUBMISSION_FORMATS, "xml")
    bulk = docs.filter(F.lower("doc_format") == "bulk")
    plain = (docs.filter(F.lower("doc_format") != "bulk")
             .select(*documents.DOC_COLUMNS, "body", F.lit(None).cast("string").alias("bulk_name")))
    return plain.unionByName(documents.embedded_documents(documents.bulk_envelopes(bulk)))


def xml_entities(docs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Entities of XML documents in the shape of :func:`documents.json_entities`.

    The mapping table says which elements are entities.  A document that is not XML gives one row with
    an ``error``; rows are numbered by label and key.
    """
    named = docs.withColumn("_doc", F.to_json(F.array(F.col("batch_id").cast("string"), F.col("doc_name"))))
    found = mapped_xml.read_entities(named.select(F.col("_doc").alias("doc_id"), "project_id", "body",
                                                  F.lit("submission").alias("doc_kind")), mapping)
    given = F.filter(F.array(*[F.struct(F.lit(key).alias("key"), F.col(c).alias("value")) for key, c in (
        ("type", "label"), ("id", "id"), ("submitter_id", "submitter_id"))]), lambda e: e["value"].isNotNull())
    own = F.map_from_entries(F.transform(given, lambda e: F.struct(e["key"], F.parse_json(json_string(e["value"])))))
    parents = F.map_from_entries(F.transform("links", lambda x: F.struct(
        x["name"], F.parse_json(F.to_json(F.map_from_arrays(F.array(x["key"]), F.array(x["value"])))))))
    fields = F.map_concat(own, F.try_variant_get(F.parse_json("props"), "$", "map<string,variant>"), parents)
    order = Window.partitionBy("doc_id").orderBy("label", "submitter_id", "id")
    rows = found.select(F.col("doc_id").alias("_doc"), F.when(F.col("label").isNotNull(), F.row_number().over(order) - 1)
                        .alias("row_no"), "label", F.when(F.col("label").isNotNull(), fields).alias("fields"),
                        F.when(F.col("label").isNull(), "document is not well-formed XML").alias("error"))
    return named.join(rows, "_doc").select(
        *documents.DOC_COLUMNS, "row_no", F.to_variant_object("fields").alias("entity_v"),
        F.col("label").isNotNull().alias("is_object"), "fields", "error", "label")


def staged_entities(docs: DataFrame, dictionary: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """One frame of submitted entities from every format.

    JSON entities keep their parsed values; delimited rows are typed by the
    dictionary into the same MAP<STRING, VARIANT> shape, so every validator
    serves both.  Rejected documents stay as rows with an ``error``.  XML documents are
    read where their ``mapping`` is given.

    Every validator reads this frame, so it is parsed once and checkpointed to
    reliable storage: later plans start from the stored result instead of
    repeating the parse (and its large expression tree) in every branch.
    """
    fmt = F.lower("doc_format")
    js = documents.json_entities(docs.filter(fmt == "json"))
    rows = documents.parse_delimited_documents(docs.filter(fmt.isin("tsv", "csv")))
    routed = delimited.route_by_type(delimited.normalize_rows(rows), dictionary)
    ensure_checkpoint_dir(docs.sparkSession)
    staged = js.unionByName(delimited.delimited_entities(routed, dictionary))
    if mapping is not None:
        staged = staged.unionByName(xml_entities(docs.filter(fmt == "xml"), mapping))
    return staged.checkpoint()


def related_tables(entities: DataFrame, nodes: DataFrame, dictionary: DataFrame,
                   file_index: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Node ids, nodes and index records that the entities can touch; nothing else decides their outcome.

    Dozens of joins follow, so the large tables are read once here and not by each of them.
    """
    ids = validation.related_ids(entities, nodes, dictionary).checkpoint()
    related = matching_rows(nodes, ids).checkpoint()
    index = files.related_records(files.file_entities(entities, dictionary), related, ids, file_index)
    return ids, related, index.checkpoint()


# --------------------------------------------------------------- findings

def _as_col(v) -> F.Column:
    return v if isinstance(v, F.Column) else F.lit(v)


def _finding(df: DataFrame, error_type, name=None, message=None) -> DataFrame:
    as_col = _as_col
    return df.select(*ENTITY_KEY, F.struct(
        as_col(error_type).cast("string").alias("error_type"),
        as_col(name).cast("string").alias("name"),
        as_col(message).cast("string").alias("message")).alias("finding"))


def missing_required_links(entities: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Create-batch entities without a required link (or any member of a
    required link group)."""
    req = (dd.links(dictionary).filter(F.col("required"))
           .select("label", F.col("name").alias("link"), F.coalesce("link_group", "name").alias("slot")))
    e = (validation.entity_rows(entities)
         .filter((F.col("role") == "create") & F.col("label").isNotNull() & F.col("is_object")))
    v = F.col("fields")[F.col("link")]
    present = has_value(v) & F.coalesce(F.size(jsonv.as_array(v)) != 0, F.lit(True))
    return (e.join(req, "label").groupBy(*ENTITY_KEY, "slot").agg(F.bool_or(present).alias("_any"))
            .filter(~F.col("_any")).withColumnRenamed("slot", "name"))


def entity_findings(entities: DataFrame, nodes: DataFrame, dictionary: DataFrame, projects: DataFrame,
                    file_index: DataFrame) -> DataFrame:
    """Every error and warning of every entity: (entity key, finding, is_error).

    Lookups and link resolutions feed several checks, so each is computed once
    and checkpointed; so is the result.
    """
    lookups = validation.lookup_nodes(entities, nodes).checkpoint()
    resolved = validation.resolve_links(entities, nodes, dictionary, projects).checkpoint()
    matches = files.match_files(files.file_entities(entities, dictionary), lookups, file_index)
    sysprops = merge.apply_system_properties(entities, lookups, nodes, dictionary)
    errors = [
        _finding(validation.check_identity(entities, dictionary), F.col("error_type")),
        _finding(validation.check_properties(entities, dictionary), F.col("error_type"), F.col("name"),
                 F.col("rule")),
        _finding(validation.unknown_keys_json(entities, dictionary), "INVALID_PROPERTY", F.col("name"),
                 "not a property or link of this type"),
        _finding(validation.check_batch_duplicates(entities), F.col("error_type"), None,
                 F.concat(F.lit("key repeated within the "), F.col("scope"))),
        _finding(validation.check_unique_keys(entities, nodes), F.col("error_type"), None,
                 F.concat(F.lit("collides with stored "), F.col("node_id"))),
        _finding(resolved.filter(F.col("error").isNotNull()), F.col("error"), F.col("link_name"),
                 "parent not found or ambiguous"),
        _finding(validation.check_link_scope(resolved, entities, nodes, projects), F.col("error_type"),
                 F.col("link_name"), F.concat(F.lit("parent outside the project: "), F.col("dst_id"))),
        _finding(missing_required_links(entities, dictionary), "MISSING_PROPERTY", F.col("name"),
                 "required link missing"),
        _finding(files.check_file_checksums(matches, file_index), F.col("error_type"), "object_id",
                 "index record checksum or size differs"),
        _finding(sysprops.filter(F.col("outcome") == "INVALID_PERMISSIONS"), "INVALID_PERMISSIONS",
                 F.col("name"), "system property cannot be changed"),
        _finding(merge.stored_matches(entities.filter(F.col("role") == "update"), nodes)
                 .filter(F.col("error_type").isNotNull()), F.col("error_type"), None,
                 "its key or id belongs to another stored entity"),
    ]
    warnings = [
        _finding(sysprops.filter(F.col("outcome") == "warning"), "WARNING", F.col("name"),
                 "supplied system property ignored"),
    ]
    out = errors[0].withColumn("is_error", F.lit(True))
    for e in errors[1:]:
        out = out.unionByName(e.withColumn("is_error", F.lit(True)))
    for w in warnings:
        out = out.unionByName(w.withColumn("is_error", F.lit(False)))
    return out.checkpoint()


def batch_errors(submitted_docs: DataFrame, docs: DataFrame, entities: DataFrame,
                 projects: DataFrame) -> DataFrame:
    """Batch-level errors: (batch_id, error_type, message).

    Unknown or wrongly-stated project, rejected documents, bad bulk envelopes
    and documents of a format the submission path does not take.
    """
    required = F.create_map(*[x for k, v in REQUIRED_STATE.items() for x in (F.lit(k), F.lit(v))])
    batches = (submitted_docs.groupBy("batch_id")
               .agg(F.min("project_id").alias("project_id"), F.min("role").alias("role")))
    prj = bounded_broadcast(projects.select("project_id", F.col("state").alias("_state"),
                                            F.lit(True).alias("_known")), source=projects)
    state = (batches.join(prj, "project_id", "left")
             .withColumn("_required", F.element_at(required, F.col("role")))
             .filter(F.col("_known").isNull() | ~F.col("_state").eqNullSafe(F.col("_required")))
             .select("batch_id", F.lit("INVALID_PERMISSIONS").alias("error_type"),
                     F.when(F.col("_known").isNull(), F.lit("project does not exist"))
                     .otherwise(F.concat(F.lit("project is "), F.coalesce("_state", F.lit("unset"))))
                     .alias("message")))
    rejected = (entities.filter(F.col("error").isNotNull())
                .select("batch_id", F.lit("INVALID_FILE").alias("error_type"),
                        F.concat(F.col("doc_name"), F.lit(": "), F.col("error")).alias("message")))
    fmt = F.lower("doc_format")
    bulk = documents.bulk_envelopes(documents.documents_of_format(submitted_docs, "bulk"))
    envelopes = (bulk.filter(F.col("error").isNotNull())
                 .select("batch_id", F.lit("INVALID_FILE").alias("error_type"),
                         F.concat_ws(": ", F.col("doc_name"), F.col("part_no").cast("string"), F.col("error"))
                         .alias("message")))
    other = (submitted_docs.filter(~fmt.isin(*SUBMISSION_FORMATS, "xml"))
             .select("batch_id", F.lit("INVALID_FILE").alias("error_type"),
                     F.concat(F.col("doc_name"), F.lit(": unsupported format "), F.col("doc_format"))
                     .alias("message")))
    return state.unionByName(rejected).unionByName(envelopes).unionByName(other)


# ----------------------------------------------------------------- reports

def entity_report(entities: DataFrame, findings: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per submitted entity: valid, action, type, id, unique keys, errors, warnings.

    ``action`` is the batch role, except that an update entity matching no
    stored entity is created.
    """
    e = validation.entity_rows(entities)
    ids = validation.assign_entity_ids(entities, nodes)
    lookups = validation.lookup_nodes(entities, nodes).select(*ENTITY_KEY, "match_count")
    grouped = findings.groupBy(*ENTITY_KEY).agg(
        F.array_sort(F.collect_set(F.when(F.col("is_error"), F.col("finding")))).alias("errors"),
        F.array_sort(F.collect_set(F.when(~F.col("is_error"), F.col("finding")))).alias("warnings"))
    j = (e.join(ids, ENTITY_KEY, "left").join(lookups, ENTITY_KEY, "left").join(grouped, ENTITY_KEY, "left"))
    empty = F.array().cast(f"array<{ERROR_TYPE}>")
    errors = F.coalesce(F.col("errors"), empty)
    action = F.when((F.col("role") == "update") & (F.col("match_count") == 0), "create").otherwise(F.col("role"))
    keys = F.struct(F.col("project_id"), documents.field_string("submitter_id").alias("submitter_id"))
    return j.select(*ENTITY_KEY, "project_id", "is_dry_run", action.alias("action"), F.col("label").alias("type"),
                    "node_id", keys.alias("unique_keys"), (F.size(errors) == 0).alias("valid"),
                    errors.alias("errors"), F.coalesce(F.col("warnings"), empty).alias("warnings"))


def batch_summary(submitted_docs: DataFrame, report: DataFrame, errors: DataFrame) -> DataFrame:
    """One row per batch: success, batch-level error count, invalid entities and
    the created, updated and deleted counts a successful batch commits.  A batch
    without entities has nothing to commit and fails.

    Dry runs report the counts they would commit.  Submission batches never
    delete; deletions arrive as admin requests.
    """
    batches = (submitted_docs.groupBy("batch_id").agg(
        F.min("project_id").alias("project_id"), F.min("role").alias("role"),
        F.bool_or("is_dry_run").alias("is_dry_run"), F.count_distinct("doc_name").alias("document_count")))
    ents = report.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("entity_count"),
        F.count_if(~F.col("valid")).alias("invalid_entity_count"),
        F.count_if(F.col("action") == "create").alias("_creates"),
        F.count_if(F.col("action") == "update").alias("_updates"))
    errs = errors.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_error_count"))
    j = batches.join(ents, "batch_id", "left").join(errs, "batch_id", "left").fillna(
        0, ["entity_count", "invalid_entity_count", "_creates", "_updates", "batch_error_count"])
    success = (F.col("batch_error_count") == 0) & (F.col("invalid_entity_count") == 0) & (F.col("entity_count") > 0)
    return j.select("batch_id", "project_id", "role", "is_dry_run", "document_count", success.alias("success"),
                    "batch_error_count", "entity_count", "invalid_entity_count",
                    F.when(success, F.col("_creates")).otherwise(0).alias("created_count"),
                    F.when(success, F.col("_updates")).otherwise(0).alias("updated_count"),
                    F.lit(0).cast("bigint").alias("deleted_count"))


def bulk_summary(submitted_docs: DataFrame, docs: DataFrame, entities: DataFrame,
                 report: DataFrame) -> DataFrame:
    """Per bulk document: one entry per envelope (format, entities, invalid
    entities, success) and totals, with the number of failed documents.

    An envelope fails when it is malformed, its document is rejected or any of
    its entities is invalid.
    """
    bulk = documents.bulk_envelopes(documents.documents_of_format(submitted_docs, "bulk"))
    embedded = (docs.filter(F.col("bulk_name").isNotNull())
                .select("batch_id", "doc_name", F.col("bulk_name").alias("_bulk")))
    per_doc = (report.join(embedded, ["batch_id", "doc_name"])
               .groupBy("batch_id", "_bulk", "doc_name")
               .agg(F.count(F.lit(1)).alias("entities"), F.count_if(~F.col("valid")).alias("invalid")))
    named = bulk.select("batch_id", F.col("doc_name").alias("_bulk"), "part_no", "name", "part_format", "error",
                        F.when(F.col("error").isNull(), F.concat(F.col("doc_name"), F.lit("/"),
                                                                 F.col("part_no").cast("string"), F.lit(":"),
                                                                 F.col("name"))).alias("doc_name"))
    parts = named.join(per_doc, ["batch_id", "_bulk", "doc_name"], "left").fillna(0, ["entities", "invalid"])
    # A rejected embedded document has no entity rows, only its error row.
    rejected = (entities.filter(F.col("error").isNotNull()).select("batch_id", "doc_name").distinct()
                .withColumn("_rejected", F.lit(True)))
    parts = parts.join(rejected, ["batch_id", "doc_name"], "left")
    ok = F.col("error").isNull() & (F.col("invalid") == 0) & F.col("_rejected").isNull()
    entry = F.struct("part_no", "name", F.col("part_format").alias("doc_format"), "entities", "invalid",
                     ok.alias("success"),
                     F.when(F.col("_rejected"), F.lit("document rejected")).otherwise(F.col("error")).alias("error"))
    return (parts.groupBy("batch_id", F.col("_bulk").alias("doc_name"))
            .agg(F.array_sort(F.collect_list(entry)).alias("documents"),
                 F.count(F.lit(1)).alias("document_count"),
                 F.count_if(~ok).alias("failed_documents"),
                 F.sum("entities").alias("entity_count"),
                 F.sum("invalid").alias("invalid_entity_count"))
            .withColumn("success", F.col("failed_documents") == 0))


def accepted_batches(summary: DataFrame) -> DataFrame:
    """Batches that commit: every entity valid, no batch-level error, not a dry run."""
    return summary.filter(F.col("success") & ~F.col("is_dry_run")).select("batch_id")


def batch_outcomes(submitted_docs: DataFrame, nodes: DataFrame, dictionary: DataFrame, projects: DataFrame,
                   file_index: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """:func:`batch_summary` of the given documents, from staging to report.

    A batch's outcome depends only on its own documents and the stored
    graph, so running this on any set of whole batches gives each of them
    the outcome a run over all documents gives.
    """
    docs = submission_documents(submitted_docs)
    entities = staged_entities(docs, dictionary, mapping)
    _, nodes, file_index = related_tables(entities, nodes, dictionary, file_index)
    findings = entity_findings(entities, nodes, dictionary, projects, file_index)
    report = entity_report(entities, findings, nodes)
    return batch_summary(submitted_docs, report, batch_errors(submitted_docs, docs, entities, projects))
