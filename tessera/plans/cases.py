"""Case-centred views of the graph: nested documents for search and the flat table of a study."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import dictionary as dd
from tessera.functions import jsonv
from tessera.operators.graph import cut_lineage, walk


def _live(nodes: DataFrame) -> DataFrame:
    return nodes.where(~F.coalesce("to_delete", F.lit(False)))


def _child_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(parent, child, link_name, labels) of live nodes of one project."""
    ends = [nodes.select(F.col("node_id").alias(end), F.col("project_id").alias(f"{end}_project"),
                         F.col("label").alias(f"{end}_label")) for end in ("parent", "child")]
    pairs = edges.select(F.col("dst_id").alias("parent"), F.col("src_id").alias("child"), "link_name")
    return pairs.join(ends[0], "parent").join(ends[1], "child").where("parent_project = child_project")


def _levels(links: list[tuple[str, str]], top: str) -> list[list[str]]:
    """Labels at or below ``top``, those without children first; ``links`` are (child, parent) labels."""
    below = {top}
    while more := {child for child, parent in links if parent in below} - below:
        below |= more
    levels: list[list[str]] = []
    while below:
        ready = sorted(x for x in below if not any(parent == x and child in below for child, parent in links))
        if not ready:
            raise ValueError(f"links of the dictionary form a cycle: {sorted(below)}")
        levels.append(ready)
        below -= set(ready)
    return levels


def build_case_documents(nodes: DataFrame, edges: DataFrame, dictionary: DataFrame, top: str = "case") -> DataFrame:
    """One nested JSON document per live case, with everything below it.

    Every object has its type, id, submitter_id and props, and per label of its children an array sorted
    by id.  Nodes marked for deletion, of other projects or of internal labels are left out with all that
    hangs only on them.  Documents are built from the leaves upwards, one level of the dictionary at a
    time, so that each node is rendered once however many parents it has.
    """
    links = dd.clean(dictionary).where("kind = 'link' AND category <> 'internal'").select(
        F.col("label").alias("child_label"), F.col("name").alias("link_name"),
        F.col("target_label").alias("parent_label")).distinct()
    # Configuration: one row per link of the dictionary.
    levels = _levels([(r.child_label, r.parent_label) for r in links.collect()], top)
    live = _live(nodes).where(F.col("label").isin(*[x for level in levels for x in level]))
    pairs = cut_lineage(_child_edges(live, edges).join(links, ["child_label", "link_name", "parent_label"])
                        .select("parent", "child", "child_label", "parent_label").distinct())

    head = F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(',"props":'),
                    F.coalesce("props", F.lit("null")))
    objects = live.withColumn("_head", F.to_json(F.struct(
        F.col("label").alias("type"), F.col("node_id").alias("id"), "submitter_id"), {"ignoreNullFields": "false"}))
    objects = objects.select("node_id", "label", head.alias("head"))

    done: list[DataFrame] = []
    for level in levels:
        here = objects.where(F.col("label").isin(*level))
        if done:
            children = reduce(DataFrame.unionByName, done)
            arrays = (pairs.where(F.col("parent_label").isin(*level)).join(children, "child")
                      .groupBy("parent", "child_label")
                      .agg(F.array_sort(F.collect_list(F.struct("child", "document"))).alias("found")))
            member = F.concat(F.lit(',"'), "child_label", F.lit('":['),
                              F.array_join(F.transform("found", lambda x: x["document"]), ","), F.lit("]"))
            members = arrays.groupBy(F.col("parent").alias("node_id")).agg(
                F.array_join(F.array_sort(F.collect_list(member)), "").alias("members"))
            here = here.join(members, "node_id", "left")
        else:
            here = here.withColumn("members", F.lit(""))
        document = F.concat("head", F.coalesce("members", F.lit("")), F.lit("}"))
        level_documents = here.select(F.col("node_id").alias("child"), document.alias("document"))
        if top in level:
            return level_documents.withColumnRenamed("child", "node_id")
        done.append(cut_lineage(level_documents))
    raise ValueError(f"unknown label {top}")


def _integer(value: Column) -> Column:
    return F.when(jsonv.json_kind(value) == "integer", F.try_variant_get(value, "$", "bigint"))


def case_table(nodes: DataFrame, edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per live case: clinical values and counts of what lies below it.

    Nodes that are marked for deletion or belong to another project are neither counted nor walked
    through.  Diagnosis values come from the diagnosis at the youngest age, those without an age last.
    """
    live = _live(nodes)
    cases = live.where("label = 'case'")
    step = _child_edges(live, edges).select(F.col("parent").alias("node_id"), F.col("child").alias("next_id")).distinct()
    below = walk(cases.select(F.col("node_id").alias("case_id"), "node_id"), step, ["case_id"])

    props = jsonv.as_object_map(F.try_parse_json("props"))
    parsed = live.select("node_id", "label", props.alias("p"))

    def text(name: str) -> Column:
        return jsonv.as_string(F.col("p")[name])

    categories = dd.clean(dictionary).select("label", "category").distinct()
    is_file = F.col("category") == "data_file"
    age = _integer(F.col("p")["age_at_diagnosis"])
    found = parsed.join(categories, "label", "left").select(
        "node_id", "label",
        F.when(F.col("label") == "demographic", F.struct(
            text("gender").alias("gender"), text("race").alias("race"),
            _integer(F.col("p")["year_of_birth"]).alias("year_of_birth"))).alias("demographic"),
        F.when(F.col("label") == "diagnosis", F.struct(
            text("primary_diagnosis").alias("primary_diagnosis"), text("tumor_stage").alias("tumor_stage"),
            text("vital_status").alias("vital_status"), age.alias("age_at_diagnosis"))).alias("diagnosis"),
        is_file.alias("is_file"), F.when(is_file, _integer(F.col("p")["file_size"])).alias("file_size"),
        F.when(is_file, text("experimental_strategy")).alias("strategy"))

    age = F.col("diagnosis.age_at_diagnosis")
    youngest = F.when(F.col("diagnosis").isNotNull(), F.struct(age.isNull(), age, "node_id"))
    first = F.when(F.col("demographic").isNotNull(), F.col("node_id"))
    per_case = below.join(found, "node_id").groupBy(F.col("case_id").alias("node_id")).agg(
        F.min_by("demographic", first).alias("demographic"), F.min_by("diagnosis", youngest).alias("diagnosis"),
        F.count_if(F.col("label") == "sample").alias("sample_count"),
        F.count_if(F.col("label") == "aliquot").alias("aliquot_count"),
        F.count_if("is_file").alias("file_count"), F.sum("file_size").alias("file_bytes"),
        F.array_sort(F.collect_set("strategy")).alias("strategies"))
    own = cases.select("node_id", "project_id", "submitter_id", props.alias("p")).select(
        "node_id", "project_id", "submitter_id", text("disease_type").alias("disease_type"),
        text("primary_site").alias("primary_site"))
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
              for c in ("sample_count", "aliquot_count", "file_count", "file_bytes")]
    return own.join(per_case, "node_id", "left").select(
        *own.columns, "demographic.*", "diagnosis.*", *counts,
        F.coalesce("strategies", F.array().cast("array<string>")).alias("strategies"))
