"""Views over the data dictionary (one row per label and field).

The dictionary is configuration: its size depends on the number of labels and
fields, never on the data, so it is safe to broadcast and to read on the driver
when a plan needs the column list of one label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.joins import bounded_broadcast

# Keys every submitted entity may carry besides its label's properties and links.
SPECIAL_KEYS = ("type", "id")
# Properties stamped by the system; supplied values never reach the store.
TIMESTAMP_PROPERTIES = ("created_datetime", "updated_datetime")


def clean(dictionary: DataFrame) -> DataFrame:
    """Drop exact copies of dictionary rows."""
    return dictionary.dropDuplicates(["kind", "label", "name"])


def labels(dictionary: DataFrame) -> DataFrame:
    """One row per label with its category."""
    return bounded_broadcast(clean(dictionary).select("label", "category").distinct(), source=dictionary)


def properties(dictionary: DataFrame) -> DataFrame:
    """Property rows: label, name, data_type, item_type, required, enum_values,
    default_value, system."""
    return bounded_broadcast(
        clean(dictionary).filter(F.col("kind") == "property").select(
            "label", "category", "name", "data_type", "item_type", "required",
            "enum_values", "default_value", "system"), source=dictionary)


def links(dictionary: DataFrame) -> DataFrame:
    """Link rows: label, name, target_label, required, multiplicity, link_group."""
    return bounded_broadcast(
        clean(dictionary).filter(F.col("kind") == "link").select(
            "label", "name", "target_label", "required", "multiplicity", "link_group"), source=dictionary)


def label_properties(dictionary: DataFrame, label: str) -> list[dict]:
    """Property rows of one label, in dictionary order, read on the driver.

    Order is the position of a field's first row in the dictionary table.
    """
    rows = (dictionary.withColumn("_pos", F.monotonically_increasing_id())
            .filter((F.col("kind") == "property") & (F.col("label") == label))
            .groupBy("name").agg(F.min_by(F.struct("data_type", "item_type", "required", "system",
                                                   "default_value"), "_pos").alias("r"),
                                 F.min("_pos").alias("_pos"))
            .orderBy("_pos").select("name", "r.*").collect())
    return [r.asDict() for r in rows]


def label_links(dictionary: DataFrame, label: str) -> list[dict]:
    rows = (clean(dictionary).filter((F.col("kind") == "link") & (F.col("label") == label))
            .select("name", "target_label", "required", "multiplicity", "link_group").collect())
    return [r.asDict() for r in rows]
