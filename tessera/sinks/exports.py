"""Export files: one TSV or CSV file per request and type, or one JSON list per request.

The lines of a file go to one task, in order, and the file appears when all of them are written, so a
failed export leaves no half-written file behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE = ["request_id", "label"]


def delimited_line(cells: Column, separator: Column) -> Column:
    """One line of a file; cells with separators, quotes or line breaks are quoted."""
    def quoted(cell):
        special = F.contains(cell, separator) | cell.rlike('["\\r\\n]')
        return F.when(special, F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(cell)
    return F.call_function("array_join", F.transform(cells, quoted), separator)


def delimited_files(rows: DataFrame) -> DataFrame:
    """Lines of files with a header each, from request_id, label, format, node_id, header and cells.

    Keys of several parents stand in one cell: with commas between them in TSV, and ``#`` in CSV.
    """
    csv = F.col("format") == "csv"
    separator = F.when(csv, F.lit(",")).otherwise(F.lit("\t"))
    cells = F.transform("cells", lambda cell, i: F.when(
        csv & F.contains(F.get("header", i), F.lit(".")), F.translate(cell, ",", "#")).otherwise(cell))
    headers = rows.groupBy(*FILE, "format").agg(F.first("header").alias("header"))
    return headers.select(*FILE, F.lit("").alias("at"), delimited_line(F.col("header"), separator).alias("value")).unionByName(
        rows.select(*FILE, F.col("node_id").alias("at"), delimited_line(cells, separator).alias("value")))


def json_lists(rows: DataFrame) -> DataFrame:
    """Lines of one JSON list per request, from request_id, node_id and record."""
    first = rows.groupBy("request_id").agg(F.min("node_id").alias("first"))
    comma = F.when(F.col("node_id") == F.col("first"), "").otherwise(",")
    items = rows.join(first, "request_id").select("request_id", F.col("node_id").alias("at"),
                                                  F.concat(comma, "record").alias("value"))
    ends = first.select("request_id", F.explode(F.map_from_arrays(
        F.array(F.lit(""), F.lit("\U0010ffff")), F.array(F.lit("["), F.lit("]")))).alias("at", "value"))
    return items.unionByName(ends).withColumn("label", F.lit("list"))


def write_files(lines: DataFrame, folder: str) -> None:
    """Write the lines of each request and type as the one file of a folder of their own."""
    (lines.repartition(*FILE).sortWithinPartitions(*FILE, "at").select(*FILE, "value")
     .write.mode("errorifexists").partitionBy(*FILE).text(folder))
