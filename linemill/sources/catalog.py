"""Delimited text tables in the session's catalog, for use from SQL.

A table's files store the delivered lines unchanged, so file-based jobs can share its directory.
Spark's CSV reader would drop blank lines and quotes, so the files are registered as a text table
``<name>_lines``, and ``<name>`` is a view that splits each line into fields.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemill.functions.text import NULL_MARKER
from linemill.sources.sinks import prepare_text_lines
from linemill.sources.text import Paths, read_lines
from linemill.storage.scratch import scratch_path


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the session's warehouse directory."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
    if location is None:
        spark.sql(statement, args={"name": name})
    else:
        spark.sql(
            f"{statement} LOCATION :location", args={"name": name, "location": location}
        )


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database in scratch space, and return its name."""
    name = f"linemill_scratch_{uuid.uuid4().hex}"
    create_database(spark, name, scratch_path(spark, "database"))
    return name


def create_delimited_table(
    spark: SparkSession,
    name: str,
    columns: Sequence[str],
    location: str | None = None,
    sep: str = ",",
) -> None:
    """Create a delimited table of string columns if it does not exist.

    Without a ``location`` the table is managed. With one it is external: it includes any files
    already in that directory, and dropping it keeps them. Nothing is validated or unquoted, so a
    header is read as a row. Missing fields and ``\\N`` are null, and extra fields are ignored.
    """
    if spark.catalog.tableExists(name):
        existing_columns = spark.table(name).columns
        if existing_columns != list(columns):
            raise ValueError(
                f"table {name} exists with other columns: {existing_columns}"
            )
        return
    lines_table = lines_table_name(name)
    if not spark.catalog.tableExists(lines_table):
        spark.catalog.createTable(
            lines_table, location, "text", StructType().add("line", "string")
        )
    sep_pattern = re.escape(sep).replace("'", r"\x27")
    select_list = ", ".join(
        f"nullif(get(fields, {position}), r'{NULL_MARKER}') AS {_quote_identifier(column)}"
        for position, column in enumerate(columns)
    )
    split_query = f"SELECT split(line, r'{sep_pattern}') AS fields FROM {_quote_identifier(*lines_table.split('.'))}"
    spark.sql(
        f"CREATE VIEW {_quote_identifier(*name.split('.'))} AS SELECT {select_list} FROM ({split_query})"
    )


def lines_table_name(name: str) -> str:
    """Return the name of the text table that backs a delimited table."""
    return f"{name}_lines"


def load_table(spark: SparkSession, name: str, paths: Paths) -> None:
    """Append every line of the input files to a table, unchanged, leaving the files in place."""
    prepare_text_lines(read_lines(spark, paths), F.col("line")).write.insertInto(
        lines_table_name(name)
    )


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read an entire catalog table by name."""
    return spark.table(name)


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table, keeping its files. Managed tables are rejected to avoid data loss."""
    if spark.catalog.getTable(lines_table_name(name)).tableType != "EXTERNAL":
        raise ValueError(f"table {name} is not external")
    spark.sql("DROP VIEW IDENTIFIER(:name)", args={"name": name})
    spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": lines_table_name(name)})


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
