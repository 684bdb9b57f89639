"""Published tables: Parquet folders registered in the session catalog.

A streaming append goes through Spark's file sink, whose commit log makes each
micro-batch visible exactly once (a failed batch exposes nothing, a replayed
one is not duplicated). A batch result is written to a new folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def drop_name(spark: SparkSession, name: str) -> None:
    """Free the catalog name ``name``, be it a table or a view; its files stay."""
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {name}")


def register_table(spark: SparkSession, name: str, path: str, comment: str | None = None,
                   schema: T.StructType | None = None) -> None:
    """Point catalog table ``name`` at the Parquet folder ``path``, with a comment.

    With a ``schema`` the table has exactly those columns: folder names such as ``batch=3`` add none, and files written
    before a column existed give NULL for it.
    """
    drop_name(spark, name)
    if schema is not None:
        spark.catalog.createTable(name, path, "parquet", schema, comment, recursiveFileLookup="true")
        return
    comment_clause = f"COMMENT '{comment}'" if comment else ""
    spark.sql(f"CREATE TABLE {name} USING parquet {comment_clause} LOCATION '{path}'")
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.sql(f"MSCK REPAIR TABLE {name}")


def register_view(spark: SparkSession, name: str, folders: list[str], schema: T.StructType, comment: str | None = None,
                  where: str | None = None) -> None:
    """Make the columns of ``schema`` in Parquet ``folders`` readable as ``name``.

    ``where`` may refer to the stored rows as ``rows``. Without any folder the view is empty.
    """
    drop_name(spark, name)
    if folders:
        shared = os.path.commonprefix(folders).rpartition("/")[0] + "/"
        paths = folders[0] if len(folders) == 1 else shared + "{" + ",".join(f.removeprefix(shared) for f in folders) + "}"
        columns = ", ".join(f"rows.`{field.name}`" for field in schema)
        query = f"SELECT {columns} FROM parquet.`{paths}` AS rows" + (f" WHERE {where}" if where else "")
    else:
        columns = ", ".join(f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`" for field in schema)
        query = f"SELECT {columns} WHERE false"
    spark.sql(f"CREATE VIEW {name} " + (f"COMMENT '{comment}' " if comment else "") + f"AS {query}")


def write_batch(rows: DataFrame, path: str, epoch: int, partition_by: list[str] | None = None) -> None:
    """Write a micro-batch's rows to a folder of the batch's own, so that a replay after a failure replaces them."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch={epoch}")


def table_comment(spark: SparkSession, name: str) -> str | None:
    """The comment of catalog table ``name``, if any."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Comment'").collect()
    return rows[0]["data_type"] if rows else None


def start_append(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                 available_now: bool = True, partition_by: list[str] | None = None) -> StreamingQuery:
    """Start appending a stream to the Parquet folder ``path``."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def append_stream(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                  partition_by: list[str] | None = None) -> StreamingQuery:
    """Append everything the source has now, then stop; raises if a batch fails."""
    query = start_append(df, path, checkpoint, name, partition_by=partition_by)
    query.awaitTermination()
    return query


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new table at ``path``; an existing table there is never replaced."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    system, hadoop_path = _file_system(spark, path)
    return system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """The names in folder ``path``."""
    system, hadoop_path = _file_system(spark, path)
    return [entry.getPath().getName() for entry in system.listStatus(hadoop_path)]


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Move a folder to a new place on the same file system, where its files appear all at once."""
    system, source = _file_system(spark, path)
    destination = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    system.mkdirs(destination.getParent())
    if system.exists(destination) or not system.rename(source, destination):
        raise OSError(f"{path} can't be moved to {target}")


def replace_file(spark: SparkSession, path: str, text: str) -> None:
    """Set the content of a small ASCII file in one step: readers see the old text or the new one."""
    system, target = _file_system(spark, path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    written = hadoop.Path(f"{path}.{uuid.uuid4().hex[:12]}")
    out = system.create(written)
    out.writeBytes(text)
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
        written, target, how)
