"""Relational outputs through Spark's JDBC writer.

Appends go through ``write.jdbc`` in batches.  An upsert writes the rows to a
staging table and applies them in one transaction of standard SQL.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

# Column types of the word count table.  Databases allow 16,000 characters in a
# row whose characters take up to four bytes; some allow fewer or more.
WORDCOUNT_TYPES = "word VARCHAR(16000), wordcount BIGINT"


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000, column_types: str = WORDCOUNT_TYPES) -> None:
    """Append ``df`` to ``table``, which is created with ``column_types`` if absent."""
    (df.write.mode("append").option("batchsize", batch_size)
     .option("createTableColumnTypes", column_types)
     .jdbc(url, table, properties=properties or {}))


def upsert_statements(table: str, staging: str) -> list[str]:
    """Statements that overwrite the stored counts of staged words, then insert the new words.

    ``table`` needs no unique key: every stored row of a word gets its count.
    Words are compared by the column's collation, which must tell case apart.
    """
    return [
        f"UPDATE {table} SET wordcount = (SELECT s.wordcount FROM {staging} s WHERE s.word = {table}.word) "
        f"WHERE word IN (SELECT word FROM {staging})",
        f"INSERT INTO {table} (word, wordcount) SELECT s.word, s.wordcount FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.word = s.word)",
    ]


def upsert_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column_types: str = WORDCOUNT_TYPES, indexed: bool = False) -> None:
    """Write the counts in ``df`` (``word, wordcount``, each word once) over those in ``table``.

    The rows go to a staging table of their own, which is dropped afterwards,
    and from there to ``table`` in one transaction.  Running it again with the
    same rows leaves the same table.  ``indexed`` puts an index on the staged
    words; the database must allow one on a column of their type.
    """
    staging = f"{table}_{uuid4().hex[:12]}"
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    append_rows(df, url, staging, properties, column_types=column_types)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        statement = conn.createStatement()
        try:
            if indexed:
                statement.executeUpdate(f"CREATE INDEX {staging}_word ON {staging} (word)")
            for sql in upsert_statements(table, staging):
                statement.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            statement.executeUpdate(f"DROP TABLE {staging}")
            conn.commit()
    finally:
        conn.close()
