"""Jobs over the profile cell table: bulk loads, the mutation log, reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.operators import cells as c
from sitepulse.session import new_run_dir
from sitepulse.sinks.tables import write_new
from sitepulse.sources.tables import CELL_MUTATIONS, PROFILE_LINES, read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, PROFILE_LINES)


def _mutations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CELL_MUTATIONS)


def profile_bulk_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load profile lines into a keyed table and write it."""
    target = target or new_run_dir(spark, "profiles")
    write_new(c.bulk_load(_lines(spark, base)), target)
    return spark.read.parquet(target)


def spec_cell_load(spark: SparkSession, base: str, spec: str = c.DEFAULT_SPEC,
                   target: str | None = None) -> DataFrame:
    """Load profile lines as cells by a column spec and write the cells."""
    target = target or new_run_dir(spark, "profile-cells")
    write_new(c.spec_cell_load(_lines(spark, base), spec), target)
    return spark.read.parquet(target)


def list_cells(spark: SparkSession, base: str) -> DataFrame:
    """Non-null values of the bulk-loaded profile table as info cells."""
    return c.list_cells(c.bulk_load(_lines(spark, base)))


def upsert_cells(spark: SparkSession, base: str) -> DataFrame:
    """Each cell's last put from the mutation log."""
    return c.upsert_cells(_mutations(spark, base))


def delete_cells(spark: SparkSession, base: str) -> DataFrame:
    """Last puts of the cells that the log never deletes."""
    muts = _mutations(spark, base)
    return c.delete_cells(c.upsert_cells(muts), muts)


def cell_state(spark: SparkSession, base: str) -> DataFrame:
    """The cell table after replaying the whole mutation log in write order."""
    return c.cell_state(_mutations(spark, base))


def cell_history(spark: SparkSession, base: str) -> DataFrame:
    """Every value the cell table has held, from when and until which write."""
    return c.cell_history(_mutations(spark, base))


def scan_column(spark: SparkSession, base: str, family: str = "info", qualifier: str = "city") -> DataFrame:
    """One column of a family for every row having a cell in that family."""
    return c.scan_column(c.cell_state(_mutations(spark, base)), family, qualifier)


def read_records(spark: SparkSession, base: str,
                 names: tuple[str, ...] = tuple(c.RECORD_NAMES)) -> DataFrame:
    """The info cells of the cell table as one record per row key."""
    return c.read_records(c.cell_state(_mutations(spark, base)), names)


def current_profile_records(spark: SparkSession, base: str) -> DataFrame:
    """Profile records after a spec load followed by the mutation log."""
    cells = c.load_then_mutate(_lines(spark, base), _mutations(spark, base))
    return c.read_records(cells, tuple(c.RECORD_NAMES))


def collect_values(spark: SparkSession, base: str) -> DataFrame:
    """User names of the profile lines gathered per city, duplicates kept."""
    return c.collect_values(_lines(spark, base))


def collect_matching(spark: SparkSession, base: str, t: str = "o") -> DataFrame:
    """As collect_values, only names containing a substring (default o)."""
    return c.collect_values(_lines(spark, base), t)
