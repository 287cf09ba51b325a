"""Sparse cell tables.

A cell table holds ``row_key, family, qualifier, value`` rows, one per cell;
a record view pivots one family into named columns.  Writes are rows of a log
ordered by ``seq``: the last write of a cell wins, a delete removes the cell
and leaves the rest of its row.  Replaying a log is a grouped ``max_by`` on
the write order, which Spark combines on the map side, so a row that receives
millions of writes still moves one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitepulse.functions.text import split_fields

CELL_KEY = ["row_key", "family", "qualifier"]
PROFILE_COLUMNS = ["city", "age", "username"]
RECORD_NAMES = ["city", "age", "username", "note"]
DEFAULT_SPEC = "rowkey,info:city,info:age,info:username"


def upsert_cells(mutations: DataFrame) -> DataFrame:
    """Each cell with the value and ``seq`` of its last put; deletes ignored."""
    last = F.max_by(F.struct("value", "seq"), "seq")
    return (mutations.where(F.col("op") == "put").groupBy(*CELL_KEY).agg(last.alias("_w"))
            .select(*CELL_KEY, "_w.value", "_w.seq"))


def delete_cells(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Cells without any delete in the log; other cells of the row remain."""
    deletes = mutations.where(F.col("op") == "delete").select(*CELL_KEY).distinct()
    return cells.join(deletes, CELL_KEY, "left_anti")


def replay_log(writes: DataFrame, order: Column | str = "seq") -> DataFrame:
    """Final state of each cell after applying writes in ``order``.

    ``writes`` has ``row_key, family, qualifier, value, op`` and the ordering
    column(s); the cell exists when its last write is a put.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    last = F.max_by(F.struct(F.col("op"), F.col("value"), order_col.alias("_o")), order_col)
    state = writes.groupBy(*CELL_KEY).agg(last.alias("_w"))
    return state.where(F.col("_w.op") == "put").select(*CELL_KEY, F.col("_w.value").alias("value"),
                                                       F.col("_w._o").alias("_order"))


def cell_state(mutations: DataFrame) -> DataFrame:
    """Cells after replaying the whole mutation log in ``seq`` order."""
    return replay_log(mutations).withColumnRenamed("_order", "seq")


#: Writes of the log, by ``seq``, that are looked at together for one cell.
WRITES_AT_ONCE = 1_000_000


def cell_history(mutations: DataFrame, writes_at_once: int = WRITES_AT_ONCE) -> DataFrame:
    """Which value each put wrote, from when it held and which write ended it.

    ``next_seq`` and ``valid_to`` belong to the next put or delete of the same
    cell; both are null for cells that still stand.

    A cell may receive most of the log's writes, so its writes are ordered
    within ranges of ``seq`` only.  Each range also gets the cell's first write
    of its next range, which ends the last one here.
    """
    span = F.floor(F.col("seq") / writes_at_once).alias("_range")
    writes = mutations.select(*CELL_KEY, span, "seq", "written_at", "value", (F.col("op") == "put").alias("_put"))
    firsts = writes.groupBy(*CELL_KEY, "_range").agg(F.min_by(F.struct("seq", "written_at"), "seq").alias("_first"))
    ranges = Window.partitionBy(*CELL_KEY).orderBy("_range")
    ends = (firsts.withColumn("_first", F.lead("_first").over(ranges)).where(F.col("_first").isNotNull())
            .select(*CELL_KEY, "_range", "_first.*", F.lit(None).cast("string").alias("value"), F.lit(False).alias("_put")))
    in_range = Window.partitionBy(*CELL_KEY, "_range").orderBy("seq")
    return (writes.unionByName(ends)
            .withColumns({"next_seq": F.lead("seq").over(in_range), "valid_to": F.lead("written_at").over(in_range)})
            .where("_put")
            .select("seq", *CELL_KEY, "value", F.col("written_at").alias("valid_from"), "next_seq", "valid_to"))


def scan_column(cells: DataFrame, family: str = "info", qualifier: str = "city") -> DataFrame:
    """One row per row having a cell in ``family``: that row's ``qualifier``
    value, null when missing."""
    q = F.col("qualifier") == qualifier
    return (cells.where(F.col("family") == family).groupBy("row_key")
            .agg(F.max(F.when(q, F.col("value"))).alias("value")))


def read_records(cells: DataFrame, names: list[str] | tuple[str, ...] = tuple(RECORD_NAMES),
                 family: str = "info") -> DataFrame:
    """Pivot one family into a record per row key with the named columns."""
    q = F.col("qualifier")
    return (cells.where(F.col("family") == family).groupBy("row_key")
            .agg(*[F.max(F.when(q == name, F.col("value"))).alias(name) for name in names]))


def list_cells(records: DataFrame, columns: list[str] | tuple[str, ...] = tuple(PROFILE_COLUMNS),
               family: str = "info") -> DataFrame:
    """Unpivot a keyed table into non-null ``row_key, family, qualifier, value`` cells."""
    cells = records.unpivot("row_key", list(columns), "qualifier", "value")
    return (cells.where(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))


def bulk_load(lines: DataFrame, columns: list[str] | tuple[str, ...] = tuple(PROFILE_COLUMNS),
              sep: str = ",") -> DataFrame:
    """Delimited ``key,c1,c2,...`` lines to one row per key.

    Fields are split at every ``sep`` with no trimming; missing fields are
    null and extra fields ignored; lines with an empty key are skipped.  When a
    key is loaded several times the line with the highest ``line_id`` wins.
    """
    fields = split_fields(F.col("value"), sep)
    rows = lines.select("line_id", F.get(fields, 0).alias("row_key"),
                        *[F.get(fields, i + 1).alias(c) for i, c in enumerate(columns)])
    rows = rows.where(F.col("row_key").isNotNull() & (F.col("row_key") != ""))
    last = F.max_by(F.struct(*columns), "line_id")
    return rows.groupBy("row_key").agg(last.alias("_r")).select("row_key", *[f"_r.{c}" for c in columns])


def parse_spec(spec: str) -> list[tuple[str, str]]:
    """``rowkey,f:q,...`` to the (family, qualifier) of fields 2, 3, ..."""
    entries = spec.split(",")
    out = []
    for entry in entries[1:]:
        family, sep, qualifier = entry.partition(":")
        if not sep:
            raise ValueError(f"spec entry {entry!r} is not family:qualifier")
        out.append((family, qualifier))
    return out


def spec_cells(lines: DataFrame, spec: str = DEFAULT_SPEC, sep: str = ",") -> DataFrame:
    """Every cell written by each line, with its ``line_id``.

    Field i (i >= 2) goes to spec entry i; missing fields write no cell.  The
    spec is a literal array zipped with the fields, so no join is needed.
    """
    targets = parse_spec(spec)
    fields = split_fields(F.col("value"), sep)
    spec_arr = (F.array(*[F.struct(F.lit(f).alias("family"), F.lit(q).alias("qualifier")) for f, q in targets])
                .cast("array<struct<family: string, qualifier: string>>"))
    pairs = F.arrays_zip(spec_arr.alias("s"), F.slice(fields, 2, len(targets)).alias("v"))
    rows = (lines.select("line_id", F.get(fields, 0).alias("row_key"), F.explode(pairs).alias("p"))
            .where(F.col("row_key").isNotNull() & (F.col("row_key") != "") & F.col("p.v").isNotNull()))
    return rows.select("line_id", "row_key", F.col("p.s.family").alias("family"),
                       F.col("p.s.qualifier").alias("qualifier"), F.col("p.v").alias("value"))


def spec_cell_load(lines: DataFrame, spec: str = DEFAULT_SPEC, sep: str = ",") -> DataFrame:
    """Cells loaded by spec; the highest ``line_id`` wins each cell."""
    cells = spec_cells(lines, spec, sep)
    last = F.max_by(F.col("value"), F.col("line_id"))
    return cells.groupBy(*CELL_KEY).agg(last.alias("value"))


def load_then_mutate(lines: DataFrame, mutations: DataFrame, spec: str = DEFAULT_SPEC) -> DataFrame:
    """Cells after a spec load followed by the mutation log.

    Loaded cells count as puts ordered before every mutation: the order key
    is (phase, position) with phase 0 for loads and 1 for mutations.
    """
    loads = spec_cells(lines, spec).select(
        *CELL_KEY, "value", F.lit("put").alias("op"),
        F.struct(F.lit(0).alias("phase"), F.col("line_id").alias("pos")).alias("_order"))
    muts = mutations.select(
        *CELL_KEY, "value", "op",
        F.struct(F.lit(1).alias("phase"), F.col("seq").alias("pos")).alias("_order"))
    return replay_log(loads.unionByName(muts), "_order").drop("_order")


def collect_values(lines: DataFrame, t: str | None = None, sep: str = ",") -> DataFrame:
    """User names of profile lines gathered per city, duplicates kept, sorted.

    Lines need at least four fields; city is field 2 and the name field 4.
    With ``t`` only names containing ``t`` are gathered (an empty list when
    none of a city's names match).
    """
    fields = split_fields(F.col("value"), sep)
    rows = (lines.select(fields.alias("_f")).where(F.size("_f") >= 4)
            .select(F.get("_f", 1).alias("city"), F.get("_f", 3).alias("name")))
    name = F.col("name") if t is None else F.when(F.col("name").contains(t), F.col("name"))
    return rows.groupBy("city").agg(F.sort_array(F.collect_list(name)).alias("names"))
