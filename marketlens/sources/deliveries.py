"""Raw tables that grow by deliveries.

Each raw table keeps the rows of every delivery as a partition of its own, so
a delivery writes only what it brings.  The list of applied deliveries is the
commit point for all tables at once: rows of a delivery that isn't on the list
yet are never read, and sending it again after a stop replaces them.  A
delivery that is on the list changes nothing when it is sent again.

Tables with a key hold the latest row of each key; all others hold every row
delivered, repeated ones included.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.layers import Layers
from marketlens.sources.schemas import TableSpec

NUMBER = "delivery_no"
APPLIED = "applied_deliveries"


def applied(layers: Layers) -> dict[str, int]:
    """Names and numbers of the deliveries applied so far (a few a day at most)."""
    if not layers.exists("raw", APPLIED):
        return {}
    return {row.delivery: row[NUMBER] for row in layers.read("raw", APPLIED).collect()}


def _store(layers: Layers, spec: TableSpec, rows: DataFrame, number: int) -> None:
    """Write one table's rows of one delivery, in place of an earlier attempt."""
    name = f"{spec.name}_delivered"
    path = layers.new_folder("raw", name)
    rows.select(*(F.col(c.name).cast(c.dtype) for c in spec.columns)).write.parquet(path)
    full = layers.table_name("raw", name)
    columns = ", ".join(f"`{c.name}` {c.dtype.simpleString()}" for c in spec.columns)
    layers.spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({columns}, {NUMBER} INT) USING parquet "
                     f"PARTITIONED BY ({NUMBER}) LOCATION '{layers.new_folder('raw', name)}'")
    layers.spark.sql(f"ALTER TABLE {full} ADD IF NOT EXISTS PARTITION ({NUMBER}={number}) LOCATION '{path}'")
    layers.spark.sql(f"ALTER TABLE {full} PARTITION ({NUMBER}={number}) SET LOCATION '{path}'")


def stored(layers: Layers, spec: TableSpec, number: int, key: str | None = None) -> DataFrame:
    """The rows of a table as they stand after delivery ``number``."""
    rows = layers.read("raw", f"{spec.name}_delivered").where(F.col(NUMBER) <= number)
    if key is None:
        return rows.select(*spec.names)
    return (rows.groupBy(key).agg(F.max_by(F.struct(*spec.names), NUMBER).alias("latest"))
            .select("latest.*"))


def _counts(layers: Layers, spec: TableSpec, number: int, key: str | None) -> DataFrame:
    """Rows that a delivery added and changed, and rows stored after it."""
    rows = layers.read("raw", f"{spec.name}_delivered").where(F.col(NUMBER) <= number)
    new = F.col(NUMBER) == number
    if key is None:
        return rows.agg(F.lit(spec.name).alias("table_name"), F.count_if(new).alias("rows_added"),
                        F.lit(0).cast("long").alias("rows_changed"), F.count(F.lit(1)).alias("row_count"))
    row = F.struct(*spec.names)
    per_key = rows.groupBy(key).agg(
        F.max_by(F.when(new, row), F.when(new, F.lit(1))).alias("now"),
        F.max_by(F.when(~new, row), F.when(~new, F.col(NUMBER))).alias("before"))
    return per_key.agg(F.lit(spec.name).alias("table_name"), F.count_if(F.col("before").isNull()).alias("rows_added"),
                       F.count_if(F.col("before").isNotNull() & F.col("now").isNotNull()
                                  & ~F.col("before").eqNullSafe(F.col("now"))).alias("rows_changed"),
                       F.count(F.lit(1)).alias("row_count"))


def receive(layers: Layers, delivery: str, tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec],
            keys: Mapping[str, str]) -> DataFrame:
    """Apply a delivery and return, per table, ``table_name``, ``rows_added``,
    ``rows_changed`` (stored rows replaced by different values) and
    ``row_count``.

    ``specs`` names all raw tables, the same ones each time; ``tables`` may
    lack some.  ``keys`` gives the key column of those where an arriving row
    replaces the stored one; a key comes once in a delivery."""
    layers.ensure("raw")
    known = applied(layers)
    number = known.get(delivery)
    again = number is not None
    if number is None:
        number = max(known.values(), default=0) + 1
        for name, spec in specs.items():
            _store(layers, spec, tables.get(name, layers.spark.createDataFrame([], spec.struct())), number)
        row = layers.spark.createDataFrame([*known.items(), (delivery, number)], f"delivery string, {NUMBER} int")
        layers.publish(row.coalesce(1), "raw", APPLIED)
    latest = max([number, *known.values()])
    for name, spec in specs.items():
        _show(layers, spec, latest, keys.get(name))
    counts = reduce(DataFrame.unionByName, [_counts(layers, spec, latest, keys.get(name)) for name, spec in specs.items()])
    if again:
        counts = counts.withColumns({"rows_added": F.lit(0).cast("long"), "rows_changed": F.lit(0).cast("long")})
    # One row per table, kept as it is now whatever arrives later.
    return layers.spark.createDataFrame(counts.collect(), counts.schema)


def _show(layers: Layers, spec: TableSpec, number: int, key: str | None) -> None:
    """Let the table's own name stand for its rows after delivery ``number``."""
    names = ", ".join(f"`{c}`" for c in spec.names)
    source = f"{layers.table_name('raw', spec.name + '_delivered')} WHERE {NUMBER} <= {number}"
    query = f"SELECT {names} FROM {source}" if key is None else (
        f"SELECT latest.* FROM (SELECT max_by(struct({names}), {NUMBER}) AS latest FROM {source} GROUP BY `{key}`)")
    layers.spark.sql(f"CREATE OR REPLACE VIEW {layers.table_name('raw', spec.name)} AS {query}")
