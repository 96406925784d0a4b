"""The published star as one state: both dimensions and the sales fact change at the same moment.

The three objects of a state lie below one folder, and one table, ``gold.star``, spans them. Their own names are
views of it that read only their part. Pointing the table at the folder of the next state replaces all three
at once, so no query finds a fact next to the dimensions of another refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.sources.catalog import COMPRESSION, Catalog, create_table, publish_view, repoint, version_folder

STAR_TABLE = "star"
OBJECT = "object"


def new_state(catalog: Catalog) -> str:
    """A new, unused folder for the objects of one state."""
    return version_folder(catalog.location("gold", STAR_TABLE))


def write_object(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write one object of a state that no reader sees yet; returns it as stored."""
    path = f"{folder}/{OBJECT}={name}"
    rows.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_state(catalog: Catalog, folder: str, star: dict[str, DataFrame]) -> None:
    """Make the state in ``folder`` the published one. ``star`` has the objects written to it, by name.

    Columns that several objects have must have one type. Tables that held the objects before give way to
    views, one after the other; from then on every state replaces the one before as a whole.
    """
    table = catalog.table("gold", STAR_TABLE)
    if not catalog.exists("gold", STAR_TABLE):
        columns = {f.name: f for rows in star.values() for f in rows.schema}
        create_table(catalog, "gold", STAR_TABLE, T.StructType([*columns.values(), T.StructField(OBJECT, T.StringType())]),
                     in_folders=True)
    repoint(catalog.spark, table, folder)
    for name, rows in star.items():
        publish_view(catalog.spark, catalog.table("gold", name), _view_text(catalog, name, rows.columns))


def _view_text(catalog: Catalog, name: str, columns: list[str]) -> str:
    listed = ", ".join(f"`{c}`" for c in columns)
    return f"SELECT {listed} FROM {catalog.table('gold', STAR_TABLE)} WHERE {OBJECT} = '{name}'"


def is_in_state(catalog: Catalog, name: str) -> bool:
    """Whether a gold object is read from the published state, and not from a table or view of its own."""
    described = catalog.spark.sql(f"DESCRIBE TABLE EXTENDED {catalog.table('gold', name)}")
    text = described.where("col_name = 'View Text'").select("data_type").first()
    return text is not None and text[0] == _view_text(catalog, name, catalog.read("gold", name).columns)


def replace_object(catalog: Catalog, name: str, rows: DataFrame) -> None:
    """Publish a state in which one object has new ``rows`` and the others are copies of what they were."""
    folder, published = new_state(catalog), catalog.read("gold", STAR_TABLE)
    names = [r[0] for r in published.select(OBJECT).distinct().collect()]
    publish_state(catalog, folder, {n: write_object(rows if n == name else catalog.read("gold", n), folder, n)
                                    for n in names})
