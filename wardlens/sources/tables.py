"""Reading tables.

Each table lives at ``<root>/<name>.parquet``.  Hospital tables are read
under their declared schema: columns are cast to the declared type and a
declared column that the files lack is added as all NULL, so a report
never breaks on a deployment whose export dropped an optional column.
Only the columns a report selects reach the Parquet reader (Catalyst
prunes the rest), and filters on stored columns are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.schemas import HOSPITAL_SCHEMAS, REPORT_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, add absent ones as NULL.

    Names match without regard to case, as Spark resolves them.
    """
    present = {c.lower(): c for c in df.columns}
    return df.select(
        [
            (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table as stored, with no schema applied."""
    return spark.read.parquet(table_path(root, name))


def read_declared(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a hospital table under its declared schema."""
    return conform(read_table(spark, root, name), (HOSPITAL_SCHEMAS | REPORT_SCHEMAS)[name])


class Tables:
    """Lazy access to the tables under one root: ``Tables(spark, root).staff``.

    Hospital tables come back under their declared schema; any other name
    is read as stored.  Each table is opened once per instance (its file
    listing and footers are read then); the DataFrame stays lazy.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._read:
            if name in HOSPITAL_SCHEMAS or name in REPORT_SCHEMAS:
                self._read[name] = read_declared(self.spark, self.root, name)
            else:
                self._read[name] = read_table(self.spark, self.root, name)
        return self._read[name]
