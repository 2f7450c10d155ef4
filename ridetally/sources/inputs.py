"""The five input tables, each a `NAME.parquet` file or directory under the data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridetally import schemas


@dataclass(frozen=True)
class InputTable:
    """An input table and its declared schema."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with the schema inferred from its files, for schema validation."""
        return spark.read.parquet(self.path(data_dir))


RENTALS = InputTable("hourly_rentals", schemas.RENTALS)
UPLOADS = InputTable("hourly_files", schemas.UPLOADS)
CORRECTIONS = InputTable("hourly_corrections", schemas.CORRECTIONS)
STATIONS = InputTable("stations", schemas.STATIONS)
CITIES = InputTable("cities", schemas.CITIES)
