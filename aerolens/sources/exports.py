"""Round-trip-safe delimited export formats."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class DelimitedFormat:
    """A text format with RFC 4180 quoting. Surrounding whitespace is preserved; empty strings read back as null.

    Files are read in multiline mode, one per task, matching how they were written. Reading line by line
    would corrupt values with embedded newlines and drop whitespace-only rows.
    """

    separator: str
    header: bool

    def write(self, df: DataFrame, path: str) -> None:
        """Write one file per partition to the new directory ``path``."""
        df.write.options(**self._options()).csv(path)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        return (
            spark.read.schema(schema)
            .options(**self._options(), multiLine=True)
            .csv(path)
        )

    def _options(self) -> dict[str, str | bool]:
        return {
            "sep": self.separator,
            "header": self.header,
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "mode": "FAILFAST",
        }


CSV = DelimitedFormat(separator=",", header=True)
TSV = DelimitedFormat(separator="\t", header=False)
