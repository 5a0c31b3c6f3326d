"""The rate table as headerless tab-separated text, and reading it back.

One line per row: exposure, band, positives, total and the rate with exactly four
decimals, separated by single tabs. Any Hadoop-compatible folder works as the target.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.session import NEW_ONLY


def rate_lines(rates: DataFrame, exposure: str = "received_for_free") -> DataFrame:
    """The text line of each rate-table row, as column ``line``."""
    return rates.select(
        F.concat_ws(
            "\t",
            F.col(exposure),
            F.col("band"),
            F.col("pos").cast("string"),
            F.col("n").cast("string"),
            F.format_string("%.4f", F.col("rate")),
        ).alias("line")
    )


def rate_table_sink(rates: DataFrame, folder: str, exposure: str = "received_for_free") -> None:
    """Writes the rate table's lines as text part files to ``folder``, which must not exist."""
    rate_lines(rates, exposure).write.mode(NEW_ONLY).text(folder)


def read_rate_table_text(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a written rate table, one row per line, as column ``line``."""
    return spark.read.text(folder).select(F.col("value").alias("line"))


def parse_rate_lines(lines: DataFrame) -> DataFrame:
    """received_for_free, band, pos and n parsed from rate-table text lines."""
    parts = F.split(F.col("line"), "\t")
    return lines.select(
        parts[0].alias("received_for_free"),
        parts[1].alias("band"),
        parts[2].try_cast("long").alias("pos"),
        parts[3].try_cast("long").alias("n"),
    )
