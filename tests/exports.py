"""CSV exports written from tables, as the source system writes them."""

from pyspark.sql import DataFrame


def write_export(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").options(
        header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss").csv(path)
