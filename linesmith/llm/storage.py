"""Intermediate tables written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linesmith.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps read the files, so nothing is computed twice and a lost executor
    costs only its own tasks.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
