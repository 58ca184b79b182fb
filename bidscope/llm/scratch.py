"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidscope.plans.store import shared_dir


def saved(df: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder and read back.

    Later steps then start from files: nothing is computed twice, and a lost
    executor costs only its running tasks.  Each call writes a folder of its own.
    Rows are filed by the columns ``by``, which should be the last ones.
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "bidscope-llm", f"{name}-{uuid.uuid4().hex}")
    df.write.partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
