"""Convert fitted parameters to native Spark ML models for prediction, feature importances and persistence.

Spark ML has no public model constructors, but its persistence format is guaranteed to be backward
compatible, so the parameters are written in that format and loaded back.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from functools import partial
from typing import Any, TypeVar

from pyspark.ml.regression import RegressionModel
from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.folders import Scratch
from tillworks.sources.inputs import create_parameter_table
from tillworks.sources.schemas import STRING, make_schema
from tillworks.workspace import get_shared_folder, run_concurrently

M = TypeVar("M", bound=RegressionModel)


def build_model_metadata(
    spark: SparkSession,
    model_cls: type[RegressionModel],
    params: Mapping[str, Any],
    **extra_metadata: int,
) -> str:
    """Build the JSON metadata that Spark ML saves with a ``model_cls`` model."""
    identity = {
        "class": f"org.apache.spark.ml.regression.{model_cls.__name__}",
        "uid": f"cart_{uuid.uuid4().hex[:12]}",
    }
    settings = {
        "sparkVersion": spark.version,
        "timestamp": 0,
        "paramMap": dict(params),
        "defaultParamMap": {},
    }
    return json.dumps(identity | settings | extra_metadata)


def build_spark_model(
    spark: SparkSession,
    model_cls: type[M],
    metadata: str,
    tables: Mapping[str, DataFrame],
) -> M:
    """Write ``metadata`` and the parameter ``tables`` to a temporary folder and load them as a Spark ML model."""
    temp_folder = Scratch(spark, get_shared_folder(spark))
    try:
        writes = {
            name: partial(df.write.parquet, f"{temp_folder.path}/{name}")
            for name, df in tables.items()
        }
        metadata_df = create_parameter_table(
            spark, [(metadata,)], make_schema(value=STRING)
        )
        run_concurrently(
            spark,
            {
                **writes,
                "metadata": partial(
                    metadata_df.write.text, f"{temp_folder.path}/metadata"
                ),
            },
        )
        return model_cls.read().session(spark).load(temp_folder.path)
    finally:
        temp_folder.release()
