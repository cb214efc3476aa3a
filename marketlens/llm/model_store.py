"""Persistence for trained classifiers, so later corpora can be scored with the same model.

A model is stored as a table with one row per field, serialized in NumPy's ``.npy`` format.
Pickling is disabled, so loading never executes stored code.
"""

from __future__ import annotations

import io
from dataclasses import asdict, fields
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from marketlens.llm.crf import ChainModel
from marketlens.llm.language import LanguageModel
from marketlens.schemas import InputError
from marketlens.sources.tables import Table

Model = TypeVar("Model", LanguageModel, ChainModel)


def save_model(
    spark: SparkSession, model: LanguageModel | ChainModel, path: str
) -> None:
    """Save ``model`` to ``path`` on any Spark-writable file system, overwriting any existing model."""
    rows = []
    for name, value in asdict(model).items():
        np.save(buffer := io.BytesIO(), value, allow_pickle=False)
        is_array = isinstance(value, np.ndarray)
        rows.append({"name": name, "is_array": is_array, "data": buffer.getvalue()})
    Table(spark, path).replace(spark.createDataFrame(pa.Table.from_pylist(rows)))


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load the model at ``path``, raising an error if it is missing or is not a ``model_class``."""
    values = {}
    for name, is_array, data in Table(spark, path).read().collect():
        array = np.load(io.BytesIO(data), allow_pickle=False)
        values[name] = array if is_array else array.tolist()
    if values.keys() != {field.name for field in fields(model_class)}:
        raise InputError(f"{path} holds no {model_class.__name__}")
    return model_class(**values)
