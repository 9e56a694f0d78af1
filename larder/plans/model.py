"""The lazily built model: raw tables -> staged -> dimensions -> facts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from larder.operators.staging import Staged, stage_all
from larder.operators.star import Dims, Facts, build_dims, build_facts
from larder.sources.raw import RawTables, read_raw


@dataclass(frozen=True)
class Model:
    raw: RawTables
    staged: Staged
    dims: Dims
    facts: Facts


def build_model(raw: RawTables) -> Model:
    staged = stage_all(raw)
    dims = build_dims(staged)
    return Model(raw=raw, staged=staged, dims=dims, facts=build_facts(staged, dims))


def load_model(spark: SparkSession, root: str) -> Model:
    """The whole model over the raw tables under ``root``, with nothing computed yet."""
    return build_model(read_raw(spark, root))
