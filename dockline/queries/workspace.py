"""Scratch folders that let a job run without modifying its input tables."""

from __future__ import annotations

from functools import cache

from pyspark.sql import SparkSession

from dockline.plans.refresh import run_unless_current
from dockline.plans.training import train_models, training_input
from dockline.session import create_scratch_folder
from dockline.sources.database import Database, embedded_database
from dockline.sources.extracts import unpack_archive
from dockline.sources.releases import current_release
from dockline.sources.tables import read_table
from dockline.sources.warehouse import clone_warehouse, open_warehouse


def prepare_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived extracts into a new landing folder and return its path."""
    folder = create_scratch_folder(spark)
    unpack_archive(read_table(spark, data_dir, "extract_files"), folder)
    return folder


def create_warehouse_copy(spark: SparkSession, data_dir: str) -> str:
    """Clone the warehouse in ``data_dir`` into a scratch folder and return its path."""
    folder = create_scratch_folder(spark)
    clone_warehouse(spark, data_dir, folder)
    return folder


def create_model_copy(spark: SparkSession, model_dir: str) -> str:
    """Shallow-clone the current release of ``model_dir`` into a scratch folder and return its path."""
    source = current_release(spark, model_dir)
    draft = current_release(spark, create_scratch_folder(spark)).draft()
    for name, entry in source.entries.items():
        draft.link(name, source.paths(name), schema=entry.schema)
    return draft.publish(**source.notes).folder


def get_session_database(
    spark: SparkSession, url: str | None, embedded_name: str
) -> Database:
    """Return the database at ``url``, falling back to ``spark.dockline.jdbc.url`` and then to an embedded database."""
    url = url or spark.conf.get("spark.dockline.jdbc.url", None)
    return Database(spark, url) if url else embedded_database(spark, embedded_name)


@cache
def model_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the folder where this session saves the classifier for the warehouse in ``data_dir``."""
    return create_scratch_folder(spark)


def trained_model_folder(spark: SparkSession, data_dir: str) -> str:
    """Return ``model_folder``, training first if it has no model for the current warehouse data."""
    input_version = training_input(open_warehouse(spark, data_dir))
    return run_unless_current(
        spark,
        train_models,
        data_dir,
        model_folder(spark, data_dir),
        made_from=input_version,
    ).folder
