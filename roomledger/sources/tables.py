"""Readers for the stored tables of the housing data set.

Each table is one Parquet dataset named ``<table>.parquet`` inside a folder.
Readers return lazy DataFrames; column pruning and filters reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def rooms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rooms")


def students(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "students")


@dataclass(frozen=True)
class Intake:
    """Received JSON files: one row per file, and the records of each file by position."""

    files: DataFrame
    room_records: DataFrame
    student_records: DataFrame


def intake(spark: SparkSession, folder: str) -> Intake:
    return Intake(
        files=read_table(spark, folder, "intake_files"),
        room_records=read_table(spark, folder, "room_records"),
        student_records=read_table(spark, folder, "student_records"),
    )


def report_queries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_queries")


def room_places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "room_places")


def draft_queries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "draft_queries")
