"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from ledgerline.session import RECOMMENDED_CONF, ship_library

TABLE_NAMES = ["daily_batches", "forum_history", "news_history", "crawled_pages", "feeds"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    builder = SparkSession.builder.master("local[4]").appName("ledgerline-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    builder = builder.config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    builder = builder.config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
    builder = builder.config("spark.driver.extraJavaOptions", f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    ship_library(session)
    yield session
    session.stop()
