"""A local Spark session, the sample tables, and the results of the jobs under test."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from loadlens.runtime import SESSION_SETTINGS
from tests.support import JobResult


def pytest_addoption(parser):
    parser.addoption(
        "--size",
        default="sf0.01",
        help="folder under TEST_DATA_DIR whose tables the jobs run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session that, like a cluster, runs a failed task again."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--size"))


@pytest.fixture(scope="session")
def table(data_dir):
    """Reads a sample table into pandas."""
    return lambda name: pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def started_jobs(request, spark, data_dir, tmp_path_factory):
    """Runs the jobs that a module's selected tests ask for, a few at a time and each only once."""

    def run(job, folder):
        options = (
            {"output_dir": str(folder)}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        return JobResult(job(spark, data_dir, **options).toArrow(), folder)

    marks = (
        item.get_closest_marker("job")
        for item in request.session.items
        if item.module is request.module
    )
    wanted = dict.fromkeys(mark.args[0] for mark in marks if mark)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            job: pool.submit(run, job, tmp_path_factory.mktemp(job.__name__))
            for job in wanted
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_jobs):
    """What the job named by the test's ``runs`` mark returned and wrote."""
    return started_jobs[request.node.get_closest_marker("job").args[0]].result()
