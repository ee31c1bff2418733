import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from stockpulse.sources.tables import SCHEMAS

OTHER_SCHEMAS = {
    "inventory_history": "snapshot_id string, inventory_id string, quantity_on_hand int, as_of date",
    "review_action": (
        "action_id string, approval_id string, user_name string, action string, new_quantity int, new_supplier_id string, "
        "reason string, acted_at timestamp_ntz"
    ),
}


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stockpulse-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("stockpulse-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture()
def made_up(spark, scratch_dir):
    """A function that writes invented rows as tables and returns their folder.

    A table's first line names its columns; those it leaves out are NULL. Tables that aren't given are empty.
    """

    def write(**tables):
        for name, schema in {**SCHEMAS, **OTHER_SCHEMAS}.items():
            columns, *rows = tables.get(name, ["created_at"])
            full = spark.createDataFrame([], schema)
            part = ", ".join(f"{c} {full.schema[c].dataType.simpleString()}" for c in columns.split()) if rows else schema
            table = full.unionByName(spark.createDataFrame(rows, part), allowMissingColumns=True)
            table.coalesce(1).write.mode("overwrite").parquet(f"{scratch_dir}/{name}.parquet")
        return scratch_dir

    return write
