import os

import pytest

from tickertone.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so use one far from UTC with DST gaps at midnight.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        # Use small Arrow batches so that series and groups span multiple batches.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
        # Test inputs are tiny, so the optimizing JIT compiler would only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample data.")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
