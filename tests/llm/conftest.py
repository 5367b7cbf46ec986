import pytest

from tillflow.operators.joins import BROADCAST_ROWS_SETTING, TASK_ROWS_SETTING


@pytest.fixture(params=["small", "as if large"])
def any_size(request, spark):
    """Run a test with default settings, then with large-corpus plans and tiny Arrow batches."""
    settings = {
        BROADCAST_ROWS_SETTING: "0",
        TASK_ROWS_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for name, value in settings.items() if request.param == "as if large" else ():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
