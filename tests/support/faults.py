"""Fault injection helpers for tests."""

from pyspark import TaskContext


def inject_task_failures(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits all rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)
