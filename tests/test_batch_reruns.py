"""Insert and save jobs run again, and stopped between their writes."""

import pytest

from agora.plans import batches
from agora.sources import tables as S
from tests.conftest import rows_of


@pytest.mark.parametrize(
    "job, table, source",
    [(batches.bulk_insert_users, "users", "users"), (batches.save_users, "users", "users"), (batches.insert_with_lookup, "questions", "questions")],
)
def test_a_second_run_adds_nothing(spark, medium, scratch, job, table, source):
    job(spark, medium, scratch)
    first = rows_of(S.read_latest(spark, f"{scratch}/{table}"))
    assert len(first) > spark.read.parquet(f"{medium}/{source}.parquet").count()
    job(spark, medium, scratch)
    assert rows_of(S.read_latest(spark, f"{scratch}/{table}")) == first


def test_a_stop_before_the_table_is_written_loses_nothing(spark, small, scratch, monkeypatch):
    want = rows_of(batches.save_users(spark, small))
    write = S.write_run

    def stop(df, table_dir, run_id=None):
        if table_dir.endswith("/users"):
            raise RuntimeError("stopped")
        return write(df, table_dir, run_id)

    monkeypatch.setattr(S, "write_run", stop)
    with pytest.raises(RuntimeError):
        batches.save_users(spark, small, scratch)
    monkeypatch.undo()
    assert rows_of(batches.save_users(spark, small, scratch)) == want
