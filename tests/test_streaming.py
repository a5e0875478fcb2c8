import pytest
from pyspark.sql import functions as F

from chargewise.operators.screening import screen
from chargewise.sources.tables import payments
from chargewise.streaming import screening
from tests.conftest import data_dir


@pytest.mark.parametrize("files", [2, 5])
def test_screening_does_not_depend_on_arrival(spark, tmp_path, files):
    """Payments arrive in scrambled order, months late, over a restart; results equal the batch job's."""
    tx = payments(spark, data_dir("sf0.001"))
    part = F.pmod(F.xxhash64("transaction_id"), F.lit(files))
    state = screening.ScreeningState(spark, str(tmp_path / "state"))
    for arrived in (part < files // 2, part >= files // 2):
        tx.where(arrived).repartition(files).write.mode("append").parquet(str(tmp_path / "feed"))
        screening.start_screening(screening.payment_stream(spark, str(tmp_path / "feed")), state,
                                  str(tmp_path / "checkpoint")).awaitTermination()
    assert state.emitted().count() == 0
    state.emit("final", final=True)
    got = state.emitted()
    want = screen(tx).select(*got.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
