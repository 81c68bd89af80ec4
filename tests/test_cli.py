import pytest

from ordermill.__main__ import main, resolve
from ordermill.plans import loyalty


def test_resolve_names_jobs():
    assert resolve("loyalty.customer_spend") is loyalty.customer_spend
    with pytest.raises(SystemExit):
        resolve("loyalty._flagged")
    with pytest.raises(SystemExit):
        resolve("nowhere.job")


def test_main_writes_output(spark, data_root, tmp_path):
    out = tmp_path / "spend"
    main(["loyalty.customer_spend", f"{data_root}/sf0.001", "--output", str(out)])
    assert spark.read.parquet(str(out)).count() == loyalty.customer_spend(spark, f"{data_root}/sf0.001").count()
