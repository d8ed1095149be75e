"""A stored ensemble scores new digits, and its uncertainties follow their definitions."""

import os

import numpy as np
import pytest
from leaklens.plans import digits


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_most_test_digits_are_recognised(spark, data_root, folder, tmp_path):
    root = os.path.join(data_root, folder)
    found = digits.digit_ensemble_scoring(spark, root, str(tmp_path)).toPandas()
    assert len(found) == spark.read.parquet(f"{root}/digit_images.parquet").where("subset = 'test'").count()
    known = found[found["label"].notna()]
    assert (known["pred"] == known["label"]).mean() >= 0.7
    assert np.allclose(np.stack(found["mean_probs"]).sum(axis=1), 1)
    assert (found["mi"] <= found["entropy"]).all() and (found["entropy"] <= np.log(10) + 1e-9).all()
    assert spark.read.parquet(f"{tmp_path}/history").select("member").distinct().count() == 5
