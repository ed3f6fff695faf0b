"""The misdeclaration model on examined items it has not seen."""

import pytest

from tests.conftest import data_dir
from tradestar.plans import misdeclaration
from tradestar.sources.tables import read_table


def test_held_out_items(spark):
    folder = data_dir("sf0.1")
    precision, recall = misdeclaration.held_out_quality(read_table(spark, folder, "raw_records"), read_table(spark, folder, "audited_items"))
    print("precision", precision, "recall", recall)
    assert precision > 0.45 and recall > 0.45


def test_items_without_positive_amounts_and_missing_outcomes(spark):
    folder = data_dir("sf0.001")
    raw, audited = read_table(spark, folder, "raw_records"), read_table(spark, folder, "audited_items")
    model = misdeclaration.train_misdeclaration_model(raw, audited)
    odd = spark.createDataFrame([(None, None, None, None, "a"), ("99", "X", 0, 5, "b"), ("99", "X", 5, 7, "c")],
                                "posicion string, unidad_medida_estadistica string, cantidad_estadistica int, fob_dolar int, chapter string")
    rows = {r.chapter: r for r in misdeclaration.score_items(odd, model).collect()}
    assert [rows[k].misdeclared_probability is None for k in "abc"] == [True, True, False] and not rows["a"].flagged
    with pytest.raises(ValueError, match="both"):
        misdeclaration.train_misdeclaration_model(raw, audited.where("not misdeclared"))
