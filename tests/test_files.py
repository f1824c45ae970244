import os

import pytest
from pyspark.sql import types as T

from tabstudy.sources import files
from tabstudy.sources.schemas import FOLD_SCORES
from tabstudy.sources.tables import read_table
from tests.oracle import assert_same


def test_csv_round_trip_keeps_values(spark, data_root, scratch):
    rows = read_table(spark, os.path.join(data_root, "sf0.01"), "fold_scores")
    path = os.path.join(scratch, "scores_csv")
    files.write_csv(rows, path)
    back = files.read_csv(spark, path, FOLD_SCORES)
    keys = ["run_id", "experiment", "set_index", "target", "half", "budget", "cv", "auc"]
    assert_same(back.toPandas(), rows.toPandas(), keys)
    with pytest.raises(FileExistsError):
        files.ensure_absent(spark, path)


def test_file_names_carry_target_and_half(spark, scratch):
    folder = os.path.join(scratch, "columns")
    os.makedirs(folder)
    # made-up selected-predictor files with an index column
    for target, half in (("heart_diagnosed", 1), ("heart_diagnosed", 2), ("lipoid_diagnosed", 1)):
        with open(os.path.join(folder, f"{target}_{half}.csv"), "w") as fh:
            fh.write("index,age,label\n0,50,True\n1,,False\n")
    schema = T.StructType([T.StructField("index", T.IntegerType()), T.StructField("age", T.IntegerType()),
                           T.StructField("label", T.BooleanType())])
    df = files.read_named_csvs(spark, os.path.join(folder, "*.csv"), schema, index_col="index")
    got = sorted(((r.target, r.half, r.age, r.label) for r in df.collect()), key=lambda x: (x[0], x[1], x[2] or -1))
    assert got[0] == ("heart_diagnosed", 1, None, False) and len(got) == 6
    assert df.columns == ["age", "label", "target", "half"]
