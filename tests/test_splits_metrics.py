import random

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from tabstudy.operators import association


def _flags_frame(spark, n=400, seed=3):
    """Made-up subjects with three skewed flags and a numeric score."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a = rng.random() < 0.7
        rows.append((1000 + 7 * i, a, rng.random() < (0.8 if a else 0.2), rng.random() < 0.05,
                     float(rng.randint(0, 20)) if rng.random() > 0.1 else None))
    schema = T.StructType([T.StructField("subject_id", T.LongType()), T.StructField("fa", T.BooleanType()),
                           T.StructField("fb", T.BooleanType()), T.StructField("fc", T.BooleanType()),
                           T.StructField("score", T.DoubleType())])
    return spark.createDataFrame(rows, schema), pd.DataFrame(rows, columns=[f.name for f in schema.fields])


def _brute_auc(scores, labels):
    pos, neg = scores[labels], scores[~labels]
    return ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))


def test_yule_q_constant_flag_and_symmetry(spark):
    df, pdf = _flags_frame(spark)
    df = df.withColumn("fd", df["fa"] & ~df["fa"])  # always false
    cont = association.flag_contingency(df, ["fa", "fb", "fc", "fd"])
    q = {(r.flag_a, r.flag_b): r for r in association.yule_q(cont).collect()}
    assert q[("fa", "fd")].q is None and q[("fa", "fd")].dissimilarity is None
    assert q[("fa", "fa")].q == 1.0 and q[("fa", "fb")].q == q[("fb", "fa")].q
    c = {(r.flag_a, r.flag_b): r for r in cont.collect()}
    r = c[("fa", "fb")]
    assert r.n_tt == int((pdf.fa & pdf.fb).sum()) and r.n_ff + r.n_ft + r.n_tf + r.n_tt == len(pdf)
