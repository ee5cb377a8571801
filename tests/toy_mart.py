"""A small synthetic data mart with a known signal, and model settings that train on it in about a second."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from riskframe.modeling.settings import BoostingSettings
from riskframe.sources.small_tables import create_local_table

FEATURES = ("strong", "weak", "gappy", "kind", "noise", "constant")
SMALL_MODEL_SETTINGS = BoostingSettings(
    n_estimators=6,
    learning_rate=0.3,
    num_leaves=8,
    max_child_share=0.03,
    colsample_bytree=1.0,
)


def create_toy_mart(spark: SparkSession, num_rows: int = 1500) -> DataFrame:
    """Create a synthetic data mart.

    Default risk increases with ``strong`` and ``weak``, when ``gappy`` is null, and when ``kind`` is "a" or "c".
    """
    rng = np.random.default_rng(11)
    mart = pd.DataFrame(
        {
            name: rng.normal(size=num_rows)
            for name in ("strong", "weak", "gappy", "noise")
        }
    )
    mart["gappy"] = mart.gappy.where(rng.random(num_rows) > 0.3)
    mart["kind"] = rng.choice(
        ["a", "b", "c", "it's", None, "rare"],
        num_rows,
        p=[0.25, 0.25, 0.2, 0.19, 0.1, 0.01],
    )
    log_odds = (
        -2.8
        + 2 * mart.strong
        + 0.8 * mart.weak
        + 1.5 * mart.gappy.isna()
        + 1.5 * mart.kind.isin(["a", "c"])
    )
    mart["target"] = (rng.random(num_rows) < 1 / (1 + np.exp(-log_odds))).astype(int)
    mart["sample"] = rng.choice(["TRAIN", "OOS", None], num_rows, p=[0.7, 0.28, 0.02])
    mart = mart.assign(
        sk_id_curr=np.arange(num_rows) + 2**40, constant=1, dataset="train"
    ).astype(object)
    mart.loc[num_rows - 100 :, ["dataset", "target", "sample"]] = ["test", None, None]
    schema = (
        "dataset string, sk_id_curr bigint, target int, sample string, "
        "strong double, weak double, gappy double, kind string, noise double, constant int"
    )
    return create_local_table(
        spark, schema, mart.where(mart.notna(), None).to_dict("records")
    )
