"""End-to-end jobs exposed as queries over a directory of the lender's tables, writing to shared scratch space.

Intermediate marts are deleted when the job that consumes them finishes.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.features.applications import (
    load_all_applications,
    load_labelled_applications,
)
from riskframe.features.mart import pack_mart, pack_short_list
from riskframe.features.short_list import SHORT_LIST
from riskframe.modeling.settings import FINAL_MODEL, BoostingSettings
from riskframe.names import CLIENT_ID, DATASET, SAMPLE, SCORE, TARGET
from riskframe.sources.tables import Tables
from riskframe.sources.workspace import new_scratch_path, scratch_folder
from riskframe.validation.comparison import evaluate_challenger
from riskframe.validation.samples import with_legacy_scores
