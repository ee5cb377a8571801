"""Query wrappers for the streaming jobs. Each streams all available files of one table and returns the output."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.applications import load_labelled_applications
from riskframe.features.mart import build_mart
from riskframe.features.short_list import SHORT_LIST
from riskframe.modeling.settings import FINAL_MODEL, BoostingSettings
from riskframe.sources.schemas import SCHEMAS
from riskframe.sources.tables import Tables
from riskframe.sources.workspace import new_scratch_path, scratch_tables
from riskframe.streaming import histories
