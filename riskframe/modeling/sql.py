"""Reference DuckDB SQL for class weights and category codes, used by the tests as an independent implementation."""

from riskframe.features.sql import CLEAN_APPLICATION_UNION
from riskframe.sources.schemas import CATEGORICAL_FORM_COLUMNS

CLASS_WEIGHTS = """
SELECT sk_id_curr, target, max(class_size) OVER () / class_size AS weight
FROM (
    SELECT sk_id_curr, target, count(*) OVER (PARTITION BY target) AS class_size
    FROM application_train JOIN train_markup USING (sk_id_curr) WHERE "sample" = 'TRAIN')"""

_CATEGORY_CODE_TEMPLATE = """(coalesce(list_position(
    (SELECT list(DISTINCT {0} ORDER BY {0}) FROM forms WHERE dataset = 'train' AND {0} NOT NULL), {0}), 0) - 1
)::INT AS {0}_code"""
ENCODE_CATEGORIES = f"""
WITH forms AS ({CLEAN_APPLICATION_UNION})
SELECT dataset, sk_id_curr, {", ".join(map(_CATEGORY_CODE_TEMPLATE.format, CATEGORICAL_FORM_COLUMNS))} FROM forms"""
