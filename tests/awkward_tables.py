"""A copy of the smallest sample tables with synthetic edge cases injected, within the limits of their key constraints.

The data has key skew (one client owns a third of each history table), a row duplicated hundreds of times, random nulls,
an all-null column, strings with quotes and line breaks, and one ID present in both the train and test applications.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.sources.schemas import SCHEMAS

_NON_NULLABLE_COLUMNS = {
    *(
        "sk_id_curr",
        "sk_id_prev",
        "sk_id_bureau",
        "num_instalment_number",
        "months_balance",
        "target",
    ),
    *("line_id", "file_name", "line_no"),
}
_EDGE_CASE_STRINGS = [
    'say "hi", twice',
    " padded ",
    "two\nlines",
    "dos\r\nline",
    "lone\rreturn",
    "back\\slash'",
    "#1 ${x}",
    "🙂",
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Write edge-case versions of all ten tables to ``output_dir``."""
    rng = random.Random(7)
    source_tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet") for name in SCHEMAS
    }
    rows = {name: table.to_pylist() for name, table in source_tables.items()}
    rows["bureau"] = list({row["sk_id_bureau"]: row for row in rows["bureau"]}.values())
    train = rows["application_train"]
    test = rows["application_test"]

    for name in [name for name in SCHEMAS if name != "legacy_fold_scores"]:
        for row in rows[name]:
            row.update(
                {
                    column: None
                    for column in row
                    if column not in _NON_NULLABLE_COLUMNS and rng.random() < 0.08
                }
            )
    for name in ("previous_application", "bureau", "installments_payments"):
        for row in rows[name][::3]:
            row["sk_id_curr"] = train[0]["sk_id_curr"]
    for row in rows["bureau_balance"][::3]:
        row["sk_id_bureau"] = rows["bureau"][0]["sk_id_bureau"]
    rows["installments_payments"][0]["days_instalment"] = 0
    for name in ("bureau", "bureau_balance", "installments_payments"):
        rows[name] += [rows[name][0]] * (len(rows[name]) // 2) + rows[name][::17]

    for row, text in zip(train[5::3], _EDGE_CASE_STRINGS * 4, strict=False):
        row["organization_type"] = text
    for row in train:
        row["home_area_score"] = None
    train[1].update(
        amt_income_total=0.0, cnt_fam_members=0, days_birth=-1, amt_annuity=-1.0
    )
    train[2].update(amt_income_total=-1.0, amt_goods_price=1e60, ext_source_1=-0.0)
    test[0]["sk_id_curr"] = train[0]["sk_id_curr"]

    for name, table in source_tables.items():
        rng.shuffle(rows[name])
        pq.write_table(
            pa.Table.from_pylist(rows[name], table.schema),
            output_dir / f"{name}.parquet",
        )
