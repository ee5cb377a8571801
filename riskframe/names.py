"""Column names and labels shared by all jobs."""

CLIENT_ID = "sk_id_curr"
LOAN_ID = "sk_id_prev"
CREDIT_ID = "sk_id_bureau"
INSTALMENT_KEY = (CLIENT_ID, LOAN_ID, "num_instalment_number")

DATASET = "dataset"
TARGET = "target"
SAMPLE = "sample"
SCORE = "pd"
FOLD = "fold"
SPLIT = "split"

# Values of the sample column: training rows and out-of-sample (holdout) rows. Reports add ALL.
TRAIN = "TRAIN"
OOS = "OOS"
ALL = "ALL"

# Identifier and label columns, which are never used as features.
IDENTITY_COLUMNS = (DATASET, CLIENT_ID, TARGET, SAMPLE)

SEED = 42
