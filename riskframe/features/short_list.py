"""Input features of the production credit default model."""

# The 64 feature mart columns used by the model, in model input order.
SHORT_LIST = (
    "ext_source_2",
    "ext_source_3",
    "ext_source_1",
    "amt_credit_diff_amt_goods_price",
    "cred_term",
    "code_gender",
    "days_birth",
    "prev_app_days_last_due_1st_version_max_approved",
    "organization_type",
    "days_employed",
    "bki_repayment",
    "own_car_age",
    "inst_last6_dpd_mean",
    "amt_goods_price",
    "inst_glob_days_instalment_min_min",
    "name_education_type",
    "name_family_status",
    "prev_app_days_first_due_diff_days_last_due_v1_mean_approved",
    "bki_cred_closed_pct",
    "prev_app_amt_credit_to_amt_application_min_approved",
    "days_id_publish",
    "inst_glob_dpd_max_mean",
    "amt_annuity",
    "amt_annuity_to_prev_app_amt_annuity_max_approved",
    "flag_document_3",
    "prev_app_days_termination_max_approved",
    "bki_glob_days_credit_max",
    "inst_glob_ovr_payment_mean_mean",
    "inst_last4_payment_delta_days_mean",
    "prev_app_amt_credit_min_approved",
    "prev_app_days_decision_mean_refused",
    "bki_glob_amt_credit_max_overdue_max",
    "inst_last2_amt_instalment_max",
    "amt_annuity_to_prev_app_amt_annuity_mean_approved",
    "bki_last2_amt_credit_sum_debt_std",
    "occupation_type",
    "inst_last6_days_entry_payment_min",
    "inst_last2_amt_payment_mean",
    "bki_active_days_credit_max",
    "prev_app_days_last_due_1st_version_mean_approved",
    "region_rating_client_w_city",
    "bki_cred_active",
    "bki_last2_amt_credit_sum_debt_mean",
    "def_30_cnt_social_circle",
    "bki_last2_amt_credit_sum_min",
    "bki_active_amt_credit_sum_std",
    "inst_glob_payment_delta_days_std_min",
    "region_population_relative",
    "inst_glob_num_instalment_number_mean_max",
    "bki_active_amt_credit_sum_max",
    "prev_app_cnt_payment_max_refused",
    "dti",
    "inst_last4_days_entry_payment_min",
    "prev_app_amt_credit_std_refused",
    "bki_glob_amt_credit_sum_mean",
    "inst_last6_amt_payment_mean",
    "inst_glob_days_entry_payment_min_mean",
    "inst_last2_days_entry_payment_max",
    "inst_glob_num_instalment_number_max_max",
    "prev_app_amt_credit_to_amt_application_mean_approved",
    "bki_last2_amt_credit_max_overdue_mean",
    "inst_last2_payment_delta_days_mean",
    "amt_annuity_to_amt_income_total",
    "bki_last6_days_credit_mean",
)
