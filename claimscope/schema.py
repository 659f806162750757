"""Column names and schemas of the claim tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw claims table, in load order; every column is text.
RAW_COLUMNS = [
    "DESYNPUF_ID", "CLM_ID", "SEGMENT", "CLM_FROM_DT", "CLM_THRU_DT", "PRVDR_NUM",
    "CLM_PMT_AMT", "NCH_PRMRY_PYR_CLM_PD_AMT", "AT_PHYSN_NPI", "OP_PHYSN_NPI",
    "OT_PHYSN_NPI", "CLM_ADMSN_DT", "ADMTNG_ICD9_DGNS_CD", "CLM_PASS_THRU_PER_DIEM_AMT",
    "NCH_BENE_IP_DDCTBL_AMT", "NCH_BENE_PTA_COINSRNC_LBLTY_AM",
    "NCH_BENE_BLOOD_DDCTBL_LBLTY_AM", "CLM_UTLZTN_DAY_CNT", "NCH_BENE_DSCHRG_DT",
    "CLM_DRG_CD", "ICD9_DGNS_CD_1", "ICD9_PRCDR_CD_1", "ICD9_DGNS_CD_2",
    "ICD9_DGNS_CD_3", "ICD9_PRCDR_CD_2",
]
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# The 22 columns the cleaning step works on (the three extra code columns are dropped).
WORKING_COLUMNS = RAW_COLUMNS[:22]

# The 15-column clean export, in export order.
EXPORT_COLUMNS = [
    "DESYNPUF_ID", "CLM_ID", "PRVDR_NUM", "CLM_FROM_DT", "CLM_THRU_DT", "CLM_PMT_AMT",
    "NCH_PRMRY_PYR_CLM_PD_AMT", "AT_PHYSN_NPI", "OP_PHYSN_NPI", "OT_PHYSN_NPI",
    "CLM_UTLZTN_DAY_CNT", "CLM_DRG_CD", "ADMTNG_ICD9_DGNS_CD", "ICD9_DGNS_CD_1",
    "ICD9_PRCDR_CD_1",
]
AMOUNT_COLUMNS = ["CLM_PMT_AMT", "NCH_PRMRY_PYR_CLM_PD_AMT"]
STAY_COLUMN = "CLM_UTLZTN_DAY_CNT"
NUMERIC_COLUMNS = AMOUNT_COLUMNS + [STAY_COLUMN]
DATE_COLUMNS = ["CLM_FROM_DT", "CLM_THRU_DT"]
PHYSICIAN_COLUMNS = ["AT_PHYSN_NPI", "OP_PHYSN_NPI", "OT_PHYSN_NPI"]
# Blank values in these columns become 'Unknown' during cleaning; the primary
# diagnosis is deliberately not among them.
UNKNOWN_FILLED_COLUMNS = PHYSICIAN_COLUMNS + ["ADMTNG_ICD9_DGNS_CD", "CLM_DRG_CD", "ICD9_PRCDR_CD_1"]

_TYPES = {c: T.DoubleType() for c in NUMERIC_COLUMNS}
_TYPES.update({c: T.DateType() for c in DATE_COLUMNS})
CLEAN_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in EXPORT_COLUMNS]
)

LABEL_COLUMNS = ["is_injected_fraud", "fraud_pattern"]
FRAUD_PATTERNS = ["billing_velocity", "upcoding", "physician_ring", "duplicate_billing"]

# The seven claim features, in model order.
FEATURE_COLUMNS = [
    "payment_zscore_in_drg",
    "los_zscore_in_drg",
    "payment_per_los",
    "provider_daily_claim_ct",
    "same_at_op_physician",
    "physician_pair_concentration",
    "patient_dx_drg_dup_ct",
]
# Features that are log-transformed before they enter a model.
LOGGED_FEATURES = ["payment_per_los", "provider_daily_claim_ct", "patient_dx_drg_dup_ct"]
# Identifying and raw columns kept in the feature table, before the features.
FEATURE_ID_COLUMNS = [
    "DESYNPUF_ID", "CLM_ID", "PRVDR_NUM", "AT_PHYSN_NPI", "OP_PHYSN_NPI",
    "CLM_DRG_CD", "CLM_PMT_AMT", "CLM_UTLZTN_DAY_CNT",
]
MODELS = ["isolation_forest", "cblof", "ecod", "ocsvm"]
