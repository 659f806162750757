"""Reference SQL for the jobs, in DuckDB's dialect, over the input tables registered as views.

Each statement states what its job returns, independently of how the Spark
job computes it; the tests run both and compare. Jobs whose output depends on
random draws (isolation forest, k-means, CBLOF, one-class SVM and what is built
on them) have no statement. Statements are assembled from shared pieces (the
blank test, number and date parsing, the cleaning steps, the feature table).
"""

from __future__ import annotations

# A number: optional sign, digits with an optional fraction (or a fraction alone), optional exponent.
NUMBER_REGEX = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def blank(c: str) -> str:
    return f"({c} IS NULL OR rtrim({c}, ' ') = '')"


def num(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}, ' '), '{NUMBER_REGEX}') THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END)"


def date(c: str) -> str:
    return f"CAST(COALESCE(TRY_STRPTIME({c}, '%Y%m%d'), TRY_STRPTIME({c}, '%Y-%m-%d')) AS DATE)"


def unknown_if_blank(c: str) -> str:
    return f"CASE WHEN {blank(c)} THEN 'Unknown' ELSE {c} END"


RAW_COLUMNS_SQL = (
    "DESYNPUF_ID, CLM_ID, SEGMENT, CLM_FROM_DT, CLM_THRU_DT, PRVDR_NUM, CLM_PMT_AMT, "
    "NCH_PRMRY_PYR_CLM_PD_AMT, AT_PHYSN_NPI, OP_PHYSN_NPI, OT_PHYSN_NPI, CLM_ADMSN_DT, "
    "ADMTNG_ICD9_DGNS_CD, CLM_PASS_THRU_PER_DIEM_AMT, NCH_BENE_IP_DDCTBL_AMT, "
    "NCH_BENE_PTA_COINSRNC_LBLTY_AM, NCH_BENE_BLOOD_DDCTBL_LBLTY_AM, CLM_UTLZTN_DAY_CNT, "
    "NCH_BENE_DSCHRG_DT, CLM_DRG_CD, ICD9_DGNS_CD_1, ICD9_PRCDR_CD_1, ICD9_DGNS_CD_2, "
    "ICD9_DGNS_CD_3, ICD9_PRCDR_CD_2"
)

ALL_PHYSICIANS_BLANK = f"({blank('AT_PHYSN_NPI')} AND {blank('OP_PHYSN_NPI')} AND {blank('OT_PHYSN_NPI')})"

# Cleaning steps as CTEs: negative ids, rows kept by the anti join, rows kept by the physician rule.
CLEANING_STEPS = f"""
neg_ids AS (
  SELECT DISTINCT CLM_ID FROM inpatient_claims
  WHERE {num('CLM_PMT_AMT')} < 0 OR {num('NCH_PRMRY_PYR_CLM_PD_AMT')} < 0
),
kept_negative AS (
  SELECT * FROM inpatient_claims r
  WHERE NOT EXISTS (SELECT 1 FROM neg_ids n WHERE n.CLM_ID IS NOT DISTINCT FROM r.CLM_ID)
),
kept_physician AS (
  SELECT * FROM kept_negative WHERE NOT {ALL_PHYSICIANS_BLANK}
)"""

CLEAN_CLAIMS_SELECT = f"""
SELECT DESYNPUF_ID, CLM_ID, PRVDR_NUM,
  {date('CLM_FROM_DT')} AS CLM_FROM_DT, {date('CLM_THRU_DT')} AS CLM_THRU_DT,
  {num('CLM_PMT_AMT')} AS CLM_PMT_AMT, {num('NCH_PRMRY_PYR_CLM_PD_AMT')} AS NCH_PRMRY_PYR_CLM_PD_AMT,
  {unknown_if_blank('AT_PHYSN_NPI')} AS AT_PHYSN_NPI, {unknown_if_blank('OP_PHYSN_NPI')} AS OP_PHYSN_NPI,
  {unknown_if_blank('OT_PHYSN_NPI')} AS OT_PHYSN_NPI, {num('CLM_UTLZTN_DAY_CNT')} AS CLM_UTLZTN_DAY_CNT,
  {unknown_if_blank('CLM_DRG_CD')} AS CLM_DRG_CD, {unknown_if_blank('ADMTNG_ICD9_DGNS_CD')} AS ADMTNG_ICD9_DGNS_CD,
  ICD9_DGNS_CD_1, {unknown_if_blank('ICD9_PRCDR_CD_1')} AS ICD9_PRCDR_CD_1
FROM kept_physician"""

CLEAN_CLAIMS_CTE = f"{CLEANING_STEPS},\nclaims AS ({CLEAN_CLAIMS_SELECT})"


def export_cell(c: str) -> str:
    return f"CASE WHEN {c} IN ('NULL', '') THEN NULL ELSE {c} END"


TYPED_EXPORT_SELECT = f"""
SELECT {export_cell('_c0')} AS DESYNPUF_ID, {export_cell('_c1')} AS CLM_ID, {export_cell('_c2')} AS PRVDR_NUM,
  {date(export_cell('_c3'))} AS CLM_FROM_DT, {date(export_cell('_c4'))} AS CLM_THRU_DT,
  {num(export_cell('_c5'))} AS CLM_PMT_AMT, {num(export_cell('_c6'))} AS NCH_PRMRY_PYR_CLM_PD_AMT,
  {export_cell('_c7')} AS AT_PHYSN_NPI, {export_cell('_c8')} AS OP_PHYSN_NPI, {export_cell('_c9')} AS OT_PHYSN_NPI,
  {num(export_cell('_c10'))} AS CLM_UTLZTN_DAY_CNT, {export_cell('_c11')} AS CLM_DRG_CD,
  {export_cell('_c12')} AS ADMTNG_ICD9_DGNS_CD, {export_cell('_c13')} AS ICD9_DGNS_CD_1,
  {export_cell('_c14')} AS ICD9_PRCDR_CD_1
FROM claims_export"""

TYPED_EXPORT_CTE = f"claims AS ({TYPED_EXPORT_SELECT})"
LABELLED_CTE = "claims AS (SELECT * FROM synthetic_claims)"

RAW_CLAIMS_QUALITY_PROFILE = f"""
SELECT CAST(count(*) AS BIGINT) AS TotalRows,
  CAST(count_if({num('CLM_PMT_AMT')} < 0) AS BIGINT) AS Negative_CLM_PMT_AMT,
  CAST(count_if({num('NCH_PRMRY_PYR_CLM_PD_AMT')} < 0) AS BIGINT) AS Negative_NCH_PRMRY_PYR_CLM_PD_AMT,
  CAST(count_if(NOT {blank('CLM_PMT_AMT')} AND {num('CLM_PMT_AMT')} IS NULL) AS BIGINT) AS Bad_CLM_PMT_AMT,
  CAST(count_if(NOT {blank('NCH_PRMRY_PYR_CLM_PD_AMT')} AND {num('NCH_PRMRY_PYR_CLM_PD_AMT')} IS NULL) AS BIGINT) AS Bad_NCH_PRMRY_PYR_CLM_PD_AMT,
  CAST(count_if(NOT {blank('CLM_UTLZTN_DAY_CNT')} AND {num('CLM_UTLZTN_DAY_CNT')} IS NULL) AS BIGINT) AS Bad_CLM_UTLZTN_DAY_CNT
FROM inpatient_claims"""

CLEAN_CLAIMS = f"WITH {CLEANING_STEPS}\n{CLEAN_CLAIMS_SELECT}"

CLEANING_ROW_AUDIT = f"""
WITH {CLEANING_STEPS}
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM inpatient_claims) AS raw_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM inpatient_claims) - (SELECT CAST(count(*) AS BIGINT) FROM kept_negative) AS negative_claim_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM kept_negative) - (SELECT CAST(count(*) AS BIGINT) FROM kept_physician) AS blank_physician_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM kept_physician) AS clean_rows,
  (SELECT CAST(count(CLM_ID) AS BIGINT) FROM neg_ids) AS negative_claim_ids"""

NEGATIVE_CLAIM_QUARANTINE = f"""
WITH {CLEANING_STEPS}
SELECT {RAW_COLUMNS_SQL} FROM inpatient_claims r
WHERE EXISTS (SELECT 1 FROM neg_ids n WHERE n.CLM_ID IS NOT DISTINCT FROM r.CLM_ID)"""

BLANK_PHYSICIAN_ROWS = f"""
WITH {CLEANING_STEPS}
SELECT {RAW_COLUMNS_SQL} FROM kept_negative WHERE {ALL_PHYSICIANS_BLANK}"""

_PAYMENT_TEXT_VALUE = f"(CASE WHEN CLM_PMT_AMT IS NOT NULL AND trim(CLM_PMT_AMT, ' ') = '' THEN 0.0 ELSE {num('CLM_PMT_AMT')} END)"

PAYMENT_RANGE_COUNTS = f"""
WITH {CLEANING_STEPS}
SELECT CASE
    WHEN {_PAYMENT_TEXT_VALUE} < 5000 THEN 'Under 5000'
    WHEN {_PAYMENT_TEXT_VALUE} BETWEEN 5000 AND 10000 THEN '5000-10000'
    WHEN {_PAYMENT_TEXT_VALUE} BETWEEN 10001 AND 15000 THEN '10001-15000'
    ELSE 'Over 15000' END AS Payment_Range,
  CAST(count(*) AS BIGINT) AS Count
FROM kept_physician GROUP BY 1"""

DIAGNOSIS_PATIENT_FREQUENCY = f"""
WITH {CLEAN_CLAIMS_CTE}
SELECT CAST(count(DISTINCT DESYNPUF_ID) AS BIGINT) AS patient_frequency, ICD9_DGNS_CD_1
FROM claims GROUP BY ICD9_DGNS_CD_1 ORDER BY patient_frequency DESC"""

PROVIDER_CLAIM_COUNTS = f"""
WITH {CLEAN_CLAIMS_CTE}
SELECT PRVDR_NUM, CAST(count(DISTINCT CLM_ID) AS BIGINT) AS claim_count
FROM claims GROUP BY PRVDR_NUM ORDER BY claim_count DESC"""

DATABASE_PREPROCESSING_RUN = f"""
WITH {CLEAN_CLAIMS_CTE}
SELECT 'project_clean' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM inpatient_claims
UNION ALL SELECT 'project_v2', count(*) FROM claims
UNION ALL SELECT 'diagnosisFREQUENCY', count(*) FROM (SELECT DISTINCT ICD9_DGNS_CD_1 FROM claims)
UNION ALL SELECT 'claimcountProvider', count(*) FROM (SELECT DISTINCT PRVDR_NUM FROM claims)"""

EXPORT_TYPED_CLAIMS = TYPED_EXPORT_SELECT

PAYMENT_SHARES = f"""
WITH {TYPED_EXPORT_CTE},
labels AS (SELECT * FROM (VALUES ('Under 5000', 1), ('5001-10000', 2), ('10001-15000', 3), ('Over 15000', 4)) t(payment_bucket, bucket_order)),
bucketed AS (
  SELECT CASE WHEN CLM_PMT_AMT > -1 AND CLM_PMT_AMT <= 5000 THEN 'Under 5000'
              WHEN CLM_PMT_AMT > 5000 AND CLM_PMT_AMT <= 10000 THEN '5001-10000'
              WHEN CLM_PMT_AMT > 10000 AND CLM_PMT_AMT <= 15000 THEN '10001-15000'
              WHEN CLM_PMT_AMT > 15000 THEN 'Over 15000' END AS payment_bucket
  FROM claims),
counts AS (SELECT payment_bucket, count(*) AS c FROM bucketed WHERE payment_bucket IS NOT NULL GROUP BY 1),
joined AS (SELECT l.payment_bucket, CAST(l.bucket_order AS INTEGER) AS bucket_order, CAST(COALESCE(c.c, 0) AS BIGINT) AS Count
           FROM labels l LEFT JOIN counts c USING (payment_bucket))
SELECT payment_bucket, bucket_order, Count,
  CASE WHEN sum(Count) OVER () > 0 THEN Count * 100.0 / sum(Count) OVER () END AS percentage
FROM joined ORDER BY bucket_order"""

_ROLES_CTE = f"""{TYPED_EXPORT_CTE},
att AS (SELECT DISTINCT AT_PHYSN_NPI AS physician FROM claims WHERE AT_PHYSN_NPI IS NOT NULL AND AT_PHYSN_NPI NOT IN ('', 'Unknown')),
opr AS (SELECT DISTINCT OP_PHYSN_NPI AS physician FROM claims WHERE OP_PHYSN_NPI IS NOT NULL AND OP_PHYSN_NPI NOT IN ('', 'Unknown')),
roles AS (
  SELECT COALESCE(a.physician, o.physician) AS physician,
    CASE WHEN a.physician IS NOT NULL AND o.physician IS NOT NULL THEN 'common'
         WHEN a.physician IS NOT NULL THEN 'attending_only' ELSE 'operating_only' END AS role
  FROM att a FULL OUTER JOIN opr o ON a.physician = o.physician)"""

PHYSICIAN_ROLES = f"WITH {_ROLES_CTE}\nSELECT physician, role FROM roles"

PHYSICIAN_OVERLAP = f"""
WITH {_ROLES_CTE},
labels AS (SELECT * FROM (VALUES ('Common Physicians', 'common'), ('Unique Attending Physicians', 'attending_only'),
                                 ('Unique Operating Physicians', 'operating_only')) t(physician_group, role)),
counts AS (SELECT role, count(*) AS c FROM roles GROUP BY role),
joined AS (SELECT physician_group, CAST(COALESCE(c, 0) AS BIGINT) AS physician_count FROM labels LEFT JOIN counts USING (role))
SELECT physician_group, physician_count,
  CASE WHEN sum(physician_count) OVER () > 0 THEN physician_count * 100.0 / sum(physician_count) OVER () END AS percentage
FROM joined"""

DRG_PEER_STATS = """
SELECT CLM_DRG_CD, CAST(count(*) AS BIGINT) AS claim_rows,
  CAST(count(CLM_PMT_AMT) AS BIGINT) AS payment_n, avg(CLM_PMT_AMT) AS payment_mean, NULLIF(stddev_samp(CLM_PMT_AMT), 0) AS payment_sd,
  CAST(count(CLM_UTLZTN_DAY_CNT) AS BIGINT) AS stay_n, avg(CLM_UTLZTN_DAY_CNT) AS stay_mean, NULLIF(stddev_samp(CLM_UTLZTN_DAY_CNT), 0) AS stay_sd
FROM synthetic_claims WHERE CLM_DRG_CD IS NOT NULL GROUP BY CLM_DRG_CD"""

PROVIDER_DAILY_CLAIM_COUNTS = """
SELECT PRVDR_NUM, CLM_FROM_DT, CAST(count(CLM_ID) AS BIGINT) AS claim_ct
FROM synthetic_claims WHERE PRVDR_NUM IS NOT NULL AND CLM_FROM_DT IS NOT NULL GROUP BY 1, 2"""

PHYSICIAN_PAIR_STATS = """
WITH filled AS (SELECT CLM_ID, COALESCE(AT_PHYSN_NPI, 'Unknown') AS AT_PHYSN_NPI, COALESCE(OP_PHYSN_NPI, 'Unknown') AS OP_PHYSN_NPI FROM synthetic_claims),
pairs AS (SELECT AT_PHYSN_NPI, OP_PHYSN_NPI, count(CLM_ID) AS pair_ct FROM filled GROUP BY 1, 2),
att AS (SELECT AT_PHYSN_NPI, sum(pair_ct) AS attending_ct FROM pairs GROUP BY 1),
opr AS (SELECT OP_PHYSN_NPI, sum(pair_ct) AS operating_ct FROM pairs GROUP BY 1)
SELECT p.AT_PHYSN_NPI, p.OP_PHYSN_NPI, CAST(pair_ct AS BIGINT) AS pair_ct, CAST(attending_ct AS BIGINT) AS attending_ct,
  CAST(operating_ct AS BIGINT) AS operating_ct,
  CASE WHEN p.AT_PHYSN_NPI = p.OP_PHYSN_NPI THEN 0.0 ELSE pair_ct / NULLIF(least(attending_ct, operating_ct), 0) END AS concentration
FROM pairs p JOIN att USING (AT_PHYSN_NPI) JOIN opr USING (OP_PHYSN_NPI)"""

EXCLUSIVE_PHYSICIAN_PAIRS = f"""
SELECT AT_PHYSN_NPI, OP_PHYSN_NPI, pair_ct, attending_ct, operating_ct FROM ({PHYSICIAN_PAIR_STATS}) s
WHERE concentration = 1.0 AND AT_PHYSN_NPI <> OP_PHYSN_NPI AND AT_PHYSN_NPI <> 'Unknown' AND OP_PHYSN_NPI <> 'Unknown'"""

# The feature table over a CTE named ``claims`` with the 15 export columns (and labels, if any).
FEATURE_STEPS = """
stats AS (
  SELECT CLM_DRG_CD, avg(CLM_PMT_AMT) AS pm, NULLIF(stddev_samp(CLM_PMT_AMT), 0) AS ps,
         avg(CLM_UTLZTN_DAY_CNT) AS sm, NULLIF(stddev_samp(CLM_UTLZTN_DAY_CNT), 0) AS ss
  FROM claims WHERE CLM_DRG_CD IS NOT NULL GROUP BY 1),
daily AS (
  SELECT PRVDR_NUM, CLM_FROM_DT, count(CLM_ID) AS ct FROM claims
  WHERE PRVDR_NUM IS NOT NULL AND CLM_FROM_DT IS NOT NULL GROUP BY 1, 2),
f1 AS (
  SELECT c.*,
    COALESCE((c.CLM_PMT_AMT - s.pm) / s.ps, 0.0) AS payment_zscore_in_drg,
    COALESCE((c.CLM_UTLZTN_DAY_CNT - s.sm) / s.ss, 0.0) AS los_zscore_in_drg,
    c.CLM_PMT_AMT / CASE WHEN c.CLM_UTLZTN_DAY_CNT < 1 THEN 1.0 ELSE c.CLM_UTLZTN_DAY_CNT END AS payment_per_los,
    d.ct AS provider_daily_claim_ct
  FROM claims c LEFT JOIN stats s ON c.CLM_DRG_CD = s.CLM_DRG_CD
  LEFT JOIN daily d ON c.PRVDR_NUM = d.PRVDR_NUM AND c.CLM_FROM_DT = d.CLM_FROM_DT),
filled AS (
  SELECT * REPLACE (COALESCE(AT_PHYSN_NPI, 'Unknown') AS AT_PHYSN_NPI, COALESCE(OP_PHYSN_NPI, 'Unknown') AS OP_PHYSN_NPI,
    COALESCE(DESYNPUF_ID, 'Unknown') AS DESYNPUF_ID, COALESCE(ICD9_DGNS_CD_1, 'Unknown') AS ICD9_DGNS_CD_1,
    COALESCE(CLM_DRG_CD, 'Unknown') AS CLM_DRG_CD)
  FROM f1),
pairs AS (SELECT AT_PHYSN_NPI, OP_PHYSN_NPI, count(CLM_ID) AS pair_ct FROM filled GROUP BY 1, 2),
att AS (SELECT AT_PHYSN_NPI, sum(pair_ct) AS a FROM pairs GROUP BY 1),
opr AS (SELECT OP_PHYSN_NPI, sum(pair_ct) AS o FROM pairs GROUP BY 1),
conc AS (
  SELECT AT_PHYSN_NPI, OP_PHYSN_NPI,
    CASE WHEN AT_PHYSN_NPI = OP_PHYSN_NPI THEN 0.0 ELSE pair_ct / NULLIF(least(a, o), 0) END AS physician_pair_concentration
  FROM pairs JOIN att USING (AT_PHYSN_NPI) JOIN opr USING (OP_PHYSN_NPI)),
cells AS (
  SELECT DESYNPUF_ID, ICD9_DGNS_CD_1, CLM_DRG_CD, CLM_FROM_DT, count(*) AS day_ct FROM filled
  WHERE CLM_FROM_DT IS NOT NULL GROUP BY 1, 2, 3, 4),
win AS (
  SELECT DESYNPUF_ID, ICD9_DGNS_CD_1, CLM_DRG_CD, CLM_FROM_DT,
    sum(day_ct) OVER (PARTITION BY DESYNPUF_ID, ICD9_DGNS_CD_1, CLM_DRG_CD ORDER BY CLM_FROM_DT
                      RANGE BETWEEN INTERVAL 5 DAYS PRECEDING AND INTERVAL 5 DAYS FOLLOWING) - 1 AS dup
  FROM cells),
features AS (
  SELECT f.*, CAST(f.AT_PHYSN_NPI = f.OP_PHYSN_NPI AS INTEGER) AS same_at_op_physician,
    k.physician_pair_concentration, CAST(COALESCE(w.dup, 0) AS BIGINT) AS patient_dx_drg_dup_ct
  FROM filled f
  LEFT JOIN conc k ON f.AT_PHYSN_NPI = k.AT_PHYSN_NPI AND f.OP_PHYSN_NPI = k.OP_PHYSN_NPI
  LEFT JOIN win w ON f.DESYNPUF_ID = w.DESYNPUF_ID AND f.ICD9_DGNS_CD_1 = w.ICD9_DGNS_CD_1
    AND f.CLM_DRG_CD = w.CLM_DRG_CD AND f.CLM_FROM_DT = w.CLM_FROM_DT)"""

FEATURE_COLUMNS_SQL = (
    "DESYNPUF_ID, CLM_ID, PRVDR_NUM, AT_PHYSN_NPI, OP_PHYSN_NPI, CLM_DRG_CD, CLM_PMT_AMT, CLM_UTLZTN_DAY_CNT, "
    "payment_zscore_in_drg, los_zscore_in_drg, payment_per_los, CAST(provider_daily_claim_ct AS BIGINT) AS provider_daily_claim_ct, "
    "same_at_op_physician, physician_pair_concentration, patient_dx_drg_dup_ct"
)

LABELLED_FEATURES_CTE = f"{LABELLED_CTE},{FEATURE_STEPS}"
SYNTHETIC_CLAIM_FEATURES = f"WITH {LABELLED_FEATURES_CTE}\nSELECT {FEATURE_COLUMNS_SQL}, is_injected_fraud, fraud_pattern FROM features"
RAW_CLAIM_FEATURES = f"WITH {CLEAN_CLAIMS_CTE},{FEATURE_STEPS}\nSELECT {FEATURE_COLUMNS_SQL} FROM features"
EXPORT_CLAIM_FEATURES = f"WITH {TYPED_EXPORT_CTE},{FEATURE_STEPS}\nSELECT {FEATURE_COLUMNS_SQL} FROM features"

PAYMENT_OUTLIERS_ASSIGNED_DRG = f"""
WITH {CLEAN_CLAIMS_CTE},{FEATURE_STEPS}
SELECT CLM_ID, DESYNPUF_ID, PRVDR_NUM, CLM_DRG_CD, CLM_PMT_AMT, payment_zscore_in_drg FROM features
WHERE payment_zscore_in_drg >= 3 AND CLM_DRG_CD NOT IN ('000', 'Unknown')"""

TOP_PAYMENT_OUTLIERS_IN_DRG = f"""
WITH {LABELLED_FEATURES_CTE}
SELECT CAST(row_number() OVER (ORDER BY payment_zscore_in_drg DESC, CLM_ID) AS INTEGER) AS rank,
  CLM_ID, DESYNPUF_ID, PRVDR_NUM, CLM_DRG_CD, CLM_PMT_AMT, payment_zscore_in_drg
FROM features ORDER BY payment_zscore_in_drg DESC, CLM_ID LIMIT 20"""

TOP_STAY_OUTLIERS_IN_DRG = f"""
WITH {LABELLED_FEATURES_CTE}
SELECT CAST(row_number() OVER (ORDER BY los_zscore_in_drg DESC, CLM_ID) AS INTEGER) AS rank,
  CLM_ID, PRVDR_NUM, CLM_DRG_CD, CLM_UTLZTN_DAY_CNT, los_zscore_in_drg
FROM features ORDER BY los_zscore_in_drg DESC, CLM_ID LIMIT 20"""

DUPLICATE_BILLING_CANDIDATES = f"""
WITH {LABELLED_FEATURES_CTE}
SELECT CLM_ID, DESYNPUF_ID, ICD9_DGNS_CD_1, CLM_DRG_CD, CLM_FROM_DT, patient_dx_drg_dup_ct
FROM features WHERE patient_dx_drg_dup_ct >= 1"""

PATTERN_FEATURE_MEANS = f"""
WITH {LABELLED_FEATURES_CTE}
SELECT COALESCE(fraud_pattern, 'none') AS fraud_pattern, CAST(count(*) AS BIGINT) AS claims,
  avg(payment_zscore_in_drg) AS mean_payment_zscore_in_drg, avg(los_zscore_in_drg) AS mean_los_zscore_in_drg,
  avg(payment_per_los) AS mean_payment_per_los, avg(provider_daily_claim_ct) AS mean_provider_daily_claim_ct,
  avg(same_at_op_physician) AS mean_same_at_op_physician, avg(physician_pair_concentration) AS mean_physician_pair_concentration,
  avg(patient_dx_drg_dup_ct) AS mean_patient_dx_drg_dup_ct
FROM features GROUP BY 1"""

PAYMENT_QUARTILE_EDGES = """
SELECT CAST(count(CLM_PMT_AMT) AS BIGINT) AS n,
  quantile_cont(CLM_PMT_AMT, 0.25) AS q1, quantile_cont(CLM_PMT_AMT, 0.5) AS q2, quantile_cont(CLM_PMT_AMT, 0.75) AS q3
FROM synthetic_claims"""

# Baskets over a CTE named ``claims``: six item columns (NULL where a bucket is missing).
BASKET_STEPS = f"""
edges AS (SELECT quantile_cont(CLM_PMT_AMT, 0.25) AS e1, quantile_cont(CLM_PMT_AMT, 0.5) AS e2,
                 quantile_cont(CLM_PMT_AMT, 0.75) AS e3 FROM claims),
item_cols AS (
  SELECT c.CLM_ID,
    'DRG=' || {unknown_if_blank('CLM_DRG_CD')} AS i1,
    'DX=' || {unknown_if_blank('ICD9_DGNS_CD_1')} AS i2,
    'PRC=' || {unknown_if_blank('ICD9_PRCDR_CD_1')} AS i3,
    CASE WHEN CLM_PMT_AMT IS NULL THEN NULL WHEN CLM_PMT_AMT <= e1 THEN 'pmt_low' WHEN CLM_PMT_AMT <= e2 THEN 'pmt_med'
         WHEN CLM_PMT_AMT <= e3 THEN 'pmt_high' ELSE 'pmt_very_high' END AS i4,
    CASE WHEN CLM_UTLZTN_DAY_CNT > 0 AND CLM_UTLZTN_DAY_CNT <= 2 THEN 'los_1-2'
         WHEN CLM_UTLZTN_DAY_CNT > 2 AND CLM_UTLZTN_DAY_CNT <= 5 THEN 'los_3-5'
         WHEN CLM_UTLZTN_DAY_CNT > 5 AND CLM_UTLZTN_DAY_CNT <= 10 THEN 'los_6-10'
         WHEN CLM_UTLZTN_DAY_CNT > 10 AND CLM_UTLZTN_DAY_CNT <= 1000 THEN 'los_10+' END AS i5,
    CASE WHEN {unknown_if_blank('AT_PHYSN_NPI')} = {unknown_if_blank('OP_PHYSN_NPI')} THEN 'SOLO_PHYSICIAN'
         ELSE 'PHYS_PAIR=' || {unknown_if_blank('AT_PHYSN_NPI')} || '_' || {unknown_if_blank('OP_PHYSN_NPI')} END AS i6
  FROM claims c CROSS JOIN edges),
n_baskets AS (SELECT count(*) AS n FROM claims)"""

CLAIM_BASKETS = f"""
WITH {LABELLED_CTE},{BASKET_STEPS}
SELECT CLM_ID, list_sort(list_filter([i1, i2, i3, i4, i5, i6], lambda x: x IS NOT NULL)) AS items FROM item_cols"""

BASKET_ITEM_COUNTS = f"""
WITH {LABELLED_CTE},{BASKET_STEPS},
items AS (SELECT unnest([i1, i2, i3, i4, i5, i6]) AS item FROM item_cols)
SELECT item, CAST(count(*) AS BIGINT) AS basket_ct, count(*) / (SELECT n FROM n_baskets) AS support
FROM items WHERE item IS NOT NULL GROUP BY item"""

# Frequent itemsets by brute force: every subset of the six item columns, counted with CUBE.
ITEMSET_STEPS = """
cube_counts AS (
  SELECT list_sort(list_filter([
      CASE WHEN grouping(i1) = 0 THEN i1 END, CASE WHEN grouping(i2) = 0 THEN i2 END,
      CASE WHEN grouping(i3) = 0 THEN i3 END, CASE WHEN grouping(i4) = 0 THEN i4 END,
      CASE WHEN grouping(i5) = 0 THEN i5 END, CASE WHEN grouping(i6) = 0 THEN i6 END], lambda x: x IS NOT NULL)) AS items,
    (grouping(i1) = 0 AND i1 IS NULL) OR (grouping(i2) = 0 AND i2 IS NULL) OR (grouping(i3) = 0 AND i3 IS NULL)
      OR (grouping(i4) = 0 AND i4 IS NULL) OR (grouping(i5) = 0 AND i5 IS NULL) OR (grouping(i6) = 0 AND i6 IS NULL) AS has_missing,
    count(*) AS basket_ct
  FROM item_cols GROUP BY CUBE (i1, i2, i3, i4, i5, i6)),
itemsets AS (
  SELECT items, array_to_string(items, ', ') AS itemset, CAST(len(items) AS INTEGER) AS n_items,
    CAST(basket_ct AS BIGINT) AS basket_ct, basket_ct / (SELECT n FROM n_baskets) AS support
  FROM cube_counts
  WHERE NOT has_missing AND len(items) > 0 AND basket_ct >= 0.01 * (SELECT n FROM n_baskets))"""

FREQUENT_ITEMSETS = f"""
WITH {LABELLED_CTE},{BASKET_STEPS},{ITEMSET_STEPS}
SELECT itemset, n_items, basket_ct, support FROM itemsets"""

RULE_STEPS = """
splits AS (
  SELECT array_to_string(list_filter(items, lambda x, i: (mask >> (i - 1)) & 1 = 1), ', ') AS antecedents,
         array_to_string(list_filter(items, lambda x, i: (mask >> (i - 1)) & 1 = 0), ', ') AS consequents,
         support
  FROM (SELECT items, support, unnest(range(1, (1 << n_items) - 1)) AS mask FROM itemsets WHERE n_items >= 2)),
rules AS (
  SELECT s.antecedents, s.consequents, a.support AS antecedent_support, c.support AS consequent_support, s.support,
    s.support / a.support AS confidence
  FROM splits s JOIN itemsets a ON a.itemset = s.antecedents JOIN itemsets c ON c.itemset = s.consequents)
SELECT antecedents, consequents, antecedent_support, consequent_support, support, confidence,
  confidence / consequent_support AS lift,
  support - antecedent_support * consequent_support AS leverage,
  CASE WHEN confidence = 1.0 THEN CAST('Infinity' AS DOUBLE) ELSE (1.0 - consequent_support) / (1.0 - confidence) END AS conviction
FROM rules WHERE confidence >= 0.5"""

SYNTHETIC_ASSOCIATION_RULES = f"WITH {LABELLED_CTE},{BASKET_STEPS},{ITEMSET_STEPS},{RULE_STEPS}"
RAW_ASSOCIATION_RULES = f"WITH {CLEAN_CLAIMS_CTE},{BASKET_STEPS},{ITEMSET_STEPS},{RULE_STEPS}"
EXPORT_ASSOCIATION_RULES = f"WITH {TYPED_EXPORT_CTE},{BASKET_STEPS},{ITEMSET_STEPS},{RULE_STEPS}"

TOP_RULES_BY_LIFT = f"""
SELECT CAST(row_number() OVER (ORDER BY lift DESC, antecedents, consequents) AS INTEGER) AS rank, *
FROM ({SYNTHETIC_ASSOCIATION_RULES}) r ORDER BY lift DESC, antecedents, consequents LIMIT 10"""

# Stand-in detectors over the labelled feature table.
STANDIN_STEPS = """
thresholds AS (
  SELECT quantile_cont(payment_zscore_in_drg, 0.95) AS t1, quantile_cont(provider_daily_claim_ct, 0.95) AS t2,
         quantile_cont(physician_pair_concentration, 0.95) AS t3, quantile_cont(patient_dx_drg_dup_ct, 0.95) AS t4
  FROM features),
flagged AS (
  SELECT f.*,
    CAST(COALESCE(payment_zscore_in_drg > t1, false) AS INTEGER) AS payment_z_is_fraud,
    CAST(COALESCE(provider_daily_claim_ct > t2, false) AS INTEGER) AS daily_count_is_fraud,
    CAST(COALESCE(physician_pair_concentration > t3, false) AS INTEGER) AS pair_concentration_is_fraud,
    CAST(COALESCE(patient_dx_drg_dup_ct > t4, false) AS INTEGER) AS duplicate_count_is_fraud
  FROM features f CROSS JOIN thresholds),
scored AS (
  SELECT *, CAST(payment_z_is_fraud + daily_count_is_fraud + pair_concentration_is_fraud + duplicate_count_is_fraud AS INTEGER)
    AS model_agreement_count
  FROM flagged)"""

STANDIN_CTE = f"{LABELLED_FEATURES_CTE},{STANDIN_STEPS}"

STANDIN_FEATURE_FLAGS = f"""
WITH {STANDIN_CTE}
SELECT CLM_ID, payment_z_is_fraud, daily_count_is_fraud, pair_concentration_is_fraud, duplicate_count_is_fraud,
  model_agreement_count, is_injected_fraud, fraud_pattern FROM scored"""

FLAGS_PER_MODEL = f"""
WITH {STANDIN_CTE}
SELECT * FROM (
  SELECT 'payment_z' AS model, CAST(sum(payment_z_is_fraud) AS BIGINT) AS flagged FROM scored
  UNION ALL SELECT 'daily_count', CAST(sum(daily_count_is_fraud) AS BIGINT) FROM scored
  UNION ALL SELECT 'pair_concentration', CAST(sum(pair_concentration_is_fraud) AS BIGINT) FROM scored
  UNION ALL SELECT 'duplicate_count', CAST(sum(duplicate_count_is_fraud) AS BIGINT) FROM scored)"""

AGREEMENT_DISTRIBUTION = f"""
WITH {STANDIN_CTE}
SELECT model_agreement_count, CAST(count(*) AS BIGINT) AS claims FROM scored GROUP BY 1 ORDER BY 1"""

REFERRAL_LIST = f"""
WITH {STANDIN_CTE}
SELECT CLM_ID, DESYNPUF_ID, PRVDR_NUM, model_agreement_count, is_injected_fraud, fraud_pattern
FROM scored WHERE model_agreement_count >= 3"""


def _metrics(name_sql: str, flag_sql: str, order: int) -> str:
    return f"""
  SELECT {name_sql} AS model, {order} AS _order,
    count_if(is_injected_fraud = 1 AND {flag_sql}) AS tp,
    count_if(is_injected_fraud <> 1 AND {flag_sql}) AS fp,
    count_if(is_injected_fraud = 1 AND NOT ({flag_sql})) AS fn
  FROM scored"""


METRIC_COLUMNS = """
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall"""

F1_COLUMN = "CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1"

_STANDIN_MODEL_ROWS = " UNION ALL ".join(
    _metrics(f"'{m}'", f"{m}_is_fraud = 1", i)
    for i, m in enumerate(["payment_z", "daily_count", "pair_concentration", "duplicate_count"])
)
_ENSEMBLE_ROWS = " UNION ALL ".join(
    _metrics(f"'ensemble_agree>={t}'", f"model_agreement_count >= {t}", 3 + t) for t in (1, 2, 3, 4)
)

MODEL_METRICS = f"""
WITH {STANDIN_CTE},
confusion AS ({_STANDIN_MODEL_ROWS}),
m AS (SELECT model, _order, {METRIC_COLUMNS} FROM confusion)
SELECT model, precision, recall, {F1_COLUMN} FROM m ORDER BY _order"""

VALIDATION_REPORT = f"""
WITH {STANDIN_CTE},
confusion AS ({_STANDIN_MODEL_ROWS} UNION ALL {_ENSEMBLE_ROWS}),
m AS (SELECT model, _order, {METRIC_COLUMNS} FROM confusion)
SELECT model, precision, recall, {F1_COLUMN} FROM m ORDER BY _order"""

ENSEMBLE_THRESHOLD_SWEEP = f"""
WITH {STANDIN_CTE},
confusion AS ({_ENSEMBLE_ROWS}),
m AS (SELECT model, _order, tp, fp, {METRIC_COLUMNS} FROM confusion)
SELECT CAST(_order - 3 AS INTEGER) AS threshold, CAST(tp + fp AS BIGINT) AS flagged, precision, recall, {F1_COLUMN}
FROM m ORDER BY threshold"""

VALIDATION_CURVE = f"""
SELECT CAST(split_part(model, '>=', 2) AS INTEGER) AS threshold, precision, recall, f1
FROM ({VALIDATION_REPORT}) r WHERE starts_with(model, 'ensemble_agree') ORDER BY threshold"""

RECALL_BY_FRAUD_PATTERN = f"""
WITH {STANDIN_CTE}
SELECT fraud_pattern, CAST(count(*) AS BIGINT) AS claims, avg(CAST(model_agreement_count >= 3 AS DOUBLE)) AS recall
FROM scored WHERE is_injected_fraud = 1 AND fraud_pattern IS NOT NULL GROUP BY 1"""

# Model inputs: the features with three logged, over the fit rows.
MODEL_INPUT_STEPS = """
inputs AS (
  SELECT CLM_ID, is_injected_fraud, fraud_pattern,
    payment_zscore_in_drg AS x0, los_zscore_in_drg AS x1,
    ln(1 + CASE WHEN payment_per_los < 0 THEN 0 ELSE payment_per_los END) AS x2,
    ln(1 + CASE WHEN provider_daily_claim_ct < 0 THEN 0 ELSE provider_daily_claim_ct END) AS x3,
    CAST(same_at_op_physician AS DOUBLE) AS x4, physician_pair_concentration AS x5,
    ln(1 + CASE WHEN patient_dx_drg_dup_ct < 0 THEN 0 ELSE patient_dx_drg_dup_ct END) AS x6,
    payment_zscore_in_drg IS NOT NULL AND los_zscore_in_drg IS NOT NULL AND payment_per_los IS NOT NULL
      AND provider_daily_claim_ct IS NOT NULL AND same_at_op_physician IS NOT NULL
      AND physician_pair_concentration IS NOT NULL AND patient_dx_drg_dup_ct IS NOT NULL AS fit
  FROM features),
fit AS (SELECT * FROM inputs WHERE fit),
scaling AS (
  SELECT count(*) AS n, avg(x0) AS m0, stddev_pop(x0) AS s0, avg(x1) AS m1, stddev_pop(x1) AS s1,
    avg(x2) AS m2, stddev_pop(x2) AS s2, avg(x3) AS m3, stddev_pop(x3) AS s3, avg(x4) AS m4, stddev_pop(x4) AS s4,
    avg(x5) AS m5, stddev_pop(x5) AS s5, avg(x6) AS m6, stddev_pop(x6) AS s6
  FROM fit)"""

_FEATURE_NAMES = [
    "payment_zscore_in_drg", "los_zscore_in_drg", "payment_per_los", "provider_daily_claim_ct",
    "same_at_op_physician", "physician_pair_concentration", "patient_dx_drg_dup_ct",
]

MODEL_INPUT_SCALING = f"""
WITH {LABELLED_FEATURES_CTE},{MODEL_INPUT_STEPS}
SELECT * FROM (
""" + "\n  UNION ALL ".join(
    f"SELECT '{name}' AS feature, CAST(n AS BIGINT) AS fit_rows, m{i} AS mean, s{i} AS sd FROM scaling"
    for i, name in enumerate(_FEATURE_NAMES)
) + ")"

STANDARDIZED_MODEL_INPUTS = f"""
WITH {LABELLED_FEATURES_CTE},{MODEL_INPUT_STEPS}
SELECT CLM_ID, [""" + ", ".join(
    f"CASE WHEN s{i} = 0 THEN 0.0 ELSE (x{i} - m{i}) / s{i} END" for i in range(7)
) + """] AS scaled
FROM fit CROSS JOIN scaling"""

# ECOD over the logged inputs of the fit rows.
ECOD_STEPS = """
long AS (
  """ + "\n  UNION ALL ".join(f"SELECT CLM_ID, {i} AS f, floor(x{i} * 1e9 + 0.5) / 1e9 AS v FROM fit" for i in range(7)) + """),
n_fit AS (SELECT count(*) AS n FROM fit),
value_counts AS (SELECT f, v, count(*) AS c FROM long GROUP BY f, v),
cum AS (SELECT f, v, c, sum(c) OVER (PARTITION BY f ORDER BY v ROWS UNBOUNDED PRECEDING) AS le FROM value_counts),
skew AS (SELECT f, skewness(v) AS sk FROM long GROUP BY f),
g AS (
  SELECT cum.f, v,
    CASE WHEN sk IS NULL OR isnan(sk) OR sk = 0
         THEN -ln(le / n) - ln((n - le + c) / n)
         ELSE greatest(-ln(le / n), -ln((n - le + c) / n)) END AS g
  FROM cum JOIN skew ON cum.f = skew.f CROSS JOIN n_fit),
ecod AS (
  SELECT r.CLM_ID, g0.g + g1.g + g2.g + g3.g + g4.g + g5.g + g6.g AS ecod_score
  FROM (SELECT CLM_ID, """ + ", ".join(f"floor(x{i} * 1e9 + 0.5) / 1e9 AS x{i}" for i in range(7)) + """ FROM fit) r
  JOIN g g0 ON g0.f = 0 AND g0.v = r.x0 JOIN g g1 ON g1.f = 1 AND g1.v = r.x1
  JOIN g g2 ON g2.f = 2 AND g2.v = r.x2 JOIN g g3 ON g3.f = 3 AND g3.v = r.x3
  JOIN g g4 ON g4.f = 4 AND g4.v = r.x4 JOIN g g5 ON g5.f = 5 AND g5.v = r.x5
  JOIN g g6 ON g6.f = 6 AND g6.v = r.x6),
ecod_t AS (SELECT quantile_cont(ecod_score, 0.95) AS t FROM ecod),
ecod_all AS (
  SELECT i.CLM_ID, i.is_injected_fraud, e.ecod_score,
    CAST(COALESCE(e.ecod_score > t, false) AS INTEGER) AS ecod_is_fraud
  FROM inputs i LEFT JOIN ecod e ON i.CLM_ID = e.CLM_ID CROSS JOIN ecod_t)"""

ECOD_CTE = f"{LABELLED_FEATURES_CTE},{MODEL_INPUT_STEPS},{ECOD_STEPS}"

ECOD_SCORES = f"WITH {ECOD_CTE}\nSELECT CLM_ID, ecod_score, ecod_is_fraud FROM ecod_all"

ECOD_VALIDATION_METRICS = f"""
WITH {ECOD_CTE},
c AS (SELECT count_if(is_injected_fraud = 1 AND ecod_is_fraud = 1) AS tp, count_if(is_injected_fraud <> 1 AND ecod_is_fraud = 1) AS fp,
             count_if(is_injected_fraud = 1 AND ecod_is_fraud <> 1) AS fn FROM ecod_all),
m AS (SELECT tp, fp, {METRIC_COLUMNS} FROM c)
SELECT 'ecod' AS model, CAST(tp + fp AS BIGINT) AS flagged, precision, recall, {F1_COLUMN} FROM m"""

ECOD_SCORE_HISTOGRAM = f"""
WITH {ECOD_CTE},
s AS (SELECT ecod_score AS x FROM ecod_all WHERE ecod_score IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 25 AS w, count(*) AS n FROM s),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS bin_low, lo + i * w AS bin_high FROM b, range(1, 26) t(i) WHERE n > 0)
SELECT bin, bin_low, bin_high,
  CAST((SELECT count(*) FROM s WHERE (x >= bin_low AND x < bin_high) OR (bin = 25 AND x >= bin_low)
        OR (bin = 1 AND (SELECT w FROM b) = 0)) AS BIGINT) AS score_ct
FROM bins ORDER BY bin"""

ECOD_SCORE_DENSITY = f"""
WITH {ECOD_CTE},
s AS (SELECT ecod_score AS x FROM ecod_all WHERE ecod_score IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd, count(*) AS n FROM s),
p AS (SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 199 AS x, lo, hi, sd * pow(n, -0.2) AS h, n
      FROM b, range(0, 200) t(i) WHERE n >= 2 AND sd > 0)
SELECT point, p.x, n * ((hi - lo) / 25) * (1.0 / n) * sum(exp(-pow((p.x - s.x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM p CROSS JOIN s GROUP BY point, p.x, lo, hi, h, n ORDER BY point"""


RAW_DUPLICATE_BILLING_CANDIDATES = f"""
WITH {CLEAN_CLAIMS_CTE},{FEATURE_STEPS}
SELECT CLM_ID, DESYNPUF_ID, ICD9_DGNS_CD_1, CLM_DRG_CD, CLM_FROM_DT, patient_dx_drg_dup_ct
FROM features WHERE patient_dx_drg_dup_ct >= 1"""

RAW_TOP_PAYMENT_OUTLIERS_IN_DRG = f"""
WITH {CLEAN_CLAIMS_CTE},{FEATURE_STEPS}
SELECT CAST(row_number() OVER (ORDER BY payment_zscore_in_drg DESC, CLM_ID NULLS FIRST, DESYNPUF_ID NULLS FIRST, CLM_PMT_AMT) AS INTEGER) AS rank,
  CLM_ID, DESYNPUF_ID, PRVDR_NUM, CLM_DRG_CD, CLM_PMT_AMT, payment_zscore_in_drg
FROM features ORDER BY payment_zscore_in_drg DESC, CLM_ID NULLS FIRST, DESYNPUF_ID NULLS FIRST, CLM_PMT_AMT LIMIT 20"""

RAW_EXCLUSIVE_PHYSICIAN_PAIRS = f"""
WITH {CLEAN_CLAIMS_CTE},
filled AS (SELECT CLM_ID, COALESCE(AT_PHYSN_NPI, 'Unknown') AS AT_PHYSN_NPI, COALESCE(OP_PHYSN_NPI, 'Unknown') AS OP_PHYSN_NPI FROM claims),
pairs AS (SELECT AT_PHYSN_NPI, OP_PHYSN_NPI, count(CLM_ID) AS pair_ct FROM filled GROUP BY 1, 2),
att AS (SELECT AT_PHYSN_NPI, sum(pair_ct) AS attending_ct FROM pairs GROUP BY 1),
opr AS (SELECT OP_PHYSN_NPI, sum(pair_ct) AS operating_ct FROM pairs GROUP BY 1)
SELECT p.AT_PHYSN_NPI, p.OP_PHYSN_NPI, CAST(pair_ct AS BIGINT) AS pair_ct, CAST(attending_ct AS BIGINT) AS attending_ct,
  CAST(operating_ct AS BIGINT) AS operating_ct
FROM pairs p JOIN att USING (AT_PHYSN_NPI) JOIN opr USING (OP_PHYSN_NPI)
WHERE p.AT_PHYSN_NPI <> p.OP_PHYSN_NPI AND p.AT_PHYSN_NPI <> 'Unknown' AND p.OP_PHYSN_NPI <> 'Unknown'
  AND pair_ct > 0 AND pair_ct = least(attending_ct, operating_ct)"""


EXPORT_PAYMENT_OUTLIERS_ASSIGNED_DRG = f"""
WITH {TYPED_EXPORT_CTE},{FEATURE_STEPS}
SELECT CLM_ID, DESYNPUF_ID, PRVDR_NUM, CLM_DRG_CD, CLM_PMT_AMT, payment_zscore_in_drg FROM features
WHERE payment_zscore_in_drg >= 3 AND CLM_DRG_CD NOT IN ('000', 'Unknown')"""


PROVIDER_VELOCITY_OUTLIERS = f"""
WITH {CLEAN_CLAIMS_CTE},
daily AS (
  SELECT PRVDR_NUM, CLM_FROM_DT, CAST(count(CLM_ID) AS BIGINT) AS claim_ct
  FROM claims WHERE PRVDR_NUM IS NOT NULL AND CLM_FROM_DT IS NOT NULL GROUP BY 1, 2
),
scored AS (
  SELECT *, avg(claim_ct) OVER own AS mean_ct, stddev_samp(claim_ct) OVER own AS sd_ct
  FROM daily WINDOW own AS (PARTITION BY PRVDR_NUM)
)
SELECT *, (claim_ct - mean_ct) / sd_ct AS velocity_zscore FROM scored
WHERE sd_ct > 0 AND (claim_ct - mean_ct) / sd_ct >= 3"""


# Every physician reaches the members of the group; the smallest one reached names it.
PHYSICIAN_RING_GROUPS = """
WITH RECURSIVE links AS (
  SELECT AT_PHYSN_NPI AS a, OP_PHYSN_NPI AS b FROM synthetic_claims
  WHERE AT_PHYSN_NPI <> OP_PHYSN_NPI AND AT_PHYSN_NPI NOT IN ('', 'Unknown') AND OP_PHYSN_NPI NOT IN ('', 'Unknown')
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
  SELECT a AS physician, b AS other FROM edges
  UNION
  SELECT r.physician, e.b FROM reached r JOIN edges e ON r.other = e.a
),
members AS (SELECT physician, min(other) AS group_id, count(*) AS group_physicians FROM reached GROUP BY 1),
volumes AS (SELECT group_id, count(*) AS group_claims FROM links JOIN members ON a = physician GROUP BY 1)
SELECT physician, group_id, group_physicians, group_claims FROM members JOIN volumes USING (group_id)"""


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL, for every job whose result is fixed by its inputs."""
    return {
        "raw_claims_quality_profile": RAW_CLAIMS_QUALITY_PROFILE,
        "clean_claims_export": CLEAN_CLAIMS,
        "cleaning_row_audit": CLEANING_ROW_AUDIT,
        "negative_claim_quarantine": NEGATIVE_CLAIM_QUARANTINE,
        "blank_physician_rows": BLANK_PHYSICIAN_ROWS,
        "payment_range_counts": PAYMENT_RANGE_COUNTS,
        "diagnosis_patient_frequency": DIAGNOSIS_PATIENT_FREQUENCY,
        "provider_claim_counts": PROVIDER_CLAIM_COUNTS,
        "database_preprocessing_run": DATABASE_PREPROCESSING_RUN,
        "raw_claim_features": RAW_CLAIM_FEATURES,
        "payment_outliers_assigned_drg": PAYMENT_OUTLIERS_ASSIGNED_DRG,
        "raw_duplicate_billing_candidates": RAW_DUPLICATE_BILLING_CANDIDATES,
        "raw_top_payment_outliers_in_drg": RAW_TOP_PAYMENT_OUTLIERS_IN_DRG,
        "raw_exclusive_physician_pairs": RAW_EXCLUSIVE_PHYSICIAN_PAIRS,
        "provider_velocity_outliers": PROVIDER_VELOCITY_OUTLIERS,
        "synthetic_claim_features": SYNTHETIC_CLAIM_FEATURES,
        "drg_peer_stats": DRG_PEER_STATS,
        "top_payment_outliers_in_drg": TOP_PAYMENT_OUTLIERS_IN_DRG,
        "top_stay_outliers_in_drg": TOP_STAY_OUTLIERS_IN_DRG,
        "provider_daily_claim_counts": PROVIDER_DAILY_CLAIM_COUNTS,
        "physician_pair_stats": PHYSICIAN_PAIR_STATS,
        "physician_ring_groups": PHYSICIAN_RING_GROUPS,
        "exclusive_physician_pairs": EXCLUSIVE_PHYSICIAN_PAIRS,
        "duplicate_billing_candidates": DUPLICATE_BILLING_CANDIDATES,
        "pattern_feature_means": PATTERN_FEATURE_MEANS,
        "standin_feature_flags": STANDIN_FEATURE_FLAGS,
        "flags_per_model": FLAGS_PER_MODEL,
        "agreement_distribution": AGREEMENT_DISTRIBUTION,
        "referral_list": REFERRAL_LIST,
        "model_metrics": MODEL_METRICS,
        "ensemble_threshold_sweep": ENSEMBLE_THRESHOLD_SWEEP,
        "recall_by_fraud_pattern": RECALL_BY_FRAUD_PATTERN,
        "validation_report": VALIDATION_REPORT,
        "validation_curve": VALIDATION_CURVE,
        "model_input_scaling": MODEL_INPUT_SCALING,
        "standardized_model_inputs": STANDARDIZED_MODEL_INPUTS,
        "ecod_scores": ECOD_SCORES,
        "ecod_score_histogram": ECOD_SCORE_HISTOGRAM,
        "ecod_score_density": ECOD_SCORE_DENSITY,
        "ecod_validation_metrics": ECOD_VALIDATION_METRICS,
        "streaming_clean_claims": CLEAN_CLAIMS,
        "streaming_quality_profile": RAW_CLAIMS_QUALITY_PROFILE,
        "streaming_provider_daily_counts": f"WITH {CLEAN_CLAIMS_CTE}\n" + """
SELECT PRVDR_NUM, CLM_FROM_DT, CAST(count(CLM_ID) AS BIGINT) AS claim_ct
FROM claims WHERE PRVDR_NUM IS NOT NULL AND CLM_FROM_DT IS NOT NULL GROUP BY 1, 2""",
        "streaming_duplicate_billing_alerts": f"""
WITH {LABELLED_FEATURES_CTE}
SELECT CLM_ID, DESYNPUF_ID, ICD9_DGNS_CD_1, CLM_DRG_CD, CLM_FROM_DT, patient_dx_drg_dup_ct AS partner_ct
FROM features WHERE patient_dx_drg_dup_ct >= 1""",
    }
