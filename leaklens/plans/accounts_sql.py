"""Reference SQL for the exact account jobs (DuckDB dialect, raw tables as views under their names)."""

# Every column of the raw account table, and the ten features the detectors use.
ACCOUNT_COLUMNS = [
    "address", "avg_val_sent", "avg_val_received", "total_ether_sent", "total_ether_received",
    "total_ether_balance", "sent_tnx", "received_tnx", "total_transactions_including_tnx_to_create_contract",
    "unique_sent_to_addresses", "unique_received_from_addresses", "time_diff_between_first_and_last_mins",
    "number_of_created_contracts", "erc20_total_tnxs", "erc20_uniq_rec_tokens",
]
FEATURES = ACCOUNT_COLUMNS[1:11]

_present = " AND ".join(["address IS NOT NULL"] + [f"{c} IS NOT NULL AND NOT isnan({c})" for c in ACCOUNT_COLUMNS[1:]])
_feature_list = ", ".join(FEATURES)

PREPARED = f"""prepared AS (
  SELECT DISTINCT address, {", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in FEATURES)}
  FROM wallet_accounts WHERE {_present}
)"""

LONG = f"""long AS (UNPIVOT prepared ON {_feature_list} INTO NAME feature VALUE value)"""

STATS = """stats AS (SELECT feature, avg(value) AS center, stddev_samp(value) AS scale FROM long GROUP BY feature)"""

Z = """z AS (SELECT l.address, l.feature, l.value,
  CASE WHEN s.scale > 0 THEN (l.value - s.center) / s.scale END AS z, s.center, s.scale
  FROM long l JOIN stats s USING (feature))"""

FENCES = """fences AS (SELECT feature, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75
  FROM long GROUP BY feature)"""

OUTSIDE = """outside AS (SELECT l.address, l.feature,
  l.value < f.p25 - 1.5 * (f.p75 - f.p25) OR l.value > f.p75 + 1.5 * (f.p75 - f.p25) AS bad
  FROM long l JOIN fences f USING (feature))"""

COMPLETE_CASES = f"WITH {PREPARED} SELECT * FROM prepared"

STANDARDIZE = f"WITH {PREPARED}, {LONG}, {STATS}, {Z} SELECT * FROM z"

ZSCORE_OUTLIERS = f"""WITH {PREPARED}, {LONG}, {STATS}, {Z}
SELECT address, max(abs(z)) AS max_abs_z, coalesce(max(abs(z)) > 3, false) AS z_anomaly FROM z GROUP BY address"""

IQR_OUTLIERS = f"""WITH {PREPARED}, {LONG}, {FENCES}, {OUTSIDE}
SELECT address, count(*) FILTER (WHERE bad) > 0 AS iqr_anomaly, CAST(count(*) FILTER (WHERE bad) AS INTEGER) AS n_violations
FROM outside GROUP BY address"""

OUTLIER_COUNTS = f"""WITH {PREPARED}, {LONG}, {STATS}, {Z}, {FENCES}, {OUTSIDE}
SELECT z.feature, CAST(count(*) FILTER (WHERE abs(z.z) > 3) AS BIGINT) AS z_violations,
  CAST((SELECT count(*) FROM outside o WHERE o.feature = z.feature AND o.bad) AS BIGINT) AS iqr_violations
FROM z GROUP BY z.feature"""

HISTOGRAM = f"""WITH {PREPARED}, {LONG}, {STATS}, {Z},
m AS (SELECT address, max(abs(z)) AS v FROM z GROUP BY address),
r AS (SELECT min(v) AS lo, max(v) AS hi, count(v) AS n,
        CASE WHEN max(v) > min(v) THEN 50 ELSE 1 END AS nb,
        CASE WHEN max(v) > min(v) THEN (max(v) - min(v)) / 50 ELSE 0 END AS w
      FROM m WHERE v IS NOT NULL),
b AS (SELECT CASE WHEN r.w > 0 THEN least(floor((m.v - r.lo) / r.w) + 1, r.nb) ELSE 1 END AS bin, count(*) AS c
      FROM m, r WHERE m.v IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(range + 1 AS INTEGER) AS bin, r.* FROM r, range(r.nb) WHERE r.n > 0)
SELECT s.bin, s.lo + (s.bin - 1) * s.w AS lo, CASE WHEN s.bin = s.nb THEN s.hi ELSE s.lo + s.bin * s.w END AS hi,
  CAST(coalesce(b.c, 0) AS BIGINT) AS count,
  CASE WHEN s.w > 0 THEN coalesce(b.c, 0) / (s.n * s.w) ELSE 1.0 END AS density
FROM spine s LEFT JOIN b ON b.bin = s.bin"""


def null_profile(table: str, columns: list[str], floating: list[str]) -> str:
    def miss(c: str) -> str:
        return f"{c} IS NULL OR isnan({c})" if c in floating else f"{c} IS NULL"
    per = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {miss(c)}) AS missing, count(*) AS n, 1 AS k FROM {table}"
        for c in columns)
    return f"""WITH per AS ({per})
SELECT column_name, CAST(missing AS BIGINT) AS missing, missing / n AS missing_frac FROM per
UNION ALL SELECT '_all_', CAST(sum(missing) AS BIGINT), sum(missing) / (max(n) * {len(columns)}) FROM per"""


NULL_PROFILE = null_profile("wallet_accounts", ACCOUNT_COLUMNS, ACCOUNT_COLUMNS[1:])
