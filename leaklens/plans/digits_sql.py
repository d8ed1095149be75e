"""Reference SQL for the exact digit jobs (DuckDB dialect, raw tables as views under their names)."""

IMAGES = """imgs AS (
  SELECT vec_id AS sample_id, CAST(label AS INTEGER) AS label,
    list_transform(embedding, lambda e, i: (least(1.0, greatest(0.0, CAST(e AS DOUBLE) + 0.5
      + CASE WHEN (i - 1) % 10 = label THEN 0.15 ELSE 0.0 END)) - 0.1307) / 0.3081) AS pixels
  FROM embeddings
  WHERE label IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64
)"""

LOGITS = """logits AS (
  SELECT sample_id, CAST(m.member AS INTEGER) AS member, label,
    list_transform(range(10), lambda c: list_sum(list_transform(pixels,
      lambda p, j: p * ((((m.member + 1) * (c + 3) * j) % 7) - 3) / 10.0))) AS logits
  FROM imgs, range(5) m(member)
)"""

PROBS = """probs AS (
  SELECT sample_id, member, label, list_transform(logits, lambda v: exp(v - list_max(logits))
    / list_sum(list_transform(logits, lambda w: exp(w - list_max(logits))))) AS probs
  FROM logits
)"""

ENSEMBLE = """cls AS (SELECT sample_id, label, member, c, probs[c + 1] AS p FROM probs, range(10) r(c)),
agg AS (SELECT sample_id, label, c, avg(p) AS mean_p, var_samp(p) AS var_p FROM cls GROUP BY ALL),
ent AS (SELECT sample_id, avg(-list_sum(list_transform(probs, lambda v: v * ln(greatest(v, 1e-12))))) AS expected_entropy
        FROM probs GROUP BY sample_id),
ens AS (
  SELECT a.sample_id, a.label, list(a.mean_p ORDER BY a.c) AS mean_probs, avg(a.var_p) AS prob_var,
    any_value(e.expected_entropy) AS expected_entropy
  FROM agg a JOIN ent e USING (sample_id) GROUP BY a.sample_id, a.label
),
ensemble AS (
  SELECT sample_id, mean_probs, CAST(list_position(mean_probs, list_max(mean_probs)) - 1 AS INTEGER) AS pred,
    list_max(mean_probs) AS confidence,
    -list_sum(list_transform(mean_probs, lambda v: v * ln(greatest(v, 1e-12)))) AS entropy, expected_entropy,
    -list_sum(list_transform(mean_probs, lambda v: v * ln(greatest(v, 1e-12)))) - expected_entropy AS mi,
    prob_var, label
  FROM ens
)"""

EVIDENTIAL = """alpha AS (
  SELECT sample_id, label, list_transform(logits, lambda v: greatest(v, 0.0) + ln(1 + exp(-abs(v))) + 1) AS alpha
  FROM logits WHERE member = 0
),
evidential AS (
  SELECT sample_id, list_transform(alpha, lambda a: a / list_sum(alpha)) AS probs,
    CAST(list_position(alpha, list_max(alpha)) - 1 AS INTEGER) AS pred, 10.0 / list_sum(alpha) AS uncertainty, label
  FROM alpha
)"""

NORMALIZE_IMAGES = f"WITH {IMAGES} SELECT sample_id, pixels, label FROM imgs"

SCORE_MEMBERS = f"WITH {IMAGES}, {LOGITS} SELECT sample_id, member, logits, label FROM logits"

SOFTMAX_PREDICT = f"""WITH {IMAGES}, {LOGITS}, {PROBS}
SELECT sample_id, probs, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS pred,
  list_max(probs) AS confidence, label FROM probs WHERE member = 0"""

CLASSIFICATION_METRICS = f"""WITH {IMAGES}, {LOGITS}
SELECT member, CAST(count(*) AS BIGINT) AS n,
  avg(list_max(logits) + ln(list_sum(list_transform(logits, lambda v: exp(v - list_max(logits))))) - logits[label + 1]) AS loss,
  avg(CASE WHEN list_position(logits, list_max(logits)) - 1 = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM logits GROUP BY member"""

EVIDENTIAL_PREDICT = f"WITH {IMAGES}, {LOGITS}, {EVIDENTIAL} SELECT * FROM evidential"

ENSEMBLE_UNCERTAINTY = f"WITH {IMAGES}, {LOGITS}, {PROBS}, {ENSEMBLE} SELECT * FROM ensemble"

CONFUSION_MATRIX = f"""WITH {IMAGES}, {LOGITS}, {PROBS}, {ENSEMBLE}
SELECT CAST(t.t AS INTEGER) AS true_class, CAST(p.p AS INTEGER) AS pred_class,
  CAST(count(e.sample_id) AS BIGINT) AS n
FROM range(10) t(t) CROSS JOIN range(10) p(p) LEFT JOIN ensemble e ON e.label = t.t AND e.pred = p.p
GROUP BY 1, 2"""

PER_CLASS_ACCURACY = f"""WITH {IMAGES}, {LOGITS}, {PROBS}, {ENSEMBLE}
SELECT CAST(t.t AS INTEGER) AS class_id, CAST(count(e.sample_id) AS BIGINT) AS total,
  CAST(count(e.sample_id) FILTER (WHERE e.pred = e.label) AS BIGINT) AS correct,
  count(e.sample_id) FILTER (WHERE e.pred = e.label) / greatest(count(e.sample_id), 1) AS accuracy
FROM range(10) t(t) LEFT JOIN ensemble e ON e.label = t.t GROUP BY 1"""

UNCERTAINTY_SUMMARY = f"""WITH {IMAGES}, {LOGITS}, {PROBS}, {ENSEMBLE}, {EVIDENTIAL}
SELECT 'ensemble' AS method, avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS accuracy, avg(entropy) AS mean_entropy,
  avg(mi) AS mean_mi, avg(prob_var) AS mean_prob_var, CAST(NULL AS DOUBLE) AS mean_uncertainty FROM ensemble
UNION ALL
SELECT 'evidential', avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END), NULL, NULL, NULL, avg(uncertainty) FROM evidential"""
