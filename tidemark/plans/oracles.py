"""Reference SQL for jobs whose result SQL states exactly.

Each constant runs over views named after the tables (manifest,
pending_manifest, model_scores, model_weights) and returns the rows its job
must return. The test suite runs them in DuckDB and compares. They are
tests of the Spark jobs, not part of any job.
"""

from __future__ import annotations

# The manifest as the loader reads it: one row per passenger_id, NaN as NULL.
LOADED_MANIFEST_SQL = """
SELECT DISTINCT ON (passenger_id) passenger_id, survived, pclass, name, sex,
       CASE WHEN isnan(age) THEN NULL ELSE age END AS age, sibsp, parch, ticket,
       CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare, cabin, embarked, boat, body, home_dest
FROM manifest
"""

# The manifest with its stratified split: rank by the seeded MD5 draw within
# each class; holdout = ceil(0.3 n), test = ceil(holdout / 2), lowest first.
SPLIT_MANIFEST_SQL = f"""
WITH m AS ({LOADED_MANIFEST_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY survived ORDER BY
              ('0x' || substr(md5('42:split:' || passenger_id::VARCHAR), 1, 15))::BIGINT, passenger_id) AS rk,
         count(*) OVER (PARTITION BY survived) AS n
  FROM m)
SELECT * EXCLUDE (rk, n),
       CASE WHEN rk <= (((n * 3 + 9) // 10) + 1) // 2 THEN 'test'
            WHEN rk <= (n * 3 + 9) // 10 THEN 'val' ELSE 'train' END AS split
FROM r
"""

STRATIFIED_SPLIT_SQL = f"SELECT passenger_id, survived, split FROM ({SPLIT_MANIFEST_SQL})"

CLASS_DISTRIBUTION_SQL = f"""
WITH m AS ({LOADED_MANIFEST_SQL}), c AS (SELECT * FROM (VALUES (0), (1)) t(survived))
SELECT c.survived, count(m.passenger_id) AS count,
       coalesce(count(m.passenger_id) / (SELECT nullif(count(*), 0) FROM m), 0.0) AS share
FROM c LEFT JOIN m USING (survived) GROUP BY c.survived
"""

TICKET_COUNT_SQL = f"""
WITH m AS ({LOADED_MANIFEST_SQL})
SELECT passenger_id, CASE WHEN ticket IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY ticket) END AS ticket_count
FROM m
"""

HOME_DEST_BY_TICKET_SQL = f"""
WITH m AS ({LOADED_MANIFEST_SQL}),
f AS (SELECT ticket, arg_min(home_dest, passenger_id) AS first_dest FROM m
      WHERE ticket IS NOT NULL AND home_dest IS NOT NULL GROUP BY ticket)
SELECT passenger_id, coalesce(m.home_dest, f.first_dest, 'Unknown') AS home_dest
FROM m LEFT JOIN f USING (ticket)
"""

TICKET_DESTINATION_CONFLICTS_SQL = f"""
WITH m AS ({LOADED_MANIFEST_SQL})
SELECT ticket, count(*) AS rows, count(home_dest) AS known, count(DISTINCT home_dest) AS destinations,
       count(*) - count(home_dest) AS missing
FROM m WHERE ticket IS NOT NULL GROUP BY ticket HAVING count(DISTINCT home_dest) >= 2
"""

EXTRACT_TITLE_SQL = f"""
WITH m AS ({LOADED_MANIFEST_SQL})
SELECT passenger_id,
       CASE WHEN regexp_extract(name, ' ([A-Za-z]+)\\.', 1) IN ('Mr', 'Miss', 'Mrs', 'Master')
            THEN regexp_extract(name, ' ([A-Za-z]+)\\.', 1) ELSE 'Rare' END AS title
FROM m
"""

EXTRACT_DECK_SQL = f"""
WITH m AS ({LOADED_MANIFEST_SQL})
SELECT passenger_id, nullif(substr(cabin, 1, 1), '') AS deck FROM m
"""

LOG_FARE_SQL = f"""
WITH m AS ({LOADED_MANIFEST_SQL})
SELECT passenger_id, CASE WHEN fare > -1 THEN ln(1 + fare) END AS fare_log FROM m
"""

COHORT_FILTER_SQL = f"""
WITH m AS ({LOADED_MANIFEST_SQL})
SELECT passenger_id, age, fare FROM m
WHERE pclass = 3 AND sex = 'male' AND sibsp = 0 AND parch = 0 AND embarked = 'S' AND age > 60
"""

FARE_OUTLIERS_SQL = f"""
WITH m AS ({LOADED_MANIFEST_SQL}),
q AS (SELECT quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3 FROM m),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT passenger_id, fare, CASE WHEN fare < lower THEN 'low' ELSE 'high' END AS side, lower, upper
FROM m, f WHERE fare < lower OR fare > upper
"""

IMPUTE_FARE_MEDIAN_SQL = f"""
WITH s AS ({SPLIT_MANIFEST_SQL}),
med AS (SELECT split, median(fare) AS med FROM s GROUP BY split)
SELECT passenger_id, split, coalesce(fare, med) AS fare FROM s JOIN med USING (split)
"""

IMPUTE_AGE_BY_GROUP_SQL = f"""
WITH s AS ({SPLIT_MANIFEST_SQL}),
g AS (SELECT split, pclass, sex, median(age) AS gmed FROM s
      WHERE pclass IS NOT NULL AND sex IS NOT NULL GROUP BY ALL),
a AS (SELECT s.*, coalesce(s.age, g.gmed) AS age1 FROM s LEFT JOIN g USING (split, pclass, sex)),
f AS (SELECT split, median(age1) AS fmed FROM a GROUP BY split)
SELECT passenger_id, split, coalesce(age1, fmed) AS age, age IS NULL AS filled
FROM a JOIN f USING (split)
"""

SPLIT_BALANCE_SQL = f"""
WITH s AS ({SPLIT_MANIFEST_SQL}),
t AS (SELECT split, survived FROM s UNION ALL SELECT 'all', survived FROM s),
grid AS (SELECT * FROM (VALUES ('train'), ('val'), ('test'), ('all')) a(split),
                       (VALUES (0), (1)) b(survived)),
c AS (SELECT grid.split, grid.survived, count(t.survived) AS rows
      FROM grid LEFT JOIN t ON grid.split = t.split AND grid.survived = t.survived GROUP BY ALL),
z AS (SELECT split, sum(rows) AS split_rows FROM c GROUP BY split)
SELECT c.split, c.survived, c.rows, z.split_rows::BIGINT AS split_rows,
       z.split_rows / (SELECT split_rows FROM z WHERE split = 'all') AS split_share,
       CASE WHEN z.split_rows > 0 THEN c.rows / z.split_rows END AS class_share
FROM c JOIN z USING (split)
"""

GROUP_STATS_SQL = f"""
WITH s AS ({SPLIT_MANIFEST_SQL})
SELECT split, pclass, sex, avg(age) AS mean_age, median(age) AS median_age, count(age) AS count
FROM s WHERE pclass IS NOT NULL AND sex IS NOT NULL GROUP BY ALL
"""

CLASS_WEIGHTS_SQL = f"""
WITH s AS ({SPLIT_MANIFEST_SQL}), t AS (SELECT * FROM s WHERE split = 'train')
SELECT survived, count(*) AS rows,
       (SELECT count(*) FROM t) / ((SELECT count(DISTINCT survived) FROM t) * count(*)) AS weight
FROM t GROUP BY survived
"""

ACCURACY_BY_SPLIT_SQL = """
SELECT run_id, split, count(*) AS rows, count(*) FILTER (WHERE predicted = survived) AS correct,
       count(*) FILTER (WHERE predicted = survived) / count(*) AS accuracy
FROM model_scores GROUP BY run_id, split
"""

CONFUSION_MATRIX_SQL = """
WITH g AS (SELECT DISTINCT run_id, split FROM model_scores),
cells AS (SELECT * FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted))
SELECT g.run_id, g.split, cells.actual, cells.predicted, count(m.score_id) AS count
FROM g CROSS JOIN cells
LEFT JOIN model_scores m ON m.run_id = g.run_id AND m.split = g.split
     AND m.survived = cells.actual AND m.predicted = cells.predicted
GROUP BY ALL
"""

ROC_AUC_SQL = """
WITH pos AS (SELECT run_id, split, score FROM model_scores WHERE survived = 1),
neg AS (SELECT run_id, split, score FROM model_scores WHERE survived = 0),
g AS (SELECT run_id, split, count(*) FILTER (WHERE survived = 1) AS p,
             count(*) FILTER (WHERE survived = 0) AS n FROM model_scores GROUP BY ALL),
pairs AS (SELECT pos.run_id, pos.split,
                 sum(CASE WHEN pos.score > neg.score THEN 1.0 WHEN pos.score = neg.score THEN 0.5 ELSE 0 END) AS u
          FROM pos JOIN neg USING (run_id, split) GROUP BY ALL)
SELECT g.run_id, g.split, CASE WHEN p > 0 AND n > 0 THEN u / (p * n) END AS roc_auc
FROM g LEFT JOIN pairs USING (run_id, split)
"""

SCORE_WITH_WEIGHTS_SQL = """
WITH p AS (SELECT passenger_id, pclass::DOUBLE AS pclass, CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
                  sibsp::DOUBLE AS sibsp, parch::DOUBLE AS parch, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare,
                  CASE WHEN sex = 'male' THEN 1.0 ELSE 0.0 END AS sex_male,
                  CASE WHEN embarked = 'C' THEN 1.0 ELSE 0.0 END AS embarked_C,
                  CASE WHEN embarked = 'Q' THEN 1.0 ELSE 0.0 END AS embarked_Q
           FROM pending_manifest),
w AS (SELECT DISTINCT model_id, feature, weight FROM model_weights),
z AS (SELECT m.model_id, p.passenger_id,
             coalesce(max(w.weight) FILTER (WHERE w.feature = 'intercept'), 0)
             + sum(CASE w.feature WHEN 'pclass' THEN w.weight * p.pclass WHEN 'age' THEN w.weight * p.age
                     WHEN 'sibsp' THEN w.weight * p.sibsp WHEN 'parch' THEN w.weight * p.parch
                     WHEN 'fare' THEN w.weight * p.fare WHEN 'sex_male' THEN w.weight * p.sex_male
                     WHEN 'embarked_C' THEN w.weight * p.embarked_C WHEN 'embarked_Q' THEN w.weight * p.embarked_Q
                     ELSE 0 END)
             + CASE WHEN bool_or(w.feature <> 'intercept' AND (
                   (w.feature = 'age' AND p.age IS NULL) OR (w.feature = 'fare' AND p.fare IS NULL)))
                    THEN NULL ELSE 0 END AS z
      FROM (SELECT DISTINCT model_id FROM w) m CROSS JOIN p JOIN w ON w.model_id = m.model_id
      GROUP BY m.model_id, p.passenger_id)
SELECT model_id, passenger_id, 1 / (1 + exp(-z)) AS probability,
       CASE WHEN z IS NULL THEN NULL WHEN 1 / (1 + exp(-z)) > 0.5 THEN 1 ELSE 0 END AS predicted
FROM z
"""

VALUE_COUNTS_SQL = f"""
WITH m AS ({LOADED_MANIFEST_SQL}),
p AS (SELECT 'sex' AS column_name, sex AS value FROM m UNION ALL SELECT 'embarked', embarked FROM m
      UNION ALL SELECT 'ticket', ticket FROM m UNION ALL SELECT 'cabin', cabin FROM m
      UNION ALL SELECT 'boat', boat FROM m UNION ALL SELECT 'home_dest', home_dest FROM m)
SELECT column_name, value, count(*) AS count FROM p WHERE value IS NOT NULL GROUP BY ALL
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH m AS ({LOADED_MANIFEST_SQL}),
p AS (SELECT 'survived' AS c, survived::DOUBLE AS x FROM m UNION ALL SELECT 'pclass', pclass FROM m
      UNION ALL SELECT 'age', age FROM m UNION ALL SELECT 'sibsp', sibsp FROM m
      UNION ALL SELECT 'parch', parch FROM m UNION ALL SELECT 'fare', fare FROM m
      UNION ALL SELECT 'body', body FROM m)
SELECT c AS column_name, count(x) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max
FROM p GROUP BY c
"""

BOX_STATS_SQL = f"""
WITH m AS ({LOADED_MANIFEST_SQL}),
p AS (SELECT 'age' AS feature, age AS x FROM m UNION ALL SELECT 'fare', fare FROM m),
q AS (SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM p GROUP BY feature),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.feature, q1, median, q3, iqr, lower_fence, upper_fence,
       min(x) FILTER (WHERE x >= lower_fence) AS lower_whisker,
       max(x) FILTER (WHERE x <= upper_fence) AS upper_whisker,
       count(x) FILTER (WHERE x < lower_fence OR x > upper_fence) AS outliers
FROM f JOIN p USING (feature) GROUP BY ALL
"""

# AUC from the mean ranks of tied scores (Mann-Whitney).
ERRORS_BY_COHORT_SQL = f"""
WITH m AS ({LOADED_MANIFEST_SQL}),
s AS (SELECT s.run_id, s.split, s.survived, s.predicted, s.score, m.sex, m.pclass::VARCHAR AS pclass, m.embarked,
             nullif(substr(m.cabin, 1, 1), '') AS deck
      FROM model_scores s LEFT JOIN m USING (passenger_id) WHERE s.split IN ('val', 'test')),
p AS (SELECT run_id, split, survived, predicted, score, unnest(['sex', 'pclass', 'embarked', 'deck']) AS feature,
             coalesce(unnest([sex, pclass, embarked, deck]), 'Unknown') AS value FROM s),
r AS (SELECT *, rank() OVER (PARTITION BY run_id, split, feature, value ORDER BY score)
             + (count(*) OVER (PARTITION BY run_id, split, feature, value, score) - 1) / 2.0 AS place FROM p),
g AS (SELECT run_id, split, feature, value, count(*) AS rows,
             count(*) FILTER (WHERE predicted = 1 AND survived = 0) AS false_positives,
             count(*) FILTER (WHERE predicted = 0 AND survived = 1) AS false_negatives,
             count(*) FILTER (WHERE predicted = survived) / count(*) AS accuracy,
             sum(place) FILTER (WHERE survived = 1) AS places,
             count(*) FILTER (WHERE survived = 1)::DOUBLE AS pos, count(*) FILTER (WHERE survived = 0)::DOUBLE AS neg
      FROM r GROUP BY ALL)
SELECT run_id, split, feature, value, rows, false_positives, false_negatives, accuracy,
       CASE WHEN pos > 0 AND neg > 0 THEN (places - pos * (pos + 1) / 2) / (pos * neg) END AS roc_auc
FROM g
"""

ORACLES: dict[str, str] = {
    "errors_by_cohort": ERRORS_BY_COHORT_SQL,
    "stratified_split": STRATIFIED_SPLIT_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "ticket_count": TICKET_COUNT_SQL,
    "impute_home_dest_by_ticket": HOME_DEST_BY_TICKET_SQL,
    "ticket_destination_conflicts": TICKET_DESTINATION_CONFLICTS_SQL,
    "extract_title": EXTRACT_TITLE_SQL,
    "extract_deck": EXTRACT_DECK_SQL,
    "log_fare": LOG_FARE_SQL,
    "cohort_filter": COHORT_FILTER_SQL,
    "fare_outliers": FARE_OUTLIERS_SQL,
    "impute_fare_median": IMPUTE_FARE_MEDIAN_SQL,
    "impute_age_by_group": IMPUTE_AGE_BY_GROUP_SQL,
    "split_balance": SPLIT_BALANCE_SQL,
    "group_stats": GROUP_STATS_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "accuracy_by_split": ACCURACY_BY_SPLIT_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "roc_auc": ROC_AUC_SQL,
    "score_with_weights": SCORE_WITH_WEIGHTS_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "box_stats": BOX_STATS_SQL,
}
