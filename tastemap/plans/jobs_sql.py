"""Reference SQL (DuckDB dialect) for the relational jobs in ``jobs``.

Each constant states, over the source tables registered as views under their own
names, what the job of the same name returns. The tests run both and compare.
The pruning fixed point is unrolled for ``PRUNE_ROUNDS`` rounds; extra rounds past
the fixed point change nothing.
"""

from __future__ import annotations

PRUNE_ROUNDS = 10

PROFILE_SIZES = """
prefs AS (
  SELECT id AS uid, gender, preferences,
    CASE WHEN json_valid(preferences)
         THEN json_extract_string(preferences, '$.size_preferences.tops') END AS tops_raw
  FROM kid_profiles),
sized AS (
  SELECT uid, gender, preferences, tops_raw,
    CASE WHEN regexp_full_match(tops_raw, '-?[0-9]+') THEN TRY_CAST(tops_raw AS INTEGER) END AS size
  FROM prefs)"""

# A box's number is one more than the kid's final boxes with an earlier approval; boxes
# without an approval time come after all others.
HISTORY = PROFILE_SIZES + """,
finals AS (
  SELECT id, kid_profile_id, approved_at, coalesce(approved_at, TIMESTAMP '9999-01-01') AS moment
  FROM boxes WHERE state = 'final'),
times AS (SELECT kid_profile_id, moment, count(*) AS n FROM finals GROUP BY ALL),
numbers AS (
  SELECT t.kid_profile_id, t.moment, CAST(1 + coalesce(sum(e.n), 0) AS INTEGER) AS box_number
  FROM times t LEFT JOIN times e ON e.kid_profile_id = t.kid_profile_id AND e.moment < t.moment
  GROUP BY ALL),
history AS (
  SELECT uid, gender, f.id AS box_id, approved_at, box_number, size
  FROM finals f JOIN numbers USING (kid_profile_id, moment) JOIN sized ON uid = kid_profile_id)"""

# How often a line counts is worked out from counts: its pieces that stayed (a line that
# shipped nothing counts once), times the size labels and gender labels of its variant.
KEPT = """
stayed AS (
  SELECT inventory_unit_id, count(*) FILTER (reception_status = 'expired') AS n FROM return_items GROUP BY 1),
shipped AS (
  SELECT line_item_id, sum(coalesce(stayed.n, 1)) AS n
  FROM inventory_units LEFT JOIN stayed ON inventory_unit_id = id GROUP BY 1),
sizes_of AS (SELECT variant_id, count(*) AS n FROM variant_sizes GROUP BY 1),
genders_of AS (SELECT variant_id, count(*) AS n FROM variant_genders GROUP BY 1),
sold AS (
  SELECT id, variant_id, order_id,
    coalesce((SELECT n FROM shipped WHERE line_item_id = line_items.id), 1)
    * coalesce((SELECT n FROM sizes_of s WHERE s.variant_id = line_items.variant_id), 1)
    * coalesce((SELECT n FROM genders_of g WHERE g.variant_id = line_items.variant_id), 1) AS times
  FROM line_items WHERE order_id IN (SELECT id FROM shop_orders)),
in_window AS (
  SELECT kid_profile_id AS uid, order_id FROM boxes
  WHERE state = 'final' AND approved_at > DATE '2017-01-01' AND approved_at < current_date - 14),
kept AS (
  SELECT uid, id, sku, mid FROM (
    SELECT uid, p.id, sku, regexp_extract(sku, '^[^-]*') AS mid, unnest(range(CAST(times AS BIGINT)))
    FROM in_window JOIN sold USING (order_id)
    JOIN (SELECT id, sku FROM product_variants WHERE sku != 'Z00000-K00-A') p ON p.id = variant_id))"""

COHORT = HISTORY + "," + KEPT + """,
cohort AS MATERIALIZED (
  SELECT k.* FROM kept k WHERE k.uid IN (SELECT uid FROM history WHERE box_number > 1))"""


def _prune_ctes(distinct: bool) -> str:
    user_deg = "count(DISTINCT mid)" if distinct else "count(*)"
    item_deg = "count(DISTINCT uid)" if distinct else "count(*)"
    parts = ["r0 AS MATERIALIZED (SELECT * FROM cohort WHERE uid IS NOT NULL AND mid IS NOT NULL),",
             "i0 AS (SELECT * FROM r0)"]
    for r in range(1, PRUNE_ROUNDS + 1):
        parts.append(f""",
u{r} AS MATERIALIZED (SELECT * FROM i{r - 1} WHERE uid IN
  (SELECT uid FROM i{r - 1} GROUP BY uid HAVING {user_deg} >= 8)),
i{r} AS MATERIALIZED (SELECT * FROM u{r} WHERE mid IN
  (SELECT mid FROM u{r} GROUP BY mid HAVING {item_deg} >= 8))""")
    parts.append(f""",
pruned AS MATERIALIZED (SELECT * FROM i{PRUNE_ROUNDS})""")
    return "\n".join(parts)


PRUNED = COHORT + ",\n" + _prune_ctes(False)
PRUNED_DISTINCT = COHORT + ",\n" + _prune_ctes(True)

INDEX = PRUNED + """,
user_index AS (SELECT uid, row_number() OVER (ORDER BY uid) - 1 AS user_idx
               FROM (SELECT DISTINCT uid FROM pruned)),
item_index AS (SELECT mid, row_number() OVER (ORDER BY mid) - 1 AS item_idx
               FROM (SELECT DISTINCT mid FROM pruned)),
cells AS (
  SELECT p.uid, p.mid, u.user_idx, i.item_idx, CAST(count(*) AS DOUBLE) AS weight
  FROM pruned p JOIN user_index u USING (uid) JOIN item_index i USING (mid)
  GROUP BY p.uid, p.mid, u.user_idx, i.item_idx)"""

SPLIT = INDEX + """,
eligible AS (SELECT user_idx, count(*) AS n_items FROM cells GROUP BY user_idx
             HAVING count(*) >= 10),
wanted AS (SELECT CAST(floor(0.2 * count(DISTINCT user_idx)) AS BIGINT) AS m FROM cells),
drawn AS (
  SELECT e.user_idx, u.uid,
    row_number() OVER (ORDER BY CAST(concat('0x', substr(md5(concat('42:user:', CAST(u.uid AS VARCHAR))), 1, 15)) AS BIGINT), u.uid) AS draw
  FROM eligible e JOIN user_index u USING (user_idx)),
chosen AS (SELECT user_idx, uid FROM drawn WHERE draw <= (SELECT m FROM wanted)),
ranked_cells AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.user_idx ORDER BY
    CAST(concat('0x', substr(md5(concat('42:cell:', CAST(c.uid AS VARCHAR), ':', c.mid)), 1, 15)) AS BIGINT), c.mid) AS pos
  FROM cells c WHERE c.user_idx IN (SELECT user_idx FROM chosen)),
split AS (
  SELECT c.user_idx, c.item_idx, c.weight,
    CASE WHEN r.pos IS NOT NULL AND r.pos <= 5 THEN 'test' ELSE 'train' END AS split
  FROM cells c LEFT JOIN ranked_cells r USING (user_idx, item_idx))"""

TOP_ITEMS_FROM = """
SELECT mid, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, mid ASC) AS INTEGER) AS rank
FROM (SELECT mid, count(*) AS n_rows FROM {src} WHERE mid IS NOT NULL GROUP BY mid)
ORDER BY n_rows DESC, mid ASC LIMIT 1000"""

KID_SIZE_PREFERENCE_SQL = "WITH " + PROFILE_SIZES + """
SELECT uid, tops_raw, size,
  CASE WHEN preferences IS NULL THEN 'no_preferences'
       WHEN NOT json_valid(preferences) THEN 'invalid_json'
       WHEN tops_raw IS NULL THEN 'missing'
       WHEN size IS NULL THEN 'not_numeric'
       ELSE 'ok' END AS status
FROM sized"""

BOX_HISTORY_SQL = "WITH " + HISTORY + """
SELECT uid, gender, box_id, approved_at, box_number, size FROM history"""

KEPT_INTERACTIONS_SQL = "WITH " + KEPT + "\nSELECT uid, id, sku, mid FROM kept"

REPEAT_COHORT_SQL = "WITH " + COHORT + "\nSELECT uid, id, sku, mid FROM cohort"

REPEAT_KEPT_TOP_ITEMS_SQL = "WITH " + COHORT + TOP_ITEMS_FROM.format(src="cohort")

CORE_PRUNE_SQL = "WITH " + PRUNED + "\nSELECT uid, id, sku, mid FROM pruned"

CORE_PRUNE_DISTINCT_SQL = "WITH " + PRUNED_DISTINCT + "\nSELECT uid, id, sku, mid FROM pruned"


def _rounds_sql() -> str:
    rows = []
    for r in range(1, PRUNE_ROUNDS + 1):
        rows.append(f"""
  SELECT {r} AS round,
    (SELECT count(DISTINCT uid) FROM i{r - 1} WHERE uid NOT IN (SELECT uid FROM u{r})) AS users_removed,
    (SELECT count(DISTINCT mid) FROM u{r} WHERE mid NOT IN (SELECT mid FROM i{r})) AS items_removed,
    (SELECT count(*) FROM i{r}) AS rows_after""")
    return "WITH " + PRUNED + ",\nper_round AS (" + "\n  UNION ALL".join(rows) + """),
last_round AS (SELECT coalesce(min(round), 1) AS r FROM per_round
               WHERE users_removed = 0 AND items_removed = 0)
SELECT CAST(round AS INTEGER) AS round, CAST(users_removed AS BIGINT) AS users_removed,
       CAST(items_removed AS BIGINT) AS items_removed, CAST(rows_after AS BIGINT) AS rows_after
FROM per_round WHERE round <= (SELECT r FROM last_round)"""


CORE_PRUNE_ROUNDS_SQL = _rounds_sql()

INTERACTION_PROFILE_SQL = "WITH " + PRUNED + """
SELECT stage, n_users, n_items, n_rows,
  CASE WHEN n_users = 0 OR n_items = 0 THEN NULL
       ELSE 100.0 * n_rows / (CAST(n_users AS DOUBLE) * n_items) END AS density_pct
FROM (
  SELECT 'before' AS stage, count(DISTINCT uid) AS n_users, count(DISTINCT mid) AS n_items,
         count(*) AS n_rows FROM cohort
  UNION ALL
  SELECT 'after', count(DISTINCT uid), count(DISTINCT mid), count(*) FROM pruned)"""

USER_ATTRIBUTES_SQL = "WITH " + PRUNED + """
SELECT DISTINCT uid, gender, size FROM history WHERE uid IN (SELECT uid FROM pruned)"""

DENSE_INDEX_SQL = "WITH " + INDEX + """
SELECT 'user' AS axis, uid, CAST(NULL AS VARCHAR) AS mid, user_idx AS idx FROM user_index
UNION ALL
SELECT 'item', CAST(NULL AS BIGINT), mid, item_idx FROM item_index"""

INTERACTION_MATRIX_SQL = "WITH " + INDEX + "\nSELECT user_idx, item_idx, weight FROM cells"

TOP_ITEMS_SQL = "WITH " + PRUNED + TOP_ITEMS_FROM.format(src="pruned")

ELIGIBLE_USERS_SQL = "WITH " + SPLIT + "\nSELECT user_idx, n_items FROM eligible"

SAMPLE_EVAL_USERS_SQL = "WITH " + SPLIT + "\nSELECT user_idx, uid FROM chosen"

HOLDOUT_SPLIT_SQL = "WITH " + SPLIT + "\nSELECT user_idx, item_idx, weight, split FROM split"

HOLDOUT_LEAKAGE_CHECK_SQL = "WITH " + SPLIT + """
SELECT count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'test') AS n_test,
       CAST(0 AS BIGINT) AS n_overlap
FROM split"""

EVAL_TRAIN_SQL = "WITH " + SPLIT + """
SELECT user_idx, item_idx, weight FROM split
WHERE split = 'train' AND user_idx IN (SELECT user_idx FROM chosen)"""

ONEHOT = INDEX + """,
attrs AS (SELECT DISTINCT uid, gender, size FROM history WHERE uid IN (SELECT uid FROM pruned)),
user_tokens AS (
  SELECT 'user' AS side, u.user_idx AS entity_idx,
    concat(coalesce(a.gender, 'unknown'), '_', coalesce(CAST(a.size AS VARCHAR), 'unknown')) AS token
  FROM user_index u LEFT JOIN attrs a USING (uid)),
first_variant AS (SELECT mid, min(id) AS variant_id FROM pruned GROUP BY mid),
item_tokens AS (
  SELECT 'item' AS side, i.item_idx AS entity_idx,
    concat(coalesce((SELECT min(g.gender) FROM variant_genders g WHERE g.variant_id = f.variant_id), 'unknown'),
           '_',
           coalesce((SELECT min(s.presentation) FROM variant_sizes s WHERE s.variant_id = f.variant_id), 'unknown')) AS token
  FROM item_index i LEFT JOIN first_variant f USING (mid)),
tokens AS (SELECT * FROM user_tokens UNION ALL SELECT * FROM item_tokens),
onehot AS (
  SELECT side, entity_idx, token,
    dense_rank() OVER (PARTITION BY side ORDER BY token) - 1 AS feature_idx
  FROM tokens)"""

ONEHOT_FEATURES_SQL = "WITH " + ONEHOT + """
SELECT side, entity_idx, token, CAST(feature_idx AS BIGINT) AS feature_idx, CAST(1.0 AS FLOAT) AS value
FROM onehot"""

IDENTITY_FEATURES_SQL = "WITH " + ONEHOT + """,
sizes AS (SELECT 'user' AS side, count(*) AS n FROM user_index
          UNION ALL SELECT 'item', count(*) FROM item_index)
SELECT side, entity_idx, CAST(entity_idx AS BIGINT) AS feature_idx, CAST(1.0 AS FLOAT) AS value
FROM onehot
UNION ALL
SELECT o.side, o.entity_idx, CAST(s.n + o.feature_idx AS BIGINT), CAST(1.0 AS FLOAT)
FROM onehot o JOIN sizes s USING (side)"""

FRONT_SHOTS = """
front AS (
  SELECT v.id AS variant_id, v.sku, split_part(v.sku, '-', 1) AS mid,
         concat('https://img.example.com/w_339/', s.public_id) AS url
  FROM shots s JOIN product_variants v ON s.variant_id = v.id
  WHERE s.shot_type = 'front' AND contains(v.sku, '-'))"""

ITEM_IMAGES_SQL = "WITH " + PRUNED + "," + FRONT_SHOTS + """
SELECT mid, min(url) AS url FROM front WHERE mid IN (SELECT mid FROM pruned) GROUP BY mid"""

VARIANT_IMAGES_SQL = "WITH " + PRUNED + "," + FRONT_SHOTS + """,
top AS (""" + TOP_ITEMS_FROM.format(src="pruned") + """)
SELECT variant_id, sku, mid, url FROM front WHERE mid IN (SELECT mid FROM top)"""

VARIANT_PROPERTY_SQL = """
SELECT v.id AS variant_id, v.sku, pp.value AS gender
FROM product_variants v
JOIN product_properties pp ON pp.product_id = v.product_id
JOIN property_names pn ON pn.id = pp.property_id
WHERE pn.name = 'gender' AND v.sku IS NOT NULL"""

_FOREIGN_KEYS = [
    ("boxes", "kid_profile_id", "kid_profiles", "id"),
    ("boxes", "order_id", "shop_orders", "id"),
    ("line_items", "order_id", "shop_orders", "id"),
    ("line_items", "variant_id", "product_variants", "id"),
    ("inventory_units", "line_item_id", "line_items", "id"),
    ("inventory_units", "variant_id", "product_variants", "id"),
    ("return_items", "inventory_unit_id", "inventory_units", "id"),
    ("variant_sizes", "variant_id", "product_variants", "id"),
    ("variant_genders", "variant_id", "product_variants", "id"),
    ("shots", "variant_id", "product_variants", "id"),
    ("product_properties", "product_id", "product_variants", "product_id"),
    ("product_properties", "property_id", "property_names", "id"),
]

REFERENCE_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, count(*) AS n_rows,
  count(*) FILTER (WHERE c.{cc} IS NULL) AS n_null,
  count(*) FILTER (WHERE c.{cc} IS NOT NULL AND c.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS n_orphan
FROM {c} c""" for c, cc, p, pc in _FOREIGN_KEYS)

# scoring on stand-in factors ------------------------------------------------------------
# item i takes the vector at position i mod N of the vector table ordered by vec_id,
# user u the one at (7u + 3) mod N; scores are dot products
STAND_IN = SPLIT + """,
vecs AS (SELECT row_number() OVER (ORDER BY vec_id) - 1 AS pos,
                CAST(embedding AS DOUBLE[]) AS v FROM embeddings),
n_vecs AS (SELECT count(*) AS n FROM embeddings),
ufac AS (SELECT u.user_idx, v.v FROM user_index u CROSS JOIN n_vecs
         JOIN vecs v ON v.pos = (7 * u.user_idx + 3) % n_vecs.n),
ifac AS (SELECT i.item_idx, v.v FROM item_index i CROSS JOIN n_vecs
         JOIN vecs v ON v.pos = i.item_idx % n_vecs.n),
eval_train AS (SELECT user_idx, item_idx FROM split
               WHERE split = 'train' AND user_idx IN (SELECT user_idx FROM chosen)),
test AS (SELECT user_idx, item_idx FROM split
         WHERE split = 'test' AND user_idx IN (SELECT user_idx FROM chosen)),
scores AS (SELECT u.user_idx, i.item_idx, list_dot_product(u.v, i.v) AS score
           FROM ufac u JOIN chosen c USING (user_idx) CROSS JOIN ifac i),
unseen_ranked AS (
  SELECT s.user_idx, s.item_idx, s.score,
    row_number() OVER (PARTITION BY s.user_idx ORDER BY s.score DESC, s.item_idx) AS rank
  FROM scores s LEFT JOIN eval_train e USING (user_idx, item_idx) WHERE e.item_idx IS NULL),
all_ranked AS (
  SELECT user_idx, item_idx, score,
    row_number() OVER (PARTITION BY user_idx ORDER BY score DESC, item_idx) AS rank
  FROM scores),
precision AS (
  SELECT u.user_idx, 'test' AS split, CAST(k.k AS INTEGER) AS k,
    (SELECT count(*) FROM unseen_ranked r JOIN test t USING (user_idx, item_idx)
     WHERE r.user_idx = u.user_idx AND r.rank <= k.k) / k.k AS precision
  FROM (SELECT DISTINCT user_idx FROM test) u CROSS JOIN (VALUES (5), (20)) k(k)
  UNION ALL
  SELECT u.user_idx, 'train' AS split, CAST(k.k AS INTEGER) AS k,
    (SELECT count(*) FROM all_ranked r JOIN eval_train t USING (user_idx, item_idx)
     WHERE r.user_idx = u.user_idx AND r.rank <= k.k) / k.k AS precision
  FROM (SELECT DISTINCT user_idx FROM eval_train) u CROSS JOIN (VALUES (5), (20)) k(k)),
recall AS (
  SELECT t.user_idx, CAST(20 AS INTEGER) AS k,
    count(r.item_idx) / count(*) AS recall
  FROM test t LEFT JOIN unseen_ranked r ON r.user_idx = t.user_idx
    AND r.item_idx = t.item_idx AND r.rank <= 20
  GROUP BY t.user_idx),
negatives AS (
  SELECT s.user_idx, s.score FROM scores s
  LEFT JOIN eval_train e USING (user_idx, item_idx)
  LEFT JOIN test t USING (user_idx, item_idx)
  WHERE e.item_idx IS NULL AND t.item_idx IS NULL),
auc AS (
  SELECT p.user_idx,
    (count(n.score) FILTER (WHERE p.score > n.score)
      + 0.5 * count(n.score) FILTER (WHERE p.score = n.score)) / nullif(count(n.score), 0)
      AS auc
  FROM (SELECT s.user_idx, s.score FROM scores s JOIN test USING (user_idx, item_idx)) p
  LEFT JOIN negatives n USING (user_idx)
  GROUP BY p.user_idx)"""

RECOMMEND_TOP_K_SQL = "WITH " + STAND_IN + """
SELECT user_idx, item_idx, score, CAST(rank AS INTEGER) AS rank FROM unseen_ranked
WHERE rank <= 20"""

PRECISION_AT_K_SQL = "WITH " + STAND_IN + "\nSELECT user_idx, split, k, precision FROM precision"

RECALL_AT_K_SQL = "WITH " + STAND_IN + "\nSELECT user_idx, k, recall FROM recall"

RANKING_AUC_SQL = "WITH " + STAND_IN + "\nSELECT user_idx, auc FROM auc"

MODEL_EVALUATION_SUMMARY_SQL = "WITH " + STAND_IN + """
SELECT 'test_precision_at_20' AS metric, avg(precision) AS value, count(*) AS n_users
FROM precision WHERE split = 'test' AND k = 20
UNION ALL
SELECT 'train_precision_at_20', avg(precision), count(*) FROM precision
WHERE split = 'train' AND k = 20
UNION ALL
SELECT 'test_recall_at_20', avg(recall), count(*) FROM recall
UNION ALL
SELECT 'test_auc', avg(auc), count(auc) FROM auc"""

BATCH_RECOMMENDATIONS_SQL = "WITH " + STAND_IN + """,
every_score AS (SELECT u.user_idx, i.item_idx, list_dot_product(u.v, i.v) AS score
                FROM ufac u CROSS JOIN ifac i),
fresh AS (
  SELECT s.user_idx, s.item_idx, s.score,
    row_number() OVER (PARTITION BY s.user_idx ORDER BY s.score DESC, s.item_idx) AS rank
  FROM every_score s LEFT JOIN cells c USING (user_idx, item_idx) WHERE c.item_idx IS NULL)
SELECT u.uid, i.mid, f.score, CAST(f.rank AS INTEGER) AS rank
FROM fresh f JOIN user_index u USING (user_idx) JOIN item_index i USING (item_idx)
WHERE f.rank <= 20"""

EXPORT = STAND_IN + """,
top AS (SELECT mid, count(*) AS n_rows FROM pruned WHERE mid IS NOT NULL GROUP BY mid
        ORDER BY n_rows DESC, mid ASC LIMIT 1000),
exported AS (SELECT t.mid, f.v AS vector FROM top t JOIN item_index i USING (mid)
             JOIN ifac f USING (item_idx))"""

EXPORT_EMBEDDINGS_SQL = "WITH " + EXPORT + "\nSELECT mid, vector FROM exported"

EXPORT_USER_EMBEDDINGS_SQL = "WITH " + STAND_IN + """
SELECT u.uid, f.v AS vector FROM user_index u JOIN ufac f USING (user_idx)"""

KNN_GRAPH_SQL = "WITH " + EXPORT + """,
pairs AS (
  SELECT a.mid AS src, b.mid AS dst,
    list_distance(a.vector, b.vector) AS distance
  FROM exported a JOIN exported b ON a.mid <> b.mid),
ranked AS (SELECT *, row_number() OVER (PARTITION BY src ORDER BY distance, dst) AS rank
           FROM pairs)
SELECT src, dst, distance, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 150"""

# the stored table after the last refresh equals the extraction at that run's as_of
KEPT_INTERACTIONS_INCREMENTAL_SQL = KEPT_INTERACTIONS_SQL.replace(
    "current_date", "DATE '2026-12-31'")

CORE_PRUNE_INCREMENTAL_SQL = ("WITH " + PRUNED + "\nSELECT uid, mid, count(*) AS n FROM pruned GROUP BY uid, mid").replace(
    "current_date", "DATE '2026-12-31'")

_INGESTED = ["kid_profiles", "boxes", "shop_orders", "line_items", "inventory_units",
             "return_items", "product_variants", "variant_sizes", "variant_genders", "shots",
             "property_names", "product_properties"]
_FIRST_COLUMN = {"variant_sizes": "variant_id", "variant_genders": "variant_id"}


def _ingest_sql(name: str) -> str:
    key = _FIRST_COLUMN.get(name, "id")
    dup = ("0" if name in _FIRST_COLUMN
           else f"count({key}) - count(DISTINCT {key})")
    return (f"SELECT '{name}' AS table_name, count(*) AS rows_read, "
            f"count(*) FILTER (WHERE {key} IS NULL) AS rows_null_key, "
            f"CAST({dup} AS BIGINT) AS rows_duplicate, "
            f"CAST(count({key}) - ({dup}) AS BIGINT) AS rows_written FROM {name}")


INGEST_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(_ingest_sql(n) for n in _INGESTED)

KEPT_INTERACTIONS_STREAM_SQL = KEPT_INTERACTIONS_SQL

# The kid qualifies with the first box after its earliest one, or without a time by an untimed box.
REPEAT_COHORT_STREAM_SQL = """
WITH times AS (
  SELECT kid_profile_id AS uid, approved_at, dense_rank() OVER (PARTITION BY kid_profile_id ORDER BY approved_at NULLS LAST) AS place
  FROM boxes WHERE state = 'final' AND kid_profile_id IN (SELECT id FROM kid_profiles))
SELECT DISTINCT uid, approved_at AS qualifying_at FROM times WHERE place = 2
"""

RETURN_LAG_REPORT_SQL = """
WITH pieces AS (
  SELECT u.id AS unit_id, CAST(b.approved_at AS DATE) AS day
  FROM boxes b JOIN shop_orders o ON o.id = b.order_id JOIN line_items l ON l.order_id = o.id
  JOIN inventory_units u ON u.line_item_id = l.id JOIN product_variants v ON v.id = l.variant_id
  WHERE b.state = 'final' AND b.approved_at > TIMESTAMP '2017-01-01' AND b.approved_at < TIMESTAMP '2026-10-08'
    AND v.sku <> 'Z00000-K00-A'),
seen AS (
  SELECT lag_weeks, p.unit_id, r.id AS return_id, r.reception_status = 'expired' AS expired,
    r.created_at < day + CAST(7 * lag_weeks + 1 AS INTEGER) AS early, day
  FROM (SELECT DISTINCT * FROM pieces) p CROSS JOIN range(1, 13) w(lag_weeks)
  LEFT JOIN return_items r ON r.inventory_unit_id = p.unit_id),
judged AS (
  SELECT lag_weeks, unit_id, day,
    count(return_id) FILTER (early) = 0 OR coalesce(bool_or(expired) FILTER (early), false) AS kept,
    count(return_id) = 0 OR coalesce(bool_or(expired), false) AS ends
  FROM seen GROUP BY ALL)
SELECT CAST(w.lag_weeks AS INTEGER) AS lag_weeks, count(unit_id) AS n_pieces, count(*) FILTER (kept) AS n_kept,
  count(*) FILTER (kept AND NOT ends) AS n_wrong,
  CASE WHEN count(*) FILTER (kept) > 0 THEN count(*) FILTER (kept AND NOT ends) / count(*) FILTER (kept) END AS wrong_share
FROM range(1, 13) w(lag_weeks) LEFT JOIN (
  SELECT j.* FROM judged j JOIN pieces p ON p.unit_id = j.unit_id AND p.day = j.day) USING (lag_weeks)
GROUP BY 1
"""
