"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can
state, over the landed tables registered as views under their own names.

Tests compare each job with its statement; the fragments below restate the
cleaning rules once so every statement applies them the same way."""

from __future__ import annotations

# Unicode white space characters, by code point.
_WS_CODES = [9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
_WS = "||".join(f"chr({c})" for c in _WS_CODES)
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_AS_OF = "TIMESTAMP '2025-04-30 12:00:00'"
_CUTOFF = "TIMESTAMP '2025-04-27 12:00:00'"


def _key(c: str) -> str:
    return f"coalesce(lower(trim({c}, {_WS})), 'none')"


def _number(c: str) -> str:
    t = f"trim({c}, {_WS})"
    d = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') AND isfinite({d}) THEN {d} END)"


def _money(c: str) -> str:
    return _number(f"replace(replace({c}, '$', ''), ',', '')")


def _date_text(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")


def _offer_date(c: str) -> str:
    return f"coalesce({_date_text(c)}, {_AS_OF})"


def _priority(tags: str) -> str:
    t = f"coalesce(lower({tags}), '')"
    new, top, must = f"contains({t}, 'new')", f"contains({t}, 'top')", f"contains({t}, 'must try')"
    return (f"CAST(CASE WHEN {new} AND {top} AND {must} THEN 1 WHEN {new} AND {must} THEN 2 "
            f"WHEN {new} AND {top} THEN 3 WHEN {new} THEN 4 ELSE 99 END AS INTEGER)")


def _category(f: str) -> str:
    return (f"CASE WHEN contains(upper({f}), 'CLS') THEN 'CLS' WHEN contains(upper({f}), 'OPS') THEN 'OPS' "
            f"ELSE 'Normal' END")


CLEAN_REPORT_SQL = f"""
SELECT report_id, offer_code, {_offer_date('offer_date')} AS offer_date,
       {_money('cpm')} AS cpm, {_money('sent')} AS sent, {_money('opens')} AS opens,
       {_money('clicks')} AS clicks, {_money('revenue')} AS revenue, {_money('epc')} AS epc,
       {_key('campaign_name')} AS campaign_name, {_key('isp_name')} AS isp_name, datafile, esp_name, sub_id,
       mailer_name, landed_at
FROM send_report"""

CLEAN_CAMPAIGNS_SQL = f"""
SELECT catalog_id, cid, {_key('campaign_name')} AS campaign_name, sponsor, category, sub_url, unsub_url,
       {_money('payout')} AS payout, campaign_id, payment_type, status, tags, description
FROM campaigns"""

LOAD_INVENTORY_SQL = f"""
SELECT inventory_id, {_key('isp_name')} AS isp_name, datafile, CAST(trunc({_number('df_count')}) AS BIGINT) AS df_count,
       file_type
FROM list_inventory"""

LOAD_SEND_LOG_SQL = """
SELECT campaign_name, datafile, isp_name,
       CASE WHEN regexp_full_match(send_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(send_date, '%Y-%m-%d') AS DATE) END AS send_date
FROM send_log"""

CAMPAIGN_TAG_PRIORITY_SQL = f"""
SELECT catalog_id, {_key('campaign_name')} AS campaign_name, tags, {_priority('tags')} AS priority
FROM campaigns"""

INVENTORY_FILE_CATEGORIES_SQL = f"""
SELECT inventory_id, {_key('isp_name')} AS isp_name, datafile, {_category('datafile')} AS file_category
FROM list_inventory"""

_MERGED_CTE = f"""
WITH r AS ({CLEAN_REPORT_SQL}),
c AS ({CLEAN_CAMPAIGNS_SQL}),
i AS ({LOAD_INVENTORY_SQL}),
rc AS (
  SELECT r.*, c.catalog_id, c.payout, c.sponsor, c.tags FROM r JOIN c USING (campaign_name)
  UNION ALL
  SELECT r.*, CAST(NULL AS BIGINT), 0.0, 'Unknown', '' FROM r
  WHERE NOT EXISTS (SELECT 1 FROM r r2 JOIN c c2 USING (campaign_name))),
merged AS (
  SELECT rc.report_id, rc.catalog_id, i.inventory_id, rc.campaign_name, rc.isp_name, rc.datafile, rc.offer_code,
         rc.offer_date, coalesce(rc.cpm, 0) AS cpm, coalesce(rc.sent, 0) AS sent, coalesce(rc.opens, 0) AS opens,
         coalesce(rc.clicks, 0) AS clicks, coalesce(rc.revenue, 0) AS revenue, coalesce(rc.epc, 0) AS epc,
         coalesce(rc.payout, 0) AS payout, rc.sponsor, rc.tags, coalesce(i.df_count, 0) AS df_count, i.file_type
  FROM rc LEFT JOIN i ON rc.isp_name = i.isp_name AND rc.datafile IS NOT DISTINCT FROM i.datafile),
scoped AS (SELECT * FROM merged WHERE isp_name IS NOT NULL AND sponsor IS NOT NULL)"""

BUILD_MERGED_SQL = _MERGED_CTE + "\nSELECT * FROM merged"

SCOPE_ROWS_SQL = _MERGED_CTE + "\nSELECT * FROM scoped"

FIRST_OFFER_SQL = _MERGED_CTE + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY isp_name, campaign_name
                               ORDER BY report_id NULLS FIRST, catalog_id NULLS FIRST, inventory_id NULLS FIRST) AS rn
  FROM scoped WHERE revenue > 0 OR cpm > 0)
SELECT isp_name, campaign_name, report_id, catalog_id, inventory_id, offer_code, offer_date, cpm, revenue, sponsor,
       tags, {_priority('tags')} AS priority
FROM ranked WHERE rn = 1"""

PERFORMANCE_THRESHOLDS_SQL = _MERGED_CTE + """
SELECT quantile_cont(revenue, 0.5) AS revenue_p50, quantile_cont(revenue, 0.75) AS revenue_p75,
       quantile_cont(cpm, 0.5) AS cpm_p50, quantile_cont(cpm, 0.75) AS cpm_p75
FROM scoped"""

RECENT_OFFER_COUNT_SQL = _MERGED_CTE + f"""
SELECT CAST(count(*) FILTER (WHERE offer_date >= {_CUTOFF} AND cpm >= 1.75) AS BIGINT) AS recent_count FROM scoped"""

TOP_CODES_SQL = _MERGED_CTE + """
, g AS (SELECT offer_code, avg(revenue) AS mean_revenue, CAST(count(*) AS BIGINT) AS rows
        FROM merged WHERE offer_code IS NOT NULL GROUP BY offer_code)
SELECT CAST(row_number() OVER (ORDER BY mean_revenue DESC, offer_code) AS INTEGER) AS rank, offer_code,
       mean_revenue, rows
FROM g ORDER BY mean_revenue DESC, offer_code LIMIT 5"""

HISTORY_FILE_USAGE_SQL = """
SELECT recommendation_date, datafile, CAST(count(*) AS BIGINT) AS uses,
       CAST(count(DISTINCT isp_name) AS BIGINT) AS isp_count, count(*) >= 2 AS exhausted
FROM plan_history GROUP BY recommendation_date, datafile"""

HISTORY_ISP_AUDIT_SQL = """
SELECT recommendation_date, isp_name, CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
       CAST(count(DISTINCT campaign_name) AS BIGINT) AS offer_count,
       coalesce(sum(volume), 0) > 800000 AS over_budget, count(DISTINCT campaign_name) < 10 AS too_few,
       count(DISTINCT campaign_name) > 15 AS too_many
FROM plan_history GROUP BY recommendation_date, isp_name"""

HISTORY_OFFER_SUMMARY_SQL = """
SELECT recommendation_date, campaign_name, CAST(sum(volume) AS BIGINT) AS total_volume, avg(cpm) AS mean_cpm,
       arg_min(isp_name, id) FILTER (WHERE isp_name IS NOT NULL) AS isp_name,
       arg_min(sponsor, id) FILTER (WHERE sponsor IS NOT NULL) AS sponsor,
       arg_min(category, id) FILTER (WHERE category IS NOT NULL) AS category,
       arg_min(last_send_date, id) FILTER (WHERE last_send_date IS NOT NULL) AS last_send_date
FROM plan_history GROUP BY recommendation_date, campaign_name"""

HISTORY_DEDUP_SQL = """
SELECT * FROM plan_history
WHERE id IN (SELECT min(id) FROM plan_history GROUP BY recommendation_date, campaign_name, datafile, isp_name)"""

HISTORY_TOP_FILES_SQL = """
WITH r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY recommendation_date, campaign_name ORDER BY volume DESC, id)
                 AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY recommendation_date, campaign_name) AS n
  FROM plan_history)
SELECT recommendation_date, campaign_name, rank, id, datafile, isp_name, volume, cpm, n > 5 AS truncated
FROM r WHERE rank <= 5"""

FORMAT_PLAN_DISPLAY_SQL = """
SELECT id, campaign_name, datafile, isp_name, category AS Category, printf('%.2f', cpm) AS cpm_text,
       format('{:,}', volume) AS volume_text, priority
FROM plan_history"""

_KEY_ORDER = "report_id NULLS FIRST, catalog_id NULLS FIRST, inventory_id NULLS FIRST"
_COOLDOWN_START = "TIMESTAMP '2025-04-15 12:00:00'"

# Everything derived from the merged table, as named steps any statement may use.
_PLANNING_CTE = _MERGED_CTE + f"""
, offers AS (
  SELECT isp_name, campaign_name, report_id, catalog_id, inventory_id, offer_code, offer_date, cpm, revenue,
         sponsor, tags, {_priority('tags')} AS priority
  FROM (SELECT *, row_number() OVER (PARTITION BY isp_name, campaign_name ORDER BY {_KEY_ORDER}) AS rn
        FROM scoped WHERE revenue > 0 OR cpm > 0) WHERE rn = 1),
logged AS (
  SELECT o.isp_name, o.campaign_name, CAST(count(*) AS BIGINT) AS log_rows
  FROM offers o JOIN send_log l ON l.campaign_name = o.campaign_name AND lower(l.isp_name) = o.isp_name
  GROUP BY o.isp_name, o.campaign_name),
recent AS (SELECT * FROM offers WHERE offer_date >= {_CUTOFF} AND cpm >= 1.75),
historical AS (
  SELECT * FROM offers o WHERE offer_date < {_CUTOFF} AND cpm >= 1.5
  AND NOT EXISTS (SELECT 1 FROM logged g WHERE g.isp_name = o.isp_name AND g.campaign_name = o.campaign_name)),
new_tagged AS (SELECT * FROM offers WHERE contains(lower(tags), 'new')),
th AS (SELECT quantile_cont(revenue, 0.5) AS r50, quantile_cont(revenue, 0.75) AS r75,
              quantile_cont(cpm, 0.5) AS c50, quantile_cont(cpm, 0.75) AS c75 FROM scoped),
tq AS (SELECT s.* FROM scoped s, th WHERE s.revenue > th.r75 OR s.cpm > th.c75),
targets AS (SELECT DISTINCT isp_name AS target_isp FROM scoped),
cross_pick AS (
  SELECT t.target_isp, q.campaign_name, q.isp_name AS source_isp, q.report_id, q.catalog_id, q.inventory_id,
         q.cpm, q.revenue,
         row_number() OVER (PARTITION BY t.target_isp, q.campaign_name ORDER BY {_KEY_ORDER.replace('report_id', 'q.report_id').replace('catalog_id', 'q.catalog_id').replace('inventory_id', 'q.inventory_id')}) AS rn
  FROM targets t JOIN tq q ON q.isp_name <> t.target_isp),
cross_isp AS (
  SELECT * EXCLUDE (rn) FROM cross_pick c WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM send_log l WHERE l.campaign_name = c.campaign_name AND lower(l.isp_name) <> c.target_isp)),
inv AS ({LOAD_INVENTORY_SQL}),
inv_s AS (SELECT * FROM inv WHERE isp_name IN (SELECT isp_name FROM scoped)),
inv_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY isp_name, datafile ORDER BY inventory_id) AS rn
                 FROM inv_s) WHERE rn = 1),
perf AS (SELECT isp_name, datafile, max(cpm) AS max_cpm, max(clicks) AS max_clicks FROM scoped GROUP BY ALL),
fp AS (
  SELECT f.isp_name, f.datafile, f.inventory_id, coalesce(f.df_count, 0) AS df_count, f.file_type,
         {_category('f.datafile')} AS file_category, coalesce(p.max_cpm, 0) AS max_cpm,
         coalesce(p.max_clicks, 0) AS max_clicks
  FROM inv_first f LEFT JOIN perf p ON p.isp_name = f.isp_name AND p.datafile IS NOT DISTINCT FROM f.datafile),
slog AS ({LOAD_SEND_LOG_SQL}),
blocked AS (
  SELECT DISTINCT o.isp_name, o.campaign_name, f.datafile
  FROM offers o JOIN fp f ON f.isp_name = o.isp_name
  JOIN slog l ON lower(l.isp_name) = o.isp_name AND l.datafile = f.datafile
   AND contains(o.campaign_name, l.campaign_name) AND CAST(l.send_date AS TIMESTAMP) >= {_COOLDOWN_START}),
codes AS (
  SELECT campaign_name, offer_code FROM (
    SELECT campaign_name, offer_code, row_number() OVER (PARTITION BY campaign_name ORDER BY {_KEY_ORDER}) AS rn
    FROM merged) WHERE rn = 1),
recent_pairs AS (
  SELECT o.isp_name, o.campaign_name, c.offer_code FROM offers o JOIN codes c USING (campaign_name)
  WHERE c.offer_code IS NOT NULL AND c.offer_code <> ''
    AND c.offer_code IN (SELECT offer_code FROM merged WHERE offer_date >= {_CUTOFF} AND offer_code IS NOT NULL)),
top_codes AS (
  SELECT offer_code FROM (SELECT offer_code, avg(revenue) AS m FROM merged WHERE offer_code IS NOT NULL GROUP BY 1)
  ORDER BY m DESC, offer_code LIMIT 5)"""


def _top(source: str, k: int, order: str, cols: str) -> str:
    return _PLANNING_CTE + f"""
SELECT {cols} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY isp_name ORDER BY {order}, {_KEY_ORDER}) AS INTEGER) AS rank
  FROM {source}) WHERE rank <= {k}"""


RECENT_OFFERS_SQL = _PLANNING_CTE + """
SELECT isp_name, campaign_name, report_id, offer_date, cpm, priority FROM recent"""

HISTORICAL_OFFERS_SQL = _PLANNING_CTE + """
SELECT isp_name, campaign_name, report_id, offer_date, cpm, priority FROM historical"""

NEW_TAGGED_OFFERS_SQL = _PLANNING_CTE + """
SELECT isp_name, campaign_name, report_id, tags, cpm, priority FROM new_tagged"""

LOGGED_SAME_ISP_SQL = _PLANNING_CTE + "\nSELECT * FROM logged"

TOP_RECENT_SQL = _top("recent", 5, "cpm DESC", "isp_name, rank, campaign_name, cpm, offer_date")
TOP_HISTORICAL_SQL = _top("historical", 7, "cpm DESC", "isp_name, rank, campaign_name, cpm, offer_date")
TOP_NEW_SQL = _top(
    "(SELECT * FROM new_tagged n WHERE NOT EXISTS (SELECT 1 FROM logged g WHERE g.isp_name = n.isp_name "
    "AND g.campaign_name = n.campaign_name))", 5, "priority", "isp_name, rank, campaign_name, priority, cpm")

RECENCY_LABELS_SQL = _PLANNING_CTE + f"""
SELECT isp_name, campaign_name,
       CASE WHEN offer_date < {_CUTOFF} THEN 'Additional Historical Offer' ELSE 'Additional Recent Offer' END
         AS recency_label,
       coalesce(strftime(offer_date, '%Y-%m-%d'), 'N/A') AS last_send_date
FROM offers"""

RECENT_ACTIVITY_SQL = _PLANNING_CTE + "\nSELECT * FROM recent_pairs"

CATEGORIZE_SQL = _PLANNING_CTE + """
SELECT o.isp_name, o.campaign_name,
       CASE WHEN r.campaign_name IS NOT NULL AND o.cpm >= 1.5 THEN 'Recent high-CPM offer'
            WHEN c.offer_code IN (SELECT offer_code FROM top_codes) THEN 'Historical best offer'
            WHEN contains(lower(o.tags), 'new') THEN 'New offer' ELSE 'Other' END AS label
FROM offers o LEFT JOIN recent_pairs r USING (isp_name, campaign_name) LEFT JOIN codes c USING (campaign_name)"""

TOP_QUARTILE_SQL = _PLANNING_CTE + """
SELECT report_id, catalog_id, inventory_id, isp_name, campaign_name, revenue, cpm FROM tq"""

BUDGET_TIERS_SQL = _PLANNING_CTE + """
SELECT DISTINCT isp_name, CAST(800000 AS BIGINT) AS budget, CAST(5 AS BIGINT) AS recent_limit,
       CAST(7 AS INTEGER) AS historical_limit, CAST(0 AS INTEGER) AS new_limit, CAST(10 AS INTEGER) AS min_offers,
       CAST(15 AS INTEGER) AS max_offers
FROM scoped"""

CROSS_ISP_SQL = _PLANNING_CTE + "\nSELECT * FROM cross_isp"

FILE_PERFORMANCE_SQL = _PLANNING_CTE + "\nSELECT * FROM fp"

FILE_PERFORMANCE_AS_WRITTEN_SQL = _PLANNING_CTE + """
SELECT i.inventory_id, i.isp_name, i.datafile, coalesce(i.df_count, 0) AS df_count, i.file_type, s.report_id,
       s.catalog_id, s.inventory_id AS report_inventory_id, coalesce(s.cpm, 0) AS cpm,
       coalesce(s.clicks, 0) AS clicks
FROM inv_s i LEFT JOIN scoped s ON s.isp_name = i.isp_name AND s.datafile IS NOT DISTINCT FROM i.datafile"""

SHORTLIST_SQL = _PLANNING_CTE + """
SELECT isp_name, rank, datafile, inventory_id, df_count, max_cpm FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY isp_name ORDER BY max_cpm DESC, inventory_id) AS INTEGER) AS rank
  FROM fp) WHERE rank <= 5"""

BEST_PER_CATEGORY_SQL = _PLANNING_CTE + """
SELECT isp_name, file_category, datafile, inventory_id, max_cpm, max_clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY isp_name, file_category ORDER BY
    CASE WHEN file_category = 'CLS' THEN max_clicks ELSE max_cpm END DESC, inventory_id) AS rn
  FROM fp) WHERE rn = 1"""

COOLDOWN_SQL = _PLANNING_CTE + "\nSELECT * FROM blocked"


def _count(source: str, name: str, isp: str = "isp_name") -> str:
    return f"(SELECT {isp} AS isp_name, CAST(count(*) AS BIGINT) AS {name} FROM {source} GROUP BY 1)"


CANDIDATE_COUNTS_SQL = _PLANNING_CTE + f"""
SELECT t.target_isp AS isp_name, coalesce(a.offers, 0) AS offers, coalesce(b.recent, 0) AS recent,
       coalesce(c.historical, 0) AS historical, coalesce(d.new_tagged, 0) AS new_tagged,
       coalesce(e.borrowable, 0) AS borrowable, coalesce(f.lists, 0) AS lists,
       coalesce(g.blocked_pairs, 0) AS blocked_pairs
FROM targets t
LEFT JOIN {_count('offers', 'offers')} a ON a.isp_name = t.target_isp
LEFT JOIN {_count('recent', 'recent')} b ON b.isp_name = t.target_isp
LEFT JOIN {_count('historical', 'historical')} c ON c.isp_name = t.target_isp
LEFT JOIN {_count('new_tagged', 'new_tagged')} d ON d.isp_name = t.target_isp
LEFT JOIN {_count('cross_isp', 'borrowable', 'target_isp')} e ON e.isp_name = t.target_isp
LEFT JOIN {_count('fp', 'lists')} f ON f.isp_name = t.target_isp
LEFT JOIN {_count('blocked', 'blocked_pairs')} g ON g.isp_name = t.target_isp"""

ML_LABEL_ROWS_SQL = _PLANNING_CTE + """
SELECT report_id, catalog_id, inventory_id, 'revenue' AS basis, sent, opens, clicks, payout, revenue AS target,
       CAST(coalesce(revenue > r50, false) AS INTEGER) AS label FROM scoped, th
UNION ALL
SELECT report_id, catalog_id, inventory_id, 'cpm', sent, opens, clicks, payout, cpm,
       CAST(coalesce(cpm > c50, false) AS INTEGER) FROM scoped, th"""

ISP_ORDER_SQL = _MERGED_CTE + f"""
, firsts AS (SELECT isp_name, min(struct_pack(a := report_id, b := catalog_id, c := inventory_id)) AS f
             FROM merged GROUP BY isp_name)
SELECT isp_name, CAST(row_number() OVER (ORDER BY f.a, f.b NULLS FIRST, f.c NULLS FIRST) AS INTEGER) AS position,
       isp_name IN (SELECT isp_name FROM scoped) AS has_scoped_rows
FROM firsts"""

JOIN_FALLBACK_SQL = f"""
WITH r AS ({CLEAN_REPORT_SQL}), c AS ({CLEAN_CAMPAIGNS_SQL}),
rn AS (SELECT campaign_name, CAST(count(*) AS BIGINT) AS report_rows FROM r GROUP BY 1),
cn AS (SELECT campaign_name, CAST(count(*) AS BIGINT) AS catalog_rows FROM c GROUP BY 1),
j AS (SELECT rn.campaign_name, report_rows, coalesce(catalog_rows, 0) AS catalog_rows,
             report_rows * coalesce(catalog_rows, 0) AS joined_rows FROM rn LEFT JOIN cn USING (campaign_name))
SELECT *, (SELECT max(joined_rows) = 0 FROM j) AS fallback FROM j"""

QUARANTINE_SQL = f"""
WITH r AS (SELECT * FROM send_report)
SELECT report_id, 'offer_date' AS column_name, offer_date AS raw_value FROM r
WHERE {_date_text('offer_date')} IS NULL
""" + "".join(f"""UNION ALL
SELECT report_id, '{c}', {c} FROM r WHERE {c} IS NOT NULL AND {_money(c)} IS NULL
""" for c in ["cpm", "sent", "opens", "clicks", "revenue", "epc"])

FILTER_OPTIONS_SQL = _MERGED_CTE + """
, v AS (SELECT DISTINCT 'isp' AS dimension, isp_name AS value FROM merged WHERE isp_name IS NOT NULL
        UNION SELECT DISTINCT 'sponsor', sponsor FROM merged WHERE sponsor IS NOT NULL)
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position, value
FROM v
UNION ALL SELECT 'isp', 0, 'All ISPs' UNION ALL SELECT 'sponsor', 0, 'All Sponsors'"""

CHECK_CONTRACT_SQL = "SELECT id, list_filter([" + ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in
    ["campaign_name", "datafile", "cpm", "volume", "priority", "isp_name", "sponsor", "category",
     "last_send_date"]) + "], lambda x: x IS NOT NULL) AS violations, NULL AS valid FROM plan_history"
CHECK_CONTRACT_SQL = f"SELECT id, violations, len(violations) = 0 AS valid FROM ({CHECK_CONTRACT_SQL})"

_SLICE_EQ = ("h.recommendation_date IS NOT DISTINCT FROM t.recommendation_date "
             "AND h.isp_name IS NOT DISTINCT FROM t.isp_name")

TRIM_MAX_OFFERS_SQL = f"""
WITH h AS (SELECT * FROM plan_history),
t AS (SELECT recommendation_date, isp_name, count(DISTINCT campaign_name) AS n FROM h GROUP BY ALL),
tagged AS (SELECT h.*, t.n FROM h JOIN t ON {_SLICE_EQ}),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY recommendation_date, isp_name, campaign_name
                                                      ORDER BY id) AS r1 FROM tagged WHERE n > 15) WHERE r1 = 1),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY recommendation_date, isp_name
                                                    ORDER BY cpm DESC NULLS LAST, id) AS r2 FROM firsts)
         WHERE r2 <= 15)
SELECT id, recommendation_date, isp_name, campaign_name, datafile, cpm FROM tagged WHERE n <= 15
UNION ALL SELECT id, recommendation_date, isp_name, campaign_name, datafile, cpm FROM best"""

TRIM_VOLUME_SQL = f"""
WITH RECURSIVE h AS (SELECT * FROM plan_history),
t AS (SELECT recommendation_date, isp_name, sum(volume) AS s FROM h GROUP BY ALL),
tagged AS (SELECT h.*, t.s FROM h JOIN t ON {_SLICE_EQ}),
ordered AS (SELECT *, row_number() OVER (PARTITION BY recommendation_date, isp_name
                                         ORDER BY cpm DESC NULLS LAST, volume DESC, id) AS k
            FROM tagged WHERE s > 800000),
walk AS (
  SELECT recommendation_date, isp_name, k, id,
         CASE WHEN coalesce(volume, 0) <= 800000 THEN coalesce(volume, 0) ELSE 0 END AS used,
         coalesce(volume, 0) <= 800000 AS kept
  FROM ordered WHERE k = 1
  UNION ALL
  SELECT o.recommendation_date, o.isp_name, o.k, o.id,
         CASE WHEN w.used + coalesce(o.volume, 0) <= 800000 THEN w.used + coalesce(o.volume, 0) ELSE w.used END,
         w.used + coalesce(o.volume, 0) <= 800000
  FROM walk w JOIN ordered o ON o.recommendation_date IS NOT DISTINCT FROM w.recommendation_date
   AND o.isp_name IS NOT DISTINCT FROM w.isp_name AND o.k = w.k + 1)
SELECT id, recommendation_date, isp_name, campaign_name, datafile, cpm, volume FROM tagged WHERE s <= 800000
   OR s IS NULL
UNION ALL
SELECT id, recommendation_date, isp_name, campaign_name, datafile, cpm, volume FROM h
WHERE id IN (SELECT id FROM walk WHERE kept)"""


# Placements that are the first of their run, ISP, campaign and list.
_FIRST_PLACEMENTS = """
  SELECT * FROM run_placements
  QUALIFY row_number() OVER (PARTITION BY run_id, isp_name, campaign_name, datafile ORDER BY placement_id) = 1"""

PLANNER_RUN_AUDIT_SQL = f"""
WITH asked AS (
  SELECT DISTINCT run_id, projection_volume AS v, isp_name FROM (
    SELECT run_id, projection_volume, unnest(planned_isps) AS isp_name FROM plan_runs) WHERE isp_name IS NOT NULL),
placed AS (
  SELECT run_id, isp_name, sum(volume) AS volume, count(DISTINCT campaign_name) AS offers FROM ({_FIRST_PLACEMENTS}) GROUP BY ALL),
counted AS (
  SELECT a.run_id, a.isp_name, a.v, coalesce(p.volume, 0)::BIGINT AS total_volume, coalesce(p.offers, 0) AS offer_count,
         CASE WHEN v < 750000 THEN 7 WHEN v < 1500000 THEN 10 ELSE 15 END AS min_offers,
         CASE WHEN v < 750000 THEN 12 WHEN v < 1500000 THEN 15 WHEN v < 2000000 THEN 18 ELSE 23 END AS max_offers
  FROM asked a LEFT JOIN placed p ON a.run_id = p.run_id AND a.isp_name = p.isp_name)
SELECT run_id, isp_name, total_volume, offer_count, min_offers, max_offers, total_volume > v AS over_budget,
       offer_count < min_offers AS too_few, offer_count > max_offers AS too_many
FROM counted"""

RECOMMEND_PLAN_TRIMMED_SQL = f"""
WITH RECURSIVE p AS (
  SELECT f.*, coalesce(r.v, 800000) AS v, row_number() OVER w AS k, sum(volume) OVER (PARTITION BY f.run_id, isp_name) AS total
  FROM ({_FIRST_PLACEMENTS}) f LEFT JOIN (SELECT run_id, max(projection_volume) AS v FROM plan_runs GROUP BY ALL) r ON f.run_id = r.run_id
  WINDOW w AS (PARTITION BY f.run_id, isp_name
               ORDER BY CASE WHEN NOT isnan(cpm) THEN cpm END DESC NULLS LAST, coalesce(volume, 0) DESC, placement_id)),
walk AS (
  SELECT run_id, isp_name, k, placement_id, CASE WHEN coalesce(volume, 0) <= v THEN coalesce(volume, 0) ELSE 0 END AS used,
         coalesce(volume, 0) <= v AS kept
  FROM p WHERE k = 1 AND total > v
  UNION ALL
  SELECT p.run_id, p.isp_name, p.k, p.placement_id,
         CASE WHEN w.used + coalesce(p.volume, 0) <= p.v THEN w.used + coalesce(p.volume, 0) ELSE w.used END,
         w.used + coalesce(p.volume, 0) <= p.v
  FROM walk w JOIN p ON p.run_id = w.run_id AND p.isp_name IS NOT DISTINCT FROM w.isp_name AND p.k = w.k + 1),
fitting AS (
  SELECT *, CASE WHEN v < 750000 THEN 12 WHEN v < 1500000 THEN 15 WHEN v < 2000000 THEN 18 ELSE 23 END AS m
  FROM p WHERE coalesce(total, 0) <= v OR placement_id IN (SELECT placement_id FROM walk WHERE kept)),
counted AS (
  SELECT *, count(DISTINCT campaign_name) OVER (PARTITION BY run_id, isp_name) AS offers,
         row_number() OVER (PARTITION BY run_id, isp_name, campaign_name ORDER BY placement_id) AS nth
  FROM fitting),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_id, isp_name, offers > m AND (nth > 1 OR campaign_name IS NULL)
    ORDER BY CASE WHEN NOT isnan(cpm) THEN cpm END DESC NULLS LAST, placement_id) AS place
  FROM counted)
SELECT placement_id, run_id, campaign_name, datafile, cpm, volume, priority, isp_name, sponsor, category, last_send_date
FROM ranked WHERE offers <= m OR (nth = 1 AND campaign_name IS NOT NULL AND place <= m)"""


_SENDS = f"""
SELECT {_key('campaign_name')} AS campaign, {_key('isp_name')} AS isp, datafile, CAST({_date_text('offer_date')} AS DATE) AS day,
       coalesce({_money('sent')}, 0) AS sent, coalesce({_money('revenue')}, 0) AS revenue
FROM (SELECT DISTINCT * EXCLUDE (report_id, landed_at) FROM send_report)
WHERE campaign_name IS NOT NULL AND isp_name IS NOT NULL AND datafile IS NOT NULL AND {_date_text('offer_date')} IS NOT NULL"""

REPEAT_SEND_EFFECT_SQL = f"""
WITH mailing AS (SELECT campaign, isp, datafile, day, sum(sent) AS sent, sum(revenue) AS revenue FROM ({_SENDS}) GROUP BY ALL),
gap AS (SELECT m.*, (SELECT max(p.day) FROM mailing p WHERE (p.campaign, p.isp, p.datafile) = (m.campaign, m.isp, m.datafile)
                     AND p.day < m.day) AS previous FROM mailing m)
SELECT CAST(coalesce(g.day - g.previous, 0) AS INTEGER) AS gap_days, count(*) AS mailings, sum(g.sent) AS sent, sum(g.revenue) AS revenue,
       coalesce(sum(p.sent), 0) AS previous_sent, coalesce(sum(p.revenue), 0) AS previous_revenue
FROM gap g LEFT JOIN mailing p ON (p.campaign, p.isp, p.datafile, p.day) = (g.campaign, g.isp, g.datafile, g.previous)
GROUP BY 1"""

PLAN_OUTCOMES_SQL = f"""
WITH placed AS (
  SELECT * FROM run_placements
  QUALIFY row_number() OVER (PARTITION BY run_id, campaign_name, datafile, isp_name ORDER BY placement_id) = 1),
send AS (SELECT row_number() OVER () AS n, * FROM ({_SENDS})),
credited AS (
  SELECT s.n, s.sent, s.revenue, p.placement_id
  FROM send s JOIN placed p ON p.datafile = s.datafile AND p.campaign_name IS NOT NULL AND p.isp_name IS NOT NULL
       AND {_key('p.campaign_name')} = s.campaign AND {_key('p.isp_name')} = s.isp
  JOIN plan_runs r ON r.run_id = p.run_id AND CAST(r.started_at AS DATE) <= s.day
  QUALIFY row_number() OVER (PARTITION BY s.n ORDER BY r.started_at DESC, p.run_id DESC, p.placement_id) = 1)
SELECT p.placement_id, p.run_id, p.campaign_name, p.datafile, p.isp_name, p.cpm, p.volume, count(c.n) AS sends,
       coalesce(sum(c.sent), 0) AS sent, coalesce(sum(c.revenue), 0) AS revenue
FROM placed p LEFT JOIN credited c ON c.placement_id = p.placement_id
GROUP BY ALL"""


ORACLE_SQL: dict[str, str] = {
    "planner_run_audit": PLANNER_RUN_AUDIT_SQL,
    "plan_outcomes": PLAN_OUTCOMES_SQL,
    "repeat_send_effect": REPEAT_SEND_EFFECT_SQL,
    "recommend_plan_trimmed": RECOMMEND_PLAN_TRIMMED_SQL,
    "clean_report": CLEAN_REPORT_SQL,
    "clean_campaigns": CLEAN_CAMPAIGNS_SQL,
    "load_list_inventory": LOAD_INVENTORY_SQL,
    "load_send_log": LOAD_SEND_LOG_SQL,
    "campaign_tag_priority": CAMPAIGN_TAG_PRIORITY_SQL,
    "inventory_file_categories": INVENTORY_FILE_CATEGORIES_SQL,
    "build_merged": BUILD_MERGED_SQL,
    "scope_rows": SCOPE_ROWS_SQL,
    "first_offer_per_isp_campaign": FIRST_OFFER_SQL,
    "performance_thresholds": PERFORMANCE_THRESHOLDS_SQL,
    "recent_offer_count": RECENT_OFFER_COUNT_SQL,
    "top_codes_by_mean_revenue": TOP_CODES_SQL,
    "history_file_usage": HISTORY_FILE_USAGE_SQL,
    "history_isp_audit": HISTORY_ISP_AUDIT_SQL,
    "history_offer_summary": HISTORY_OFFER_SUMMARY_SQL,
    "history_dedup": HISTORY_DEDUP_SQL,
    "history_top_files_per_offer": HISTORY_TOP_FILES_SQL,
    "format_plan_display": FORMAT_PLAN_DISPLAY_SQL,
    "recent_high_cpm_offers": RECENT_OFFERS_SQL,
    "historical_strong_offers": HISTORICAL_OFFERS_SQL,
    "new_tagged_offers": NEW_TAGGED_OFFERS_SQL,
    "logged_same_isp_exclusions": LOGGED_SAME_ISP_SQL,
    "top_recent_offers_per_isp": TOP_RECENT_SQL,
    "top_historical_offers_per_isp": TOP_HISTORICAL_SQL,
    "top_new_offers_per_isp": TOP_NEW_SQL,
    "offer_recency_labels": RECENCY_LABELS_SQL,
    "recent_activity_pairs": RECENT_ACTIVITY_SQL,
    "categorize_offer_pairs": CATEGORIZE_SQL,
    "top_quartile_rows": TOP_QUARTILE_SQL,
    "isp_budget_tiers": BUDGET_TIERS_SQL,
    "cross_isp_candidates": CROSS_ISP_SQL,
    "file_performance": FILE_PERFORMANCE_SQL,
    "file_performance_as_written": FILE_PERFORMANCE_AS_WRITTEN_SQL,
    "file_shortlist_per_isp": SHORTLIST_SQL,
    "best_file_per_category": BEST_PER_CATEGORY_SQL,
    "cooldown_blocked_pairs": COOLDOWN_SQL,
    "isp_candidate_counts": CANDIDATE_COUNTS_SQL,
    "ml_label_rows": ML_LABEL_ROWS_SQL,
    "isp_processing_order": ISP_ORDER_SQL,
    "join_report_campaigns_with_fallback": JOIN_FALLBACK_SQL,
    "quarantine_bad_report_values": QUARANTINE_SQL,
    "distinct_filter_options": FILTER_OPTIONS_SQL,
    "check_history_contract": CHECK_CONTRACT_SQL,
    "history_trim_max_offers": TRIM_MAX_OFFERS_SQL,
    "history_trim_volume": TRIM_VOLUME_SQL,
    "stream_clean_report": CLEAN_REPORT_SQL,
    "stream_file_performance": FILE_PERFORMANCE_SQL,
    "stream_first_offer_per_isp_campaign": FIRST_OFFER_SQL,
}
