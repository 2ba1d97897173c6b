"""Expected results stated as SQL (DuckDB dialect).

Each constant is a complete query over the raw tables registered as views under their own
names: drugs, clinical_trials, pubmed_articles, retail_transactions, product_nomenclature.
Tests run them with DuckDB and compare with the Spark jobs. Nested outputs (graph maps) are
compared in the tests by flattening instead.
"""

from __future__ import annotations

# Date forms in the order the job tries them (strptime spelling of yyyy-M-d, M/d/yyyy,
# d/M/yyyy, d MMMM yyyy, d MMM yyyy).
_FORMS = ["%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%d %B %Y", "%d %b %Y"]


def _parsed(c: str) -> str:
    return "coalesce(" + ", ".join(f"try_strptime(trim({c}), '{f}')" for f in _FORMS) + ")::DATE"


def normalized_date(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR trim({c}) = '' THEN NULL ELSE {_parsed(c)} END"


PUBLICATIONS_CTE = f"""publications AS (
    SELECT 'trial' AS kind, NULLIF(id, '') AS id, NULLIF(scientific_title, '') AS title,
           {normalized_date('date')} AS date, NULLIF(journal, '') AS journal, source_file, line_no
    FROM clinical_trials
    UNION ALL
    SELECT 'pubmed' AS kind, NULLIF(id, '') AS id, NULLIF(title, '') AS title,
           {normalized_date('date')} AS date, NULLIF(journal, '') AS journal, source_file, line_no
    FROM pubmed_articles
)"""

MENTIONS_CTE = f"""{PUBLICATIONS_CTE},
mentions AS (
    SELECT d.atccode, d.drug, p.kind, p.id, p.title, p.date, p.journal, p.source_file, p.line_no
    FROM drugs d JOIN publications p
      ON d.drug IS NOT NULL AND d.drug <> '' AND p.title IS NOT NULL
     AND contains(lower(p.title), lower(d.drug))
),
keyed AS (
    SELECT * FROM mentions WHERE journal IS NOT NULL AND journal <> ''
)"""


def _clean(c: str) -> str:
    inner = f"trim(regexp_replace(regexp_replace({c}, '\\\\x[0-9a-fA-F]{{2}}', '', 'g'), '\\s+', ' ', 'g'))"
    return f"NULLIF({inner}, '')"


MENTIONS_SQL = f"WITH {MENTIONS_CTE} SELECT * FROM mentions"

MENTIONS_WITH_KEYS_SQL = f"WITH {MENTIONS_CTE} SELECT * FROM keyed"

DATED_MENTIONS_SQL = f"WITH {MENTIONS_CTE} SELECT * FROM mentions WHERE date >= DATE '2020-01-01'"

PUBLICATIONS_SQL = f"WITH {PUBLICATIONS_CTE} SELECT * FROM publications"

NORMALIZED_DATES_SQL = f"""
SELECT 'trial' AS kind, source_file, line_no, date AS raw_date, {normalized_date('date')} AS date FROM clinical_trials
UNION ALL
SELECT 'pubmed' AS kind, source_file, line_no, date AS raw_date, {normalized_date('date')} AS date FROM pubmed_articles
"""

FIRST_MENTIONS_SQL = f"""WITH {MENTIONS_CTE}
SELECT drug, kind, min(date) AS first_date, count(*) AS n_mentions FROM mentions GROUP BY drug, kind"""

UNMENTIONED_TERMS_SQL = f"""WITH {MENTIONS_CTE}
SELECT drug, count(DISTINCT NULLIF(atccode, '')) AS n_codes
FROM drugs WHERE drug IS NOT NULL AND drug <> ''
  AND drug NOT IN (SELECT drug FROM mentions)
GROUP BY drug"""

EDGE_COUNTS_SQL = f"""WITH {MENTIONS_CTE}
SELECT drug, journal, count(*) FILTER (WHERE kind = 'trial') AS n_trial,
       count(*) FILTER (WHERE kind = 'pubmed') AS n_pubmed
FROM keyed GROUP BY drug, journal"""

GRAPH_SIZE_SQL = f"""WITH {MENTIONS_CTE},
e AS (SELECT drug, journal, count(*) FILTER (WHERE kind = 'trial') AS t,
             count(*) FILTER (WHERE kind = 'pubmed') AS p FROM keyed GROUP BY drug, journal)
SELECT count(DISTINCT drug) AS n_drugs, count(DISTINCT journal) AS n_journals, count(*) AS n_edges,
       count(*) FILTER (WHERE t > 0 AND p > 0) AS n_both,
       count(*) FILTER (WHERE t > 0 AND p = 0) AS n_trial_only,
       count(*) FILTER (WHERE t = 0 AND p > 0) AS n_pubmed_only,
       coalesce(sum(t + p), 0)::BIGINT AS n_records
FROM e"""

RUN_COUNTS_SQL = f"""WITH {MENTIONS_CTE}
SELECT 'trial' AS source, source_file, count(*) AS n_rows FROM clinical_trials GROUP BY source_file
UNION ALL SELECT 'pubmed', source_file, count(*) FROM pubmed_articles GROUP BY source_file
UNION ALL SELECT 'drugs', NULL, count(*) FROM drugs
UNION ALL SELECT 'graph', NULL, count(DISTINCT drug) FROM keyed"""

GRAPH_KEYS_SQL = f"WITH {MENTIONS_CTE} SELECT DISTINCT drug, journal FROM keyed"

GRAPH_RECORDS_SQL = f"""WITH {MENTIONS_CTE}
SELECT drug, journal, kind,
       CAST(row_number() OVER (PARTITION BY drug, journal, kind ORDER BY source_file, line_no) AS INTEGER) AS pos,
       title, date
FROM keyed"""

MENTION_RECORDS_SQL = f"""WITH {MENTIONS_CTE}
SELECT drug, journal, kind, list({{'title': title, 'date': date}} ORDER BY source_file, line_no) AS records
FROM keyed GROUP BY drug, journal, kind"""

OUTER_COMBINED_SQL = f"""WITH {MENTIONS_CTE}
SELECT drug, journal,
       coalesce(list({{'title': title, 'date': date}} ORDER BY source_file, line_no) FILTER (WHERE kind = 'trial'), []) AS trial,
       coalesce(list({{'title': title, 'date': date}} ORDER BY source_file, line_no) FILTER (WHERE kind = 'pubmed'), []) AS pubmed
FROM keyed GROUP BY drug, journal"""


def _stats(source: str) -> str:
    return f"SELECT journal, count(DISTINCT drug) AS n_drugs, min(drug) AS first_drug FROM {source} GROUP BY journal"


_RANK = "n_drugs DESC, first_drug, journal"

JOURNAL_DRUG_COUNTS_SQL = f"WITH {MENTIONS_CTE} SELECT journal, count(DISTINCT drug) AS n_drugs FROM keyed GROUP BY journal"

TOP_JOURNAL_SQL = f"WITH {MENTIONS_CTE}, s AS ({_stats('keyed')}) SELECT journal, n_drugs FROM s ORDER BY {_RANK} LIMIT 1"

TOP_TEN_JOURNALS_SQL = f"""WITH {MENTIONS_CTE}, s AS ({_stats('keyed')})
SELECT CAST(row_number() OVER (ORDER BY {_RANK}) AS INTEGER) AS rank, journal, n_drugs
FROM s ORDER BY {_RANK} LIMIT 10"""

TOP_CLEAN_JOURNAL_SQL = f"""WITH {MENTIONS_CTE},
c AS (SELECT drug, {_clean('journal')} AS journal FROM mentions),
s AS ({_stats('(SELECT * FROM c WHERE journal IS NOT NULL)')})
SELECT journal, n_drugs FROM s ORDER BY {_RANK} LIMIT 1"""

_JOURNAL_VALUES = """(SELECT journal FROM clinical_trials UNION ALL SELECT journal FROM pubmed_articles) AS j(journal)"""

CLEANED_JOURNALS_SQL = f"""SELECT DISTINCT journal, {_clean('journal')} AS journal_clean
FROM {_JOURNAL_VALUES} WHERE journal IS NOT NULL AND journal <> ''"""

JOURNAL_VARIANTS_SQL = f"""WITH v AS (
    SELECT journal, count(*) AS n FROM {_JOURNAL_VALUES}
    WHERE journal IS NOT NULL AND journal <> '' GROUP BY journal
), c AS (SELECT journal, n, {_clean('journal')} AS journal_clean FROM v)
SELECT journal_clean, list(journal ORDER BY journal) AS variants, sum(n)::BIGINT AS n_rows
FROM c WHERE journal_clean IS NOT NULL GROUP BY journal_clean HAVING count(*) >= 2"""

_RAW = """(SELECT 'trial' AS kind, id, scientific_title AS title, date, journal, source_file, line_no FROM clinical_trials
      UNION ALL SELECT 'pubmed', id, title, date, journal, source_file, line_no FROM pubmed_articles) AS raw"""

ID_REPORT_SQL = f"""WITH g AS (SELECT kind, NULLIF(id, '') AS id, count(*) AS n_rows FROM {_RAW} GROUP BY ALL),
t AS (SELECT kind, id, CASE WHEN id IS NULL THEN 'missing'
                            WHEN regexp_matches(id, '^\\s+$') THEN 'blank'
                            WHEN n_rows > 1 THEN 'repeated' END AS problem, n_rows FROM g)
SELECT * FROM t WHERE problem IS NOT NULL"""

QUARANTINE_SQL = f"""WITH r AS (
  SELECT kind, source_file, line_no, list_filter([
      CASE WHEN id IS NULL OR id = '' THEN 'missing_id' END,
      CASE WHEN title IS NULL OR trim(title) = '' THEN 'missing_title' END,
      CASE WHEN date IS NULL OR trim(date) = '' THEN 'missing_date' END,
      CASE WHEN date IS NOT NULL AND trim(date) <> '' AND {_parsed('date')} IS NULL THEN 'bad_date' END,
      CASE WHEN journal IS NULL OR journal = '' THEN 'missing_journal' END], lambda x: x IS NOT NULL) AS reasons
  FROM {_RAW})
SELECT * FROM r WHERE len(reasons) > 0"""

DRUG_REPORT_SQL = """WITH v AS (
  SELECT drug, count(*) AS n_rows, count(DISTINCT NULLIF(atccode, '')) AS n_codes FROM drugs GROUP BY drug
), f AS (SELECT lower(trim(drug)) AS fold, count(*) AS k FROM v WHERE drug IS NOT NULL GROUP BY 1),
p AS (
  SELECT v.drug, v.n_rows, v.n_codes, list_filter([
      CASE WHEN v.drug IS NULL OR v.drug = '' THEN 'missing' END,
      CASE WHEN regexp_matches(v.drug, '^\\s+$') THEN 'blank' END,
      CASE WHEN regexp_matches(v.drug, '^\\s|\\s$') THEN 'padded' END,
      CASE WHEN f.k > 1 THEN 'case_variant' END,
      CASE WHEN v.n_rows > 1 THEN 'repeated' END], lambda x: x IS NOT NULL) AS problems
  FROM v LEFT JOIN f ON lower(trim(v.drug)) = f.fold)
SELECT * FROM p WHERE len(problems) > 0"""

_FORM_NAMES = ["yyyy-M-d", "M/d/yyyy", "d/M/yyyy", "d MMMM yyyy", "d MMM yyyy"]

DATE_FORMS_SQL = (
    "WITH r AS (SELECT kind, date, CASE WHEN date IS NULL OR trim(date) = '' THEN 'blank' "
    + " ".join(f"WHEN try_strptime(trim(date), '{f}') IS NOT NULL THEN '{n}'" for f, n in zip(_FORMS, _FORM_NAMES))
    + f" ELSE 'none' END AS form, {_parsed('date')} AS d, try_strptime(trim(date), '%d/%m/%Y')::DATE AS alt FROM {_RAW})"
    + " SELECT kind, form, count(*) AS n_rows, count(*) FILTER (WHERE d IS NOT NULL AND alt IS NOT NULL AND alt <> d) AS n_ambiguous"
    + " FROM r GROUP BY kind, form"
)

_DAY = "CAST(timezone('UTC', date) AS DATE)"
_IN_RANGE = f"{_DAY} BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'"
_AMOUNT = "prod_price * prod_qty"

DAILY_REVENUE_SQL = f"""SELECT {_DAY} AS date, sum({_AMOUNT}) AS ventes FROM retail_transactions
WHERE {_IN_RANGE} GROUP BY 1 ORDER BY 1"""

CLIENT_CATEGORY_REVENUE_SQL = f"""SELECT client_id,
       sum(CASE WHEN product_type = 'MEUBLE' THEN {_AMOUNT} ELSE 0 END) AS ventes_meubles,
       sum(CASE WHEN product_type = 'DECO' THEN {_AMOUNT} ELSE 0 END) AS ventes_deco
FROM retail_transactions t JOIN product_nomenclature p ON t.prod_id = p.product_id
WHERE {_IN_RANGE} GROUP BY client_id"""

CLIENT_TYPE_REVENUE_SQL = f"""SELECT client_id, product_type,
       sum(CASE WHEN product_type = 'MEUBLE' THEN {_AMOUNT} ELSE 0 END) AS ventes_meubles,
       sum(CASE WHEN product_type = 'DECO' THEN {_AMOUNT} ELSE 0 END) AS ventes_deco
FROM retail_transactions t JOIN product_nomenclature p ON t.prod_id = p.product_id
WHERE {_IN_RANGE} GROUP BY client_id, product_type"""

DAILY_CATEGORY_REVENUE_SQL = f"""SELECT {_DAY} AS date, product_type, sum({_AMOUNT}) AS ventes
FROM retail_transactions t JOIN product_nomenclature p ON t.prod_id = p.product_id
WHERE {_IN_RANGE} GROUP BY 1, 2 ORDER BY 1, 2"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""SELECT date_trunc('month', {_DAY})::DATE AS month, product_type, sum({_AMOUNT}) AS ventes
FROM retail_transactions t JOIN product_nomenclature p ON t.prod_id = p.product_id
WHERE {_IN_RANGE} GROUP BY 1, 2 ORDER BY 1, 2"""

LINES_IN_RANGE_SQL = f"SELECT * FROM retail_transactions WHERE {_IN_RANGE}"

LINES_WITH_PRODUCTS_SQL = f"""SELECT tx_id, date, client_id, prod_id, prod_price, prod_qty, product_type, {_AMOUNT} AS amount
FROM retail_transactions t JOIN product_nomenclature p ON t.prod_id = p.product_id"""

ORPHAN_LINES_SQL = f"""SELECT prod_id, count(*) AS n_lines, sum({_AMOUNT}) AS ventes FROM retail_transactions
WHERE prod_id IS NULL OR prod_id NOT IN (SELECT product_id FROM product_nomenclature) GROUP BY prod_id"""

ASSOCIATIONS_SQL = f"""WITH {MENTIONS_CTE}
SELECT DISTINCT atccode, drug, kind, id, title, journal, date AS date_mention FROM mentions"""

PUBMED_STAGE_SQL = "SELECT * FROM pubmed_articles"

MONTHLY_MENTIONS_SQL = f"""WITH {MENTIONS_CTE}
SELECT drug, kind, date_trunc('month', date)::DATE AS month, count(*) AS n_mentions FROM mentions GROUP BY ALL"""

JOURNAL_COVERAGE_SQL = f"""WITH {MENTIONS_CTE},
hits AS (SELECT DISTINCT kind, source_file, line_no FROM mentions),
j AS (
  SELECT p.journal, (h.kind IS NOT NULL)::INTEGER AS hit
  FROM publications p LEFT JOIN hits h ON p.kind = h.kind AND p.source_file = h.source_file AND p.line_no = h.line_no
  WHERE p.journal IS NOT NULL)
SELECT journal, count(*) AS n_publications, sum(hit)::BIGINT AS n_mentioning, sum(hit) / count(*) AS share
FROM j GROUP BY journal"""


def _graph_sql(source: str, order: str = "source_file, line_no") -> str:
    return f"""WITH {MENTIONS_CTE},
src AS ({source}),
e AS (
  SELECT drug, journal,
         coalesce(list({{'title': title, 'date': date}} ORDER BY {order}) FILTER (WHERE kind = 'trial'), []) AS trial,
         coalesce(list({{'title': title, 'date': date}} ORDER BY {order}) FILTER (WHERE kind = 'pubmed'), []) AS pubmed
  FROM src GROUP BY drug, journal)
SELECT drug, map_from_entries(list({{'key': journal, 'value': {{'trial': trial, 'pubmed': pubmed}}}} ORDER BY journal)) AS journals
FROM e GROUP BY drug"""


GRAPH_SQL = _graph_sql("SELECT * FROM keyed")

# Rebuilt from normalized tables: repeats kept once, records ordered by date then title.
TABLES_GRAPH_SQL = _graph_sql(
    "SELECT DISTINCT atccode, drug, kind, id, title, journal, date FROM keyed", "date NULLS FIRST, title NULLS FIRST"
)

CLEAN_GRAPH_SQL = _graph_sql(
    f"SELECT * FROM (SELECT * REPLACE ({_clean('journal')} AS journal) FROM mentions) WHERE journal IS NOT NULL"
)

SYNONYM_MENTIONS_SQL = f"""WITH {PUBLICATIONS_CTE},
terms AS (SELECT DISTINCT drug FROM drugs WHERE drug <> ''),
names AS (
    SELECT drug, drug AS name FROM terms
    UNION SELECT drug, synonym FROM drug_synonyms SEMI JOIN terms USING (drug) WHERE synonym <> '')
SELECT drug, kind, source_file, line_no, any_value(id) AS id, any_value(title) AS title, any_value(date) AS date,
       any_value(journal) AS journal, list_sort(list(DISTINCT name)) AS names
FROM names JOIN publications ON contains(lower(title), lower(name)) GROUP BY drug, kind, source_file, line_no"""

CLIENT_RETENTION_SQL = f"""WITH bought AS (
    SELECT DISTINCT client_id, date_trunc('month', {_DAY})::DATE AS month FROM retail_transactions
    WHERE client_id IS NOT NULL AND prod_qty > 0),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY client_id) AS cohort FROM bought),
sizes AS (SELECT cohort, count(DISTINCT client_id) AS size FROM cohorts GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_since, count(*) AS n_clients, count(*) / any_value(size) AS retention
FROM cohorts JOIN sizes USING (cohort) GROUP BY 1, 2"""

#: Records of both exports, each once, with the text columns as stored.
RECORDS_CTE = """records AS (
    SELECT DISTINCT 'trial' AS kind, source_file, line_no, id, scientific_title AS title FROM clinical_trials
    UNION ALL
    SELECT DISTINCT 'pubmed' AS kind, source_file, line_no, id, title FROM pubmed_articles
)"""

DRUG_PAIRS_SQL = f"""WITH {RECORDS_CTE},
named AS (
    SELECT DISTINCT d.drug, r.kind, r.source_file, r.line_no
    FROM drugs d JOIN records r ON d.drug <> '' AND contains(lower(r.title), lower(d.drug))
),
single AS (SELECT drug, count(*) AS n FROM named GROUP BY drug),
pairs AS (
    SELECT x.drug AS drug_a, y.drug AS drug_b, count(*) AS n_both
    FROM named x JOIN named y USING (kind, source_file, line_no)
    WHERE x.drug < y.drug AND NOT contains(lower(x.drug), lower(y.drug)) AND NOT contains(lower(y.drug), lower(x.drug))
    GROUP BY ALL
)
SELECT drug_a, drug_b, n_both, a.n AS n_a, b.n AS n_b,
       n_both::DOUBLE * (SELECT count(*) FROM records) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.drug = drug_a JOIN single b ON b.drug = drug_b"""

RELATED_DRUGS_SQL = f"""WITH {MENTIONS_CTE},
edges AS (SELECT DISTINCT drug, journal FROM keyed),
sizes AS (SELECT drug, count(*) AS n FROM edges GROUP BY drug),
shared AS (
    SELECT x.drug, y.drug AS related_drug, count(*) AS n_shared
    FROM edges x JOIN edges y USING (journal)
    WHERE NOT contains(lower(x.drug), lower(y.drug)) AND NOT contains(lower(y.drug), lower(x.drug))
    GROUP BY ALL
),
scored AS (
    SELECT s.*, n_shared::DOUBLE / (a.n + b.n - n_shared) AS similarity
    FROM shared s JOIN sizes a ON a.drug = s.drug JOIN sizes b ON b.drug = s.related_drug
)
SELECT drug, row_number() OVER (PARTITION BY drug ORDER BY similarity DESC, related_drug) AS rank, related_drug, n_shared, similarity
FROM scored QUALIFY rank <= 10"""

STUDIES_SQL = f"""WITH RECURSIVE {RECORDS_CTE},
nodes AS (SELECT {{'kind': kind, 'file': source_file, 'line': line_no}} AS node, kind, id, title FROM records),
keys AS (
    SELECT node, kind || ':' || id AS key FROM nodes WHERE trim(id, E' \\t\\n\\r\\f\\v') <> ''
    UNION ALL
    SELECT node, trim(regexp_replace(lower(title), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g')) AS key FROM nodes
    WHERE trim(regexp_replace(lower(title), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g')) <> ''
),
links AS (SELECT DISTINCT x.node AS a, y.node AS b FROM keys x JOIN (SELECT key, min(node) AS node FROM keys GROUP BY key) y USING (key)),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(a, b) AS (SELECT node, node FROM nodes UNION SELECT r.a, l.b FROM reach r JOIN both_ways l ON l.a = r.b),
roots AS (SELECT a AS node, min(b) AS study FROM reach GROUP BY a)
SELECT node.kind, node.file, node.line, study.kind, study.file, study.line, count(*) OVER (PARTITION BY study) AS n_records FROM roots"""

JOURNAL_LOOKALIKES_SQL = f"""WITH names AS (
    SELECT {_clean('journal')} AS name, count(*) AS n_rows
    FROM (SELECT journal FROM clinical_trials UNION ALL SELECT journal FROM pubmed_articles) GROUP BY 1 HAVING name IS NOT NULL),
listed AS (SELECT *, list_distinct([lower(name)[i:i + 2] FOR i IN range(1, greatest(length(name) - 1, 2))]) AS grams FROM names),
pairs AS (
    SELECT a.name AS journal_a, b.name AS journal_b, len(list_intersect(a.grams, b.grams)) AS n, len(a.grams) + len(b.grams) - n AS either,
           a.n_rows AS n_rows_a, b.n_rows AS n_rows_b
    FROM listed a JOIN listed b ON a.name < b.name AND len(a.grams) BETWEEN 0.8 * len(b.grams) AND 1.25 * len(b.grams))
SELECT journal_a, journal_b, n / either AS similarity, n_rows_a, n_rows_b FROM pairs WHERE similarity >= 0.8"""

DRUG_CLASS_MENTIONS_SQL = r"""WITH titles AS (
    SELECT DISTINCT 'trial' AS kind, source_file, line_no, lower(scientific_title) AS title FROM clinical_trials
    UNION ALL SELECT DISTINCT 'pubmed', source_file, line_no, lower(title) FROM pubmed_articles),
classes AS (
    SELECT DISTINCT drug, n.level, atccode[:n.width] AS class_code
    FROM drugs, (VALUES (1, 1), (2, 3), (3, 4), (4, 5), (5, 7)) n(level, width)
    WHERE drug <> '' AND regexp_full_match(atccode, '[A-Z][0-9]{2}[A-Z]{2}([0-9]{2})?') AND length(atccode) >= n.width),
found AS (SELECT d.drug, kind, source_file, line_no FROM (SELECT DISTINCT drug FROM classes) d JOIN titles ON contains(title, lower(drug)))
SELECT level::INT AS level, class_code, count(DISTINCT c.drug) AS n_drugs, count(DISTINCT f.drug) AS n_mentioned,
       count(DISTINCT (source_file, line_no)) FILTER (WHERE kind = 'trial') AS n_trials,
       count(DISTINCT (source_file, line_no)) FILTER (WHERE kind = 'pubmed') AS n_articles
FROM classes c LEFT JOIN found f USING (drug) GROUP BY level, class_code"""

SUSPECT_SALES_SQL = """WITH lines AS (SELECT DISTINCT tx_id, date, client_id, prod_id, prod_price, prod_qty FROM retail_transactions),
usual AS (SELECT prod_id, quantile_disc(prod_price, 0.5) AS median FROM lines WHERE prod_id IS NOT NULL GROUP BY prod_id HAVING count(prod_price) >= 5),
judged AS (
    SELECT tx_id, prod_price, prod_qty, coalesce(median, (SELECT quantile_disc(prod_price, 0.5) FROM lines)) AS usual_price,
           CASE WHEN client_id IS NOT NULL AND prod_id IS NOT NULL
                THEN sum(prod_qty) OVER (PARTITION BY client_id, prod_id ORDER BY date, tx_id ROWS UNBOUNDED PRECEDING) END AS balance
    FROM lines LEFT JOIN usual USING (prod_id))
SELECT tx_id, list_filter([CASE WHEN prod_price > 20 * usual_price THEN 'price' END, CASE WHEN prod_qty < 0 AND balance < 0 THEN 'return' END], lambda r: r IS NOT NULL) AS reasons,
       usual_price, balance::BIGINT AS balance
FROM judged WHERE len(reasons) > 0"""
