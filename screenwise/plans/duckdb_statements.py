"""DuckDB statements that state what the jobs return, used as independent
checks in the tests. Each constant is a complete query over views named after
the input tables. Shared building blocks are CTE fragments composed below."""

# Distinct raw records with their dates and months parsed.
PARSED_RECORDS_CTE = r"""
raw AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM test_records),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(dob, '\d{4}[-/]\d{1,2}[-/]\d{1,2}( \d{2}:\d{2}:\d{2}\.\d{3})?')
         THEN CAST(try_strptime(replace(split_part(dob, ' ', 1), '/', '-'), '%Y-%m-%d') AS DATE) END AS dob_d,
    CASE WHEN regexp_full_match(test_date, '\d{4}[-/]\d{1,2}[-/]\d{1,2}( \d{2}:\d{2}:\d{2}\.\d{3})?')
         THEN CAST(try_strptime(replace(split_part(test_date, ' ', 1), '/', '-'), '%Y-%m-%d') AS DATE) END AS test_d,
    TRY_CAST(months_since_test AS DOUBLE) AS months_num
  FROM raw
),
dated AS (
  SELECT *,
    CAST(floor(date_diff('day', dob_d, test_d) / 365) AS INTEGER) AS age,
    CAST(month(test_d) AS INTEGER) AS test_month,
    CAST(dayofweek(test_d) + 1 AS INTEGER) AS test_weekday
  FROM parsed
)
"""

# Column recodes of the county profile over "dated".
RECODED_CTE = r"""
recoded AS (
  SELECT record_id, result, gender, ever_tested,
    CASE WHEN ever_tested = 'No' THEN 0.0 ELSE months_num END AS months_since_test,
    CASE WHEN contains(lower(key_population), 'msm') OR contains(lower(key_population), 'men') THEN 'MSM'
         WHEN contains(lower(key_population), 'sw') OR contains(lower(key_population), 'sex') THEN 'SW'
         WHEN contains(lower(key_population), 'pwid') OR contains(lower(key_population), 'drugs') THEN 'PWID'
         WHEN lower(key_population) IN ('', ' ', 'n/a') OR key_population IS NULL THEN 'GP'
         ELSE 'OtherKP' END AS key_population,
    CASE WHEN contains(lower(marital_status), 'married') OR contains(lower(marital_status), 'cohabit') OR contains(lower(marital_status), 'partner') THEN 'Married'
         WHEN (contains(lower(marital_status), 'single') OR contains(lower(marital_status), 'never')) AND age >= 15 THEN 'Single'
         WHEN (contains(lower(marital_status), 'single') OR contains(lower(marital_status), 'never') OR contains(lower(marital_status), 'unknown') OR marital_status = '') AND age < 15 THEN 'Minor'
         WHEN contains(lower(marital_status), 'divorced') OR contains(lower(marital_status), 'separated') THEN 'Divorced'
         WHEN contains(lower(marital_status), 'widow') THEN 'Widowed'
         WHEN contains(lower(marital_status), 'poly') THEN 'Polygamous' END AS marital_status,
    CASE WHEN disabled IN ('<NA>', '', 'No', 'C: Couple (includes polygamous)', 'I: Individual') THEN 'Not Disabled' ELSE 'Disabled' END AS disabled,
    CASE WHEN contains(lower(tested_as), 'couple') THEN 'Couple' ELSE 'Individual' END AS tested_as,
    CASE WHEN regexp_matches(lower(entry_point), 'ccc|comprehensive') THEN 'CCC'
         WHEN regexp_matches(lower(entry_point), 'pmtct|pnc|mch|maternity|anc|mother|cwc') THEN 'MTC'
         WHEN regexp_matches(lower(entry_point), 'home|hbtc') THEN 'HB'
         WHEN regexp_matches(lower(entry_point), 'inpatient|ipd') THEN 'IPD'
         WHEN regexp_matches(lower(entry_point), 'outpatient|opd|pitc') THEN 'OPD'
         WHEN regexp_matches(lower(entry_point), 'mobile|outreach') THEN 'MOBILE'
         WHEN regexp_matches(lower(entry_point), 'ped|peadiatric') THEN 'PEDS'
         WHEN contains(lower(entry_point), 'tb') THEN 'TB'
         WHEN regexp_matches(lower(entry_point), 'vct|voluntary') THEN 'VCT'
         WHEN contains(lower(entry_point), 'vmmc') THEN 'VMMC' END AS entry_point,
    CASE WHEN regexp_matches(lower(strategy), 'hb|home based') THEN 'HB'
         WHEN regexp_matches(lower(strategy), 'ipd|hp|opd|mch|maternity') THEN 'HP'
         WHEN regexp_matches(lower(strategy), 'vct|vi|vs|non provider') THEN 'VCT'
         WHEN contains(lower(strategy), 'np') THEN 'NP'
         WHEN contains(lower(strategy), 'mobile') THEN 'MOBILE'
         WHEN contains(lower(strategy), 'pitc') THEN 'PITC'
         WHEN contains(lower(strategy), 'pns') THEN 'PNS' END AS strategy,
    CASE WHEN regexp_matches(lower(tb_screening), 'tb rx|tbrx|tb confirmed|prtb|presumed tb|on tb treatment') THEN 'Presumed TB'
         WHEN regexp_matches(lower(tb_screening), 'no tb|no signs') THEN 'No Presumed TB' END AS tb_screening,
    CASE WHEN self_tested IN ('1', 'Yes') THEN 'Yes' WHEN self_tested IN ('0', 'No') THEN 'No' END AS self_tested,
    age, test_month, test_weekday, county, site_code, facility_name
  FROM dated
)
"""

CLEAN_FILTER = r"""
  result IN ('Positive', 'Negative') AND test_type IN ('Initial', 'Initial Test')
  AND dob_d IS NOT NULL AND test_d IS NOT NULL AND dob_d > DATE '1920-01-01'
  AND test_d >= DATE '2019-01-01' AND test_d < DATE '{as_of}' AND dob_d <= test_d
  AND ever_tested IN ('Yes', 'No') AND (months_num IS NULL OR (months_num >= 0 AND months_num <= 120))
  AND tb_screening IS NOT NULL AND lower(tb_screening) <> 'not done'
"""

CLEAN_CTE = (
    PARSED_RECORDS_CTE
    + ", kept AS (SELECT * FROM dated WHERE "
    + CLEAN_FILTER.format(as_of="2023-07-01")
    + "),\n"
    + RECODED_CTE.replace("FROM dated", "FROM kept")
    + ", clean AS (SELECT * FROM recoded)"
)

CLEAN_TEST_RECORDS_SQL = "WITH " + CLEAN_CTE + " SELECT * FROM clean"

# Model inputs in long form and a recursive walk of every tree.
SCORED_CTE = (
    CLEAN_CTE
    + r""",
vals AS (
  UNPIVOT (SELECT record_id, CAST(age AS VARCHAR) AS age, CAST(months_since_test AS VARCHAR) AS months_since_test,
                  CAST(test_month AS VARCHAR) AS test_month, CAST(test_weekday AS VARCHAR) AS test_weekday,
                  gender, disabled, marital_status, key_population, ever_tested, tested_as, tb_screening,
                  entry_point, strategy, self_tested FROM clean)
  ON COLUMNS(* EXCLUDE (record_id)) INTO NAME source_column VALUE val
),
col_levels AS (SELECT source_column, list(level) AS levels FROM model_features WHERE level IS NOT NULL GROUP BY 1),
x AS (
  SELECT v.record_id, f.feature,
    CASE WHEN f.level IS NULL THEN TRY_CAST(v.val AS DOUBLE)
         WHEN v.val = f.level THEN 1.0
         WHEN list_contains(l.levels, v.val) THEN 0.0 END AS v
  FROM vals v JOIN model_features f ON f.source_column = v.source_column
  LEFT JOIN col_levels l ON l.source_column = f.source_column
),
walk(record_id, tree, node_id) AS (
  SELECT c.record_id, n.tree, n.node_id FROM clean c CROSS JOIN tree_nodes n WHERE n.parent_id IS NULL
  UNION ALL
  SELECT * FROM (
    SELECT w.record_id, w.tree,
      (SELECT ch.node_id FROM tree_nodes ch LEFT JOIN x ON x.record_id = w.record_id AND x.feature = ch.feature
       WHERE ch.parent_id = w.node_id AND (ch.op = 'true' OR (ch.op = 'lessThan' AND x.v < ch.value)
             OR (ch.op = 'greaterOrEqual' AND x.v >= ch.value))
       ORDER BY ch.position LIMIT 1) AS node_id
    FROM walk w) s WHERE node_id IS NOT NULL
),
terminal AS (
  SELECT w.record_id, w.tree, n.score FROM walk w JOIN tree_nodes n ON n.node_id = w.node_id
  WHERE NOT EXISTS (SELECT 1 FROM walk w2 JOIN tree_nodes n2 ON n2.node_id = w2.node_id
                    WHERE w2.record_id = w.record_id AND n2.parent_id = w.node_id)
),
margins AS (SELECT record_id, list_reduce(list(score ORDER BY tree), lambda a, b: a + b) AS margin FROM terminal GROUP BY 1),
scored AS (
  SELECT c.record_id, c.facility_name, c.county, c.age, c.gender,
         CAST(c.result = 'Positive' AS INTEGER) AS label, m.margin, 1 / (1 + exp(-m.margin)) AS score
  FROM clean c JOIN margins m USING (record_id)
)
"""
)

SCORE_TEST_RECORDS_SQL = "WITH RECURSIVE " + SCORED_CTE + " SELECT * FROM scored"

BAND_FIXED_SQL = (
    "WITH RECURSIVE " + SCORED_CTE + """ SELECT record_id, score,
  CASE WHEN score >= 0.0289241020 THEN 'Highest' WHEN score >= 0.0106387809 THEN 'High'
       WHEN score >= 0.002625179 THEN 'Medium' ELSE 'Low' END AS band FROM scored"""
)

PR_CURVE_SQL = (
    "WITH RECURSIVE " + SCORED_CTE + """,
per AS (SELECT score AS threshold, sum(label) AS d_tp, sum(1 - label) AS d_fp FROM scored GROUP BY 1),
cum AS (SELECT threshold, sum(d_tp) OVER w AS tp, sum(d_fp) OVER w AS fp FROM per
        WINDOW w AS (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
tot AS (SELECT sum(label) AS p FROM scored)
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN p > 0 THEN tp / p END AS recall, tp / (tp + fp) AS precision FROM cum, tot"""
)

CLEANING_FUNNEL_SQL = "WITH " + PARSED_RECORDS_CTE + r""",
steps AS (
  SELECT record_id,
    CASE WHEN NOT coalesce(result IN ('Positive', 'Negative'), false) THEN 1
         WHEN NOT coalesce(test_type IN ('Initial', 'Initial Test'), false) THEN 2
         WHEN dob_d IS NULL OR test_d IS NULL THEN 3
         WHEN NOT (dob_d > DATE '1920-01-01') THEN 4
         WHEN NOT (test_d >= DATE '2019-01-01' AND test_d < DATE '2023-07-01') THEN 5
         WHEN NOT (dob_d <= test_d) THEN 6
         WHEN NOT coalesce(ever_tested IN ('Yes', 'No'), false) THEN 7
         WHEN NOT (months_num IS NULL OR (months_num >= 0 AND months_num <= 120)) THEN 8
         WHEN NOT coalesce(tb_screening IS NOT NULL AND lower(tb_screening) <> 'not done', false) THEN 9
         ELSE 10 END AS fail_step
  FROM parsed
),
names(step, rule) AS (VALUES (0, 'extract'), (1, 'definitive_result'), (2, 'initial_test'), (3, 'dates_parse'),
  (4, 'birth_after_1920'), (5, 'date_window'), (6, 'birth_before_test'), (7, 'known_history'),
  (8, 'months_in_range'), (9, 'tb_screened'))
SELECT CAST(n.step AS INTEGER) AS step, n.rule,
       CAST((SELECT count(*) FROM steps s WHERE s.fail_step > n.step) AS BIGINT) AS remaining
FROM names n
"""

PARSE_RECORD_DATES_SQL = "WITH " + PARSED_RECORDS_CTE + """
SELECT DISTINCT record_id, dob_d AS dob, test_d AS test_date, age, test_month, test_weekday FROM dated"""

_FIXED_BAND = """CASE WHEN score >= 0.0289241020 THEN 'Highest' WHEN score >= 0.0106387809 THEN 'High'
       WHEN score >= 0.002625179 THEN 'Medium' ELSE 'Low' END"""

BAND_SUMMARY_BY_COUNTY_SQL = (
    "WITH RECURSIVE " + SCORED_CTE + f""", banded AS (SELECT county, label, {_FIXED_BAND} AS band FROM scored)
SELECT county, band, CAST(count(*) AS BIGINT) AS tests, CAST(sum(label) AS BIGINT) AS positives,
       sum(label) / count(*) AS pos_rate FROM banded GROUP BY county, band"""
)

OMISSION_RATE_SQL = (
    "WITH RECURSIVE " + SCORED_CTE + """, below AS (SELECT * FROM scored WHERE score < 0.010737761),
groups AS (
  SELECT CASE WHEN age > 15 THEN 'age:adult' WHEN age <= 15 THEN 'age:child' END AS group_name, label FROM below
  UNION ALL SELECT 'gender:' || coalesce(gender, '') AS group_name, label FROM below
)
SELECT group_name, CAST(count(*) AS BIGINT) AS below, CAST(sum(label) AS BIGINT) AS missed,
       sum(label) / count(*) AS omission_rate FROM groups WHERE group_name IS NOT NULL GROUP BY group_name"""
)

MONITOR_QUARTER_SQL = (
    "WITH RECURSIVE "
    + SCORED_CTE.replace("test_d < DATE '2023-07-01'", "test_d < DATE '2023-04-01' AND test_d >= DATE '2023-01-01'")
    + f""", banded AS (SELECT label, {_FIXED_BAND} AS band FROM scored
  WHERE facility_name IN (SELECT facility_name FROM facility_geocodes))
SELECT band, CAST(count(*) AS BIGINT) AS tests, CAST(sum(label) AS BIGINT) AS positives,
       CAST(count(*) - sum(label) AS BIGINT) AS negatives, sum(label) / count(*) AS pos_rate
FROM banded GROUP BY band"""
)

POSITIVITY_BY_FACILITY_SQL = "WITH " + CLEAN_CTE + """
SELECT facility_name, CAST(count(*) AS BIGINT) AS tests, CAST(count_if(result = 'Positive') AS BIGINT) AS positives,
       count_if(result = 'Positive') / count(*) AS positivity FROM clean GROUP BY facility_name"""

AGE_HISTOGRAM_SQL = "WITH " + CLEAN_CTE + """,
binned AS (SELECT CAST(greatest(1, ceil(age / 5)) AS INTEGER) AS bin FROM clean WHERE age IS NOT NULL),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, (SELECT max(bin) FROM binned) + 1) t(b))
SELECT bins.bin, CAST(5 * (bins.bin - 1) AS INTEGER) AS lower, CAST(5 * bins.bin AS INTEGER) AS upper,
       CAST(count(binned.bin) AS BIGINT) AS records
FROM bins LEFT JOIN binned ON binned.bin = bins.bin GROUP BY bins.bin"""



def _long_union(columns: list[str], value: str, cast: str) -> str:
    """One branch per column: (column_name, value) rows of ``clean``, nulls kept."""
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS {cast}) AS {value} FROM clean" for c in columns
    )


COLUMN_MOMENTS_SQL = "WITH " + CLEAN_CTE + """,
long AS (""" + _long_union(["age", "months_since_test", "test_month", "test_weekday"], "v", "DOUBLE") + """)
SELECT column_name, CAST(count(v) AS BIGINT) AS non_null, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN var_samp(v) END AS variance FROM long GROUP BY column_name"""

VALUE_FREQUENCIES_SQL = "WITH " + CLEAN_CTE + """,
long AS (""" + _long_union(["result", "gender", "disabled", "marital_status", "key_population", "ever_tested",
                            "tested_as", "tb_screening", "entry_point", "strategy", "self_tested", "county"],
                           "value", "VARCHAR") + """)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS records FROM long GROUP BY column_name, value"""

MISSINGNESS_SQL = "WITH " + CLEAN_CTE + """,
long AS (""" + _long_union(["record_id", "result", "gender", "ever_tested", "months_since_test", "key_population",
                            "marital_status", "disabled", "tested_as", "entry_point", "strategy", "tb_screening",
                            "self_tested", "age", "test_month", "test_weekday", "county", "site_code",
                            "facility_name"], "v", "VARCHAR") + """)
SELECT column_name, CAST(count_if(v IS NULL) AS BIGINT) AS missing, count_if(v IS NULL) > 0 AS has_missing
FROM long GROUP BY column_name"""
