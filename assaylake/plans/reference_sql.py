"""Reference SQL (DuckDB dialect) stating what the exactly-defined jobs return.

Each constant is named after the table it computes and is run against views named like
the input tables. The test suite compares every job with its statement; jobs whose
output is approximate, learned or time-dependent have none.
"""

from __future__ import annotations
from assaylake.plans.exposure import PK_EXPOSURE_BY_DOSE_GROUP, PK_PARAMETERS

# White space as trimmed by the jobs: RE2 \s, vertical tab, Unicode separators (no-break
# space included) and the other characters Python's str.strip removes.
_WS = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _label(col: str) -> str:
    return f"nullif(lower({_trim(col)}), '')"


def _blank(col: str) -> str:
    return f"({col} IS NULL OR {_trim(col)} = '')"


def _cal_date(col: str) -> str:
    """The calendar date named by M/D/YYYY, M/D/YY (20YY) or YYYY-MM-DD text, else NULL."""
    mdy = (
        "lpad(split_part({c}, '/', 1), 2, '0') || '-' || lpad(split_part({c}, '/', 2), 2, '0')"
    ).format(c=col)
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime(split_part({col}, '/', 3) || '-' || {mdy}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') "
        f"THEN try_strptime('20' || split_part({col}, '/', 3) || '-' || {mdy}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END)"
    )


_PK_STATS = """count(*)::BIGINT AS n_observations,
       avg(concentration_ug_ml) AS mean_concentration,
       stddev_samp(concentration_ug_ml) AS std_concentration,
       min(concentration_ug_ml) AS min_concentration,
       max(concentration_ug_ml) AS max_concentration"""

PK_SUMMARY = f"""
SELECT protein_id, tissue, timepoint, {_PK_STATS}, 48::INTEGER AS run_id
FROM in_vivo_measurements WHERE run_id = 48
GROUP BY protein_id, tissue, timepoint
"""

PROTEIN_STUDY_STATS = """
SELECT protein_id, count(DISTINCT mouse_id)::BIGINT AS n_mice_tested,
       count(DISTINCT tissue)::BIGINT AS n_tissues_tested,
       avg(concentration_ug_ml) AS overall_mean_conc
FROM in_vivo_measurements WHERE run_id = 48 GROUP BY protein_id
"""


def _master(run_filter_records: str, run_filter_meas: str, run_key: bool) -> str:
    join_run = " AND i.run_id = m.run_id" if run_key else ""
    join_run_s = " AND i.run_id = s.run_id" if run_key else ""
    group_run = ", run_id" if run_key else ""
    return f"""
WITH r AS (SELECT * FROM protein_records WHERE {run_filter_records}),
i AS (SELECT protein_id, sequence, molecular_weight_da, theoretical_pi, structure_type, target, assay_notes, run_id FROM r),
m AS (SELECT protein_id, run_id, developability_metrics.aggregation_score AS agg_score,
             developability_metrics.stability_score AS stab_score,
             developability_metrics.expression_level_mg_L AS expression_level
      FROM r WHERE developability_metrics IS NOT NULL),
s AS (SELECT protein_id{group_run}, count(DISTINCT mouse_id)::BIGINT AS n_mice_tested,
             count(DISTINCT tissue)::BIGINT AS n_tissues_tested, avg(concentration_ug_ml) AS overall_mean_conc
      FROM in_vivo_measurements WHERE {run_filter_meas} GROUP BY protein_id{group_run})
SELECT i.protein_id, i.sequence, i.molecular_weight_da, i.theoretical_pi, i.structure_type, i.target, i.assay_notes,
       m.agg_score, m.stab_score, m.expression_level, s.n_mice_tested, s.n_tissues_tested, s.overall_mean_conc,
       i.run_id::INTEGER AS run_id
FROM i LEFT JOIN m ON i.protein_id = m.protein_id{join_run}
       LEFT JOIN s ON i.protein_id = s.protein_id{join_run_s}
"""


PROTEIN_MASTER = _master("run_id = 48", "run_id = 48", False)
PROTEIN_MASTER_ALL_RUNS = _master("TRUE", "TRUE", True)


def _exposure(median_accuracy_note: str = "") -> str:
    return """
SELECT tissue, payload, count(DISTINCT protein_id)::BIGINT AS n_proteins, count(DISTINCT mouse_id)::BIGINT AS n_mice,
       avg(concentration_ug_ml) AS mean_concentration,
       quantile_disc(concentration_ug_ml, 0.5) AS median_concentration, 48::INTEGER AS run_id
FROM in_vivo_measurements WHERE run_id = 48 GROUP BY tissue, payload
"""


TISSUE_EXPOSURE_SUMMARY = _exposure()
TISSUE_EXPOSURE_EXACT = _exposure()

PK_SUMMARY_ALL_RUNS = f"""
SELECT run_id, protein_id, tissue, timepoint, {_PK_STATS}
FROM in_vivo_measurements GROUP BY run_id, protein_id, tissue, timepoint
"""

INCREMENTAL_PK_SUMMARY = PK_SUMMARY_ALL_RUNS

BUILD_MARTS = f"""
SELECT 'pk_summary' AS table_name, count(*)::BIGINT AS n_rows FROM ({PK_SUMMARY})
UNION ALL SELECT 'protein_master', count(*)::BIGINT FROM ({PROTEIN_MASTER})
UNION ALL SELECT 'tissue_exposure_summary', count(*)::BIGINT FROM ({TISSUE_EXPOSURE_SUMMARY})
"""

PK_SUMMARY_CORRECTED = f"""
SELECT run_id, protein_id, tissue, timepoint, {_PK_STATS}
FROM (SELECT * FROM in_vivo_measurements QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY recorded_at DESC) = 1)
GROUP BY run_id, protein_id, tissue, timepoint
"""

TYPE_CHECKS = f"""
SELECT 'in_vivo_measurements' AS table_name, 'date' AS column_name, run_id,
       count(*) FILTER (WHERE NOT {_blank('date')})::BIGINT AS n_checked,
       count(*) FILTER (WHERE NOT {_blank('date')} AND {_cal_date('date')} IS NULL)::BIGINT AS n_failed
FROM in_vivo_measurements GROUP BY run_id
UNION ALL
SELECT 'binding_assays', 'experiment_date', run_id,
       count(*) FILTER (WHERE NOT {_blank('experiment_date')})::BIGINT,
       count(*) FILTER (WHERE NOT {_blank('experiment_date')} AND {_cal_date('experiment_date')} IS NULL)::BIGINT
FROM binding_assays GROUP BY run_id
"""

_MEAS_RULES = {
    "concentration_invalid": "isnan(concentration_ug_ml) OR concentration_ug_ml < 0",
    "concentration_missing": "concentration_ug_ml IS NULL",
    "timepoint_invalid": "timepoint IS NULL OR timepoint < 0",
    "tissue_missing": _blank("tissue"),
    "molecule_mismatch": "molecule IS DISTINCT FROM (CASE WHEN payload IS NULL THEN protein_id ELSE protein_id || '-' || payload END)",
}
_BIND_RULES = {
    "affinity_invalid": "isnan(affinity) OR isinf(affinity) OR affinity <= 0",
    "affinity_missing": "affinity IS NULL",
}
_REC_RULES = {
    "metrics_missing": "developability_metrics IS NULL",
    "protein_id_missing": "protein_id IS NULL",
}


def _rule_counts(table: str, rules: dict[str, str], extra: str = "") -> str:
    parts = []
    for name, rule in rules.items():
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS check_name, run_id, "
            f"count(*) FILTER (WHERE coalesce({rule}, FALSE))::BIGINT AS n_failed FROM {table} GROUP BY run_id"
        )
    return "\nUNION ALL\n".join(parts)


VALUE_CHECKS = "\nUNION ALL\n".join(
    [
        _rule_counts("in_vivo_measurements", _MEAS_RULES),
        _rule_counts("binding_assays", _BIND_RULES),
        _rule_counts("protein_records", _REC_RULES),
    ]
)

_REGISTERED = "(SELECT DISTINCT protein_id FROM protein_records WHERE protein_id IS NOT NULL)"


def _fk_rules(table: str) -> dict[str, str]:
    return {
        "protein_fk": f"protein_id IS NULL OR protein_id NOT IN {_REGISTERED}",
        "run_fk": "run_id NOT IN (SELECT run_id FROM assay_runs)",
    }


RUN_DATA_CHECKS = f"""
SELECT run_id, table_name, check_name, n_failed FROM (
{_rule_counts('in_vivo_measurements', {**_MEAS_RULES, 'date_type': f"NOT {_blank('date')} AND {_cal_date('date')} IS NULL", **_fk_rules('in_vivo_measurements')})}
UNION ALL
{_rule_counts('binding_assays', {**_BIND_RULES, 'experiment_date_type': f"NOT {_blank('experiment_date')} AND {_cal_date('experiment_date')} IS NULL", **_fk_rules('binding_assays')})}
UNION ALL
{_rule_counts('protein_records', _REC_RULES)})
"""

ORPHAN_MEASUREMENTS = f"""
SELECT protein_id, count(*)::BIGINT AS n_rows, count(DISTINCT run_id)::BIGINT AS n_runs, min(recorded_at) AS first_recorded_at
FROM in_vivo_measurements WHERE protein_id IS NULL OR protein_id NOT IN {_REGISTERED}
GROUP BY protein_id
"""

ORPHAN_BINDINGS = f"""
SELECT protein_id, count(*)::BIGINT AS n_rows, count(DISTINCT file_name)::BIGINT AS n_files
FROM binding_assays WHERE protein_id IS NULL OR protein_id NOT IN {_REGISTERED}
GROUP BY protein_id
"""

UNTESTED_PROTEINS = """
SELECT protein_id, min(run_id) AS first_run_id, count(*)::BIGINT AS n_records
FROM protein_records
WHERE protein_id IS NOT NULL
  AND protein_id NOT IN (SELECT protein_id FROM in_vivo_measurements WHERE protein_id IS NOT NULL)
GROUP BY protein_id
"""

DUPLICATE_PROTEIN_KEYS = """
SELECT run_id, protein_id, count(*)::BIGINT AS n_rows, count(DISTINCT doc_name)::BIGINT AS n_docs,
       count(DISTINCT {'s': sequence, 'w': molecular_weight_da, 'p': theoretical_pi, 't': structure_type,
                       'g': target, 'm': developability_metrics, 'n': assay_notes})::BIGINT AS n_versions
FROM protein_records WHERE protein_id IS NOT NULL
GROUP BY run_id, protein_id HAVING count(*) >= 2
"""

RUN_LEDGER_AUDIT = """
WITH c AS (
  SELECT run_id, sum(a)::BIGINT AS n_protein_records, sum(b)::BIGINT AS n_binding_rows, sum(m)::BIGINT AS n_measurements FROM (
    SELECT run_id, 1 AS a, 0 AS b, 0 AS m FROM protein_records
    UNION ALL SELECT run_id, 0, 1, 0 FROM binding_assays
    UNION ALL SELECT run_id, 0, 0, 1 FROM in_vivo_measurements) GROUP BY run_id),
l AS (SELECT run_id, start_date_time,
             coalesce(start_date_time < lag(start_date_time) OVER (ORDER BY run_id), FALSE) AS started_before_previous
      FROM assay_runs)
SELECT coalesce(l.run_id, c.run_id) AS run_id, l.run_id IS NOT NULL AS registered, l.start_date_time,
       coalesce(c.n_protein_records, 0)::BIGINT AS n_protein_records, coalesce(c.n_binding_rows, 0)::BIGINT AS n_binding_rows,
       coalesce(c.n_measurements, 0)::BIGINT AS n_measurements, l.started_before_previous
FROM l FULL OUTER JOIN c ON l.run_id = c.run_id
"""

QUARANTINE_BAD_MEASUREMENTS = f"""
SELECT obs_id, recorded_at, run_id, reason FROM (
  SELECT obs_id, recorded_at, run_id, CASE
    WHEN run_id NOT IN (SELECT run_id FROM assay_runs) THEN 'unknown_run'
    WHEN protein_id IS NULL OR protein_id NOT IN {_REGISTERED} THEN 'unknown_protein'
    WHEN concentration_ug_ml IS NULL OR isnan(concentration_ug_ml) OR concentration_ug_ml < 0 THEN 'bad_concentration'
    WHEN timepoint IS NULL OR timepoint < 0 THEN 'bad_timepoint'
    WHEN {_cal_date('date')} IS NULL THEN 'bad_date'
    WHEN {_blank('tissue')} THEN 'missing_tissue' END AS reason
  FROM in_vivo_measurements) WHERE reason IS NOT NULL
"""

MART_RECONCILIATION = """
WITH n AS (SELECT run_id, count(*)::BIGINT AS n_measurements FROM in_vivo_measurements GROUP BY run_id),
pk AS (SELECT run_id, sum(c)::BIGINT AS pk_total, count(*)::BIGINT AS pk_groups FROM
        (SELECT run_id, count(*) AS c FROM in_vivo_measurements GROUP BY run_id, protein_id, tissue, timepoint) GROUP BY run_id),
ex AS (SELECT run_id, count(*)::BIGINT AS exposure_groups FROM
        (SELECT DISTINCT run_id, tissue, payload FROM in_vivo_measurements) GROUP BY run_id)
SELECT n.run_id, n.n_measurements, pk.pk_total, pk.pk_groups, ex.exposure_groups, pk.pk_total = n.n_measurements AS balanced
FROM n JOIN pk USING (run_id) JOIN ex USING (run_id)
"""

TOP_PROTEINS_BY_MEASUREMENTS = """
SELECT (row_number() OVER (ORDER BY n_rows DESC, protein_id ASC))::INTEGER AS rank, protein_id, n_rows,
       n_rows / (SELECT count(*) FROM in_vivo_measurements) AS share
FROM (SELECT protein_id, count(*)::BIGINT AS n_rows FROM in_vivo_measurements WHERE protein_id IS NOT NULL GROUP BY protein_id)
ORDER BY n_rows DESC, protein_id ASC LIMIT 10
"""

_LATEST_MEAS = """(SELECT * FROM in_vivo_measurements
   QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY recorded_at DESC) = 1)"""

TOP_EXPOSURE_PER_TISSUE = f"""
SELECT tissue_norm, rank::INTEGER AS rank, protein_id, n_valid, mean_concentration FROM (
  SELECT tissue_norm, protein_id, n_valid, mean_concentration,
         row_number() OVER (PARTITION BY tissue_norm ORDER BY mean_concentration DESC, protein_id ASC) AS rank
  FROM (SELECT {_label('tissue')} AS tissue_norm, protein_id,
               count(*) FILTER (WHERE concentration_ug_ml >= 0 AND NOT isnan(concentration_ug_ml))::BIGINT AS n_valid,
               avg(concentration_ug_ml) FILTER (WHERE concentration_ug_ml >= 0 AND NOT isnan(concentration_ug_ml)) AS mean_concentration
        FROM {_LATEST_MEAS} WHERE protein_id IS NOT NULL AND {_label('tissue')} IS NOT NULL
        GROUP BY 1, 2) WHERE n_valid >= 10)
WHERE rank <= 5
"""

EXPOSURE_TIMECOURSE = f"""
SELECT {_label('tissue')} AS tissue_norm, payload, timepoint, count(*)::BIGINT AS n_observations,
       count(*) FILTER (WHERE concentration_ug_ml >= 0 AND NOT isnan(concentration_ug_ml))::BIGINT AS n_valid,
       avg(concentration_ug_ml) FILTER (WHERE concentration_ug_ml >= 0 AND NOT isnan(concentration_ug_ml)) AS mean_concentration,
       quantile_disc(concentration_ug_ml, 0.5) FILTER (WHERE concentration_ug_ml >= 0 AND NOT isnan(concentration_ug_ml)) AS median_concentration
FROM {_LATEST_MEAS} WHERE timepoint >= 0
GROUP BY 1, 2, 3
"""

MOUSE_STUDY_SUMMARY = f"""
SELECT mouse_id, count(*)::BIGINT AS n_observations, count(DISTINCT protein_id)::BIGINT AS n_proteins,
       count(DISTINCT {_label('tissue')})::BIGINT AS n_tissues, count(DISTINCT run_id)::BIGINT AS n_runs,
       min({_cal_date('date')}) AS first_sample_date, max({_cal_date('date')}) AS last_sample_date
FROM {_LATEST_MEAS} WHERE mouse_id IS NOT NULL GROUP BY mouse_id
"""

LATE_ARRIVALS = f"""
SELECT run_id, count(*)::BIGINT AS n_rows, count(d)::BIGINT AS n_dated,
       count(*) FILTER (WHERE d > 14)::BIGINT AS n_late, max(d)::INTEGER AS max_delay_days
FROM (SELECT run_id, (recorded_at::DATE - {_cal_date('date')}) AS d FROM in_vivo_measurements)
GROUP BY run_id
"""

_DISTINCT_BINDINGS = "(SELECT DISTINCT * FROM binding_assays)"

BINDING_SUMMARY_BY_PROTEIN = f"""
SELECT protein_id, count(*)::BIGINT AS n_experiments,
       count(*) FILTER (WHERE affinity > 5.0 AND NOT isnan(affinity))::BIGINT AS n_above_threshold,
       avg(affinity) AS mean_affinity, min(affinity) AS min_affinity, max(affinity) AS max_affinity,
       avg(association_rate) AS mean_association_rate, avg(disassociation_rate) AS mean_disassociation_rate
FROM {_DISTINCT_BINDINGS} GROUP BY protein_id
"""

BATCH_AFFINITY_SUMMARY = f"""
SELECT batch, {_label('buffer_conditions')} AS buffer_norm, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE NOT isnan(affinity) AND NOT isinf(affinity))::BIGINT AS n_valid,
       count(*) FILTER (WHERE NOT isnan(affinity) AND NOT isinf(affinity) AND affinity <= 5.0)::BIGINT AS n_at_or_below,
       quantile_disc(affinity, 0.5) FILTER (WHERE NOT isnan(affinity) AND NOT isinf(affinity)) AS median_affinity
FROM {_DISTINCT_BINDINGS} GROUP BY 1, 2
"""

_LATEST_RECORDS = """(SELECT * FROM protein_records WHERE protein_id IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY protein_id ORDER BY run_id DESC, doc_name DESC, position DESC) = 1)"""

PROTEIN_BINDING_PROFILE = f"""
WITH m AS (SELECT protein_id, count(DISTINCT mouse_id)::BIGINT AS n_mice_tested, avg(concentration_ug_ml) AS overall_mean_conc
           FROM in_vivo_measurements GROUP BY protein_id),
b AS (SELECT protein_id, count(*)::BIGINT AS n_bindings,
             count(*) FILTER (WHERE affinity > 5.0 AND NOT isnan(affinity))::BIGINT AS n_strong_bindings
      FROM {_DISTINCT_BINDINGS} GROUP BY protein_id)
SELECT r.protein_id, r.structure_type, r.target, r.developability_metrics.aggregation_score AS agg_score,
       r.developability_metrics.stability_score AS stab_score, r.developability_metrics.expression_level_mg_L AS expression_level,
       coalesce(m.n_mice_tested, 0)::BIGINT AS n_mice_tested, m.overall_mean_conc,
       coalesce(b.n_bindings, 0)::BIGINT AS n_bindings, coalesce(b.n_strong_bindings, 0)::BIGINT AS n_strong_bindings
FROM {_LATEST_RECORDS} r LEFT JOIN m ON r.protein_id = m.protein_id LEFT JOIN b ON r.protein_id = b.protein_id
"""

RUN_TO_RUN_PK_DIFF = """
WITH a AS (SELECT protein_id, tissue, timepoint, count(*)::BIGINT AS n, avg(concentration_ug_ml) AS mean
           FROM in_vivo_measurements WHERE run_id = 47 GROUP BY ALL),
b AS (SELECT protein_id, tissue, timepoint, count(*)::BIGINT AS n, avg(concentration_ug_ml) AS mean
      FROM in_vivo_measurements WHERE run_id = 48 GROUP BY ALL)
SELECT coalesce(a.protein_id, b.protein_id) AS protein_id, CASE WHEN a.n IS NOT NULL THEN a.tissue ELSE b.tissue END AS tissue,
       CASE WHEN a.n IS NOT NULL THEN a.timepoint ELSE b.timepoint END AS timepoint,
       a.n AS n_a, a.mean AS mean_a, b.n AS n_b, b.mean AS mean_b,
       CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed'
            WHEN a.n <> b.n THEN 'changed'
            WHEN a.mean IS NULL AND b.mean IS NULL THEN 'unchanged'
            WHEN a.mean IS NULL OR b.mean IS NULL THEN 'changed'
            WHEN isnan(a.mean) AND isnan(b.mean) THEN 'unchanged'
            WHEN isnan(a.mean) OR isnan(b.mean) THEN 'changed'
            WHEN a.mean = b.mean THEN 'unchanged'
            WHEN abs(a.mean - b.mean) > 1e-9 * greatest(abs(a.mean), abs(b.mean)) THEN 'changed'
            ELSE 'unchanged' END AS status
FROM a FULL OUTER JOIN b ON a.protein_id IS NOT DISTINCT FROM b.protein_id
  AND a.tissue IS NOT DISTINCT FROM b.tissue AND a.timepoint IS NOT DISTINCT FROM b.timepoint
"""

DEDUPE_MEASUREMENTS = "SELECT DISTINCT * FROM in_vivo_measurements"
DEDUPE_BINDINGS = "SELECT DISTINCT * FROM binding_assays"
MEASUREMENT_CORRECTIONS_UPSERT = f"SELECT * FROM {_LATEST_MEAS}"

STANDARDIZE_MEASUREMENTS = f"""
SELECT obs_id, protein_id, mouse_id, {_cal_date('date')} AS sample_date, {_label('tissue')} AS tissue_norm,
       nullif({_trim('payload')}, '') AS payload_norm, CASE WHEN timepoint >= 0 THEN timepoint END AS timepoint_h,
       CASE WHEN concentration_ug_ml >= 0 AND NOT isnan(concentration_ug_ml) THEN concentration_ug_ml END AS concentration,
       run_id, recorded_at
FROM in_vivo_measurements
"""

STANDARDIZE_BINDINGS = f"""
SELECT run_id, file_name, line_no, protein_id, {_cal_date('experiment_date')} AS experiment_day,
       association_rate, disassociation_rate,
       CASE WHEN isnan(affinity) OR isinf(affinity) THEN NULL ELSE affinity END AS affinity,
       experiment_temp, {_label('buffer_conditions')} AS buffer_norm, batch
FROM binding_assays
"""

LATEST_PROTEIN_VERSION = f"""
SELECT protein_id, sequence, molecular_weight_da, theoretical_pi, structure_type, target,
       developability_metrics.aggregation_score AS aggregation_score, developability_metrics.stability_score AS stability_score,
       developability_metrics.expression_level_mg_L AS expression_level_mg_L, assay_notes, run_id, doc_name, position
FROM {_LATEST_RECORDS}
"""

CURRENT_PROTEIN_MASTER = f"""
SELECT r.protein_id, r.sequence, r.molecular_weight_da, r.theoretical_pi, r.structure_type, r.target, r.assay_notes,
       r.aggregation_score AS agg_score, r.stability_score AS stab_score, r.expression_level_mg_L AS expression_level,
       s.n_mice_tested, s.n_tissues_tested, s.overall_mean_conc, l.last_run_id
FROM ({LATEST_PROTEIN_VERSION}) r
LEFT JOIN (SELECT protein_id, count(DISTINCT mouse_id) AS n_mice_tested, count(DISTINCT tissue) AS n_tissues_tested,
                  avg(concentration_ug_ml) AS overall_mean_conc FROM {_LATEST_MEAS} GROUP BY protein_id) s USING (protein_id)
LEFT JOIN (SELECT protein_id, max(run_id) AS last_run_id
           FROM (SELECT protein_id, run_id FROM protein_records UNION ALL SELECT protein_id, run_id FROM in_vivo_measurements)
           GROUP BY protein_id) l USING (protein_id)
"""

PROTEIN_VERSION_HISTORY = """
WITH pr AS (SELECT protein_id, run_id, sequence, molecular_weight_da, theoretical_pi, structure_type, target,
                   developability_metrics.aggregation_score AS aggregation_score,
                   developability_metrics.stability_score AS stability_score,
                   developability_metrics.expression_level_mg_L AS expression_level_mg_L
            FROM protein_records WHERE protein_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY protein_id, run_id ORDER BY doc_name DESC, position DESC) = 1),
marked AS (SELECT *, (row(sequence, molecular_weight_da, theoretical_pi, structure_type, target, aggregation_score,
                          stability_score, expression_level_mg_L)
                      IS DISTINCT FROM lag(row(sequence, molecular_weight_da, theoretical_pi, structure_type, target,
                          aggregation_score, stability_score, expression_level_mg_L)) OVER (PARTITION BY protein_id ORDER BY run_id))
                     OR lag(run_id) OVER (PARTITION BY protein_id ORDER BY run_id) IS NULL AS starts
           FROM pr)
SELECT protein_id, run_id AS valid_from_run, lead(run_id) OVER (PARTITION BY protein_id ORDER BY run_id) AS valid_to_run,
       lead(run_id) OVER (PARTITION BY protein_id ORDER BY run_id) IS NULL AS is_current,
       sequence, molecular_weight_da, theoretical_pi, structure_type, target, aggregation_score, stability_score, expression_level_mg_L
FROM marked WHERE starts
"""

SEQUENCE_DUPLICATES = f"""
WITH p AS (SELECT DISTINCT protein_id, nullif(upper(regexp_replace(sequence, '{_WS}+', '', 'g')), '') AS seq
           FROM protein_records WHERE protein_id IS NOT NULL AND sequence IS NOT NULL),
g AS (SELECT seq, min(protein_id) AS group_id, count(*)::BIGINT AS n_proteins FROM p WHERE seq IS NOT NULL
      GROUP BY seq HAVING count(*) >= 2)
SELECT p.protein_id, g.group_id, g.n_proteins, length(g.seq)::INTEGER AS sequence_length FROM p JOIN g ON p.seq = g.seq
"""

CLEAN_BINDING_AFFINITY = "SELECT * FROM binding_assays WHERE affinity > 5.0 AND NOT isnan(affinity)"
CLEAN_MEASUREMENTS_THRESHOLD = (
    "SELECT * FROM in_vivo_measurements WHERE concentration_ug_ml > 5.0 AND NOT isnan(concentration_ug_ml)"
)

LOAD_IN_VIVO_MEASUREMENTS = """
SELECT obs_id, molecule, mouse_id, date, tissue, timepoint, protein_id, payload, concentration_ug_ml,
       49::INTEGER AS run_id, recorded_at
FROM in_vivo_measurements
"""

STAGE_MEASUREMENTS_BY_RUN = """
SELECT obs_id, molecule, mouse_id, date, tissue, timepoint, protein_id, payload, concentration_ug_ml,
       run_id::INTEGER AS run_id, recorded_at
FROM in_vivo_measurements WHERE run_id IN (47, 48)
"""

BINDING_ROW_ORDINAL = """
SELECT file_name, line_no, (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS index
FROM binding_lines WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''
"""

BINDING_HEADER_CHECK = """
WITH f AS (
  SELECT file_name,
         max(CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') END) AS header,
         count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '')::BIGINT AS n_data_rows
  FROM binding_lines GROUP BY file_name),
h AS (SELECT file_name, n_data_rows, string_split(coalesce(header, ''), ',') AS cols FROM f),
r AS (SELECT ['protein_id', 'experiment_date', 'association_rate', 'disassociation_rate', 'affinity',
              'experiment_temp', 'buffer_conditions', 'batch'] AS req)
SELECT file_name, n_data_rows,
       list_sort(list_filter(req, lambda x: NOT list_contains(cols, x))) AS missing_columns,
       list_sort(list_distinct(list_filter(cols, lambda x: NOT list_contains(req, x)))) AS extra_columns,
       CASE WHEN n_data_rows = 0 THEN 'empty'
            WHEN len(list_filter(req, lambda x: NOT list_contains(cols, x))) > 0 THEN 'missing_columns' ELSE 'ok' END AS verdict
FROM h, r
"""

BINDING_AFFINITY_DRIFT = f"""
SELECT protein_id, date_trunc('month', {_cal_date('experiment_date')})::DATE AS experiment_month,
       count(*)::BIGINT AS n_experiments,
       count(*) FILTER (WHERE NOT isnan(affinity) AND NOT isinf(affinity))::BIGINT AS n_valid,
       quantile_disc(affinity, 0.5) FILTER (WHERE NOT isnan(affinity) AND NOT isinf(affinity)) AS median_affinity
FROM {_DISTINCT_BINDINGS} GROUP BY 1, 2
"""

#: Reference statement per job name.
BY_JOB = {
    "incremental_pk_summary": INCREMENTAL_PK_SUMMARY,
    "type_checks": TYPE_CHECKS,
    "value_checks": VALUE_CHECKS,
    "run_data_checks": RUN_DATA_CHECKS,
    "orphan_measurements": ORPHAN_MEASUREMENTS,
    "orphan_bindings": ORPHAN_BINDINGS,
    "untested_proteins": UNTESTED_PROTEINS,
    "duplicate_protein_keys": DUPLICATE_PROTEIN_KEYS,
    "run_ledger_audit": RUN_LEDGER_AUDIT,
    "quarantine_bad_measurements": QUARANTINE_BAD_MEASUREMENTS,
    "mart_reconciliation": MART_RECONCILIATION,
    "top_proteins_by_measurements": TOP_PROTEINS_BY_MEASUREMENTS,
    "top_exposure_per_tissue": TOP_EXPOSURE_PER_TISSUE,
    "exposure_timecourse": EXPOSURE_TIMECOURSE,
    "mouse_study_summary": MOUSE_STUDY_SUMMARY,
    "late_arrivals": LATE_ARRIVALS,
    "binding_summary_by_protein": BINDING_SUMMARY_BY_PROTEIN,
    "batch_affinity_summary": BATCH_AFFINITY_SUMMARY,
    "protein_binding_profile": PROTEIN_BINDING_PROFILE,
    "run_to_run_pk_diff": RUN_TO_RUN_PK_DIFF,
    "dedupe_measurements": DEDUPE_MEASUREMENTS,
    "dedupe_bindings": DEDUPE_BINDINGS,
    "measurement_corrections_upsert": MEASUREMENT_CORRECTIONS_UPSERT,
    "standardize_measurements": STANDARDIZE_MEASUREMENTS,
    "standardize_bindings": STANDARDIZE_BINDINGS,
    "latest_protein_version": LATEST_PROTEIN_VERSION,
    "maintain_protein_master": CURRENT_PROTEIN_MASTER,
    "protein_version_history": PROTEIN_VERSION_HISTORY,
    "sequence_duplicates": SEQUENCE_DUPLICATES,
    "clean_binding_affinity": CLEAN_BINDING_AFFINITY,
    "clean_measurements_threshold": CLEAN_MEASUREMENTS_THRESHOLD,
    "binding_affinity_drift": BINDING_AFFINITY_DRIFT,
    "pk_exposure_by_dose_group": PK_EXPOSURE_BY_DOSE_GROUP,
    "pk_parameters": PK_PARAMETERS,
}
