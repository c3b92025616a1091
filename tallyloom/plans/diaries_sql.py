"""DuckDB reference SQL for the diary queries."""

from tallyloom.plans.inputs_sql import DIARY_HEADER, VALID_DIARIES

_LABELS_AND_MINUTES = f"""
WITH fields AS (
    SELECT line_no, case_id, unnest((SELECT names[2:] FROM ({DIARY_HEADER}))) AS name, unnest(field_values) AS value
    FROM ({VALID_DIARIES})
), families AS (
    SELECT *, CASE WHEN regexp_matches(name, '^t(01|03|11|1801|1803)') THEN 'primary_needs'
                   WHEN regexp_matches(name, '^t(05|1805)') THEN 'work'
                   WHEN regexp_matches(name, '^t(0[246789]|1[0234568])') THEN 'other' END AS family
    FROM fields
)
SELECT line_no, case_id,
       max(value) FILTER (name = 'telfs') AS status,
       max(value) FILTER (name = 'teage') AS age_in_years,
       if(status BETWEEN 1 AND 3, 'working', 'not working') AS working,
       if(max(value) FILTER (name = 'tesex') = 1, 'male', 'female') AS sex,
       CASE WHEN age_in_years BETWEEN 15 AND 22 THEN 'young'
            WHEN age_in_years BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age,
       sum(if(family = 'primary_needs', value, 0)) AS primary_needs,
       sum(if(family = 'work', value, 0)) AS work,
       sum(if(family = 'other', value, 0)) AS other
FROM families GROUP BY line_no, case_id
"""

_HOURS = "primary_needs / 60 AS primary_needs, work / 60 AS work, other / 60 AS other"

DIARY_HOURS = f"SELECT line_no, case_id, {_HOURS} FROM ({_LABELS_AND_MINUTES})"

DIARY_LABELS = (
    f"SELECT line_no, case_id, working, sex, age FROM ({_LABELS_AND_MINUTES})"
)

DIARY_SUMMARY = f"SELECT line_no, case_id, working, sex, age, {_HOURS} FROM ({_LABELS_AND_MINUTES}) WHERE status <= 4"

# Round in units of six minutes (0.1 hours) so that .5 ties are represented exactly in floating point.
GROUP_MEANS = f"""
SELECT working, sex, age,
       round(sum(primary_needs) / (6 * count(*))) / 10 AS primary_needs,
       round(sum(work) / (6 * count(*))) / 10 AS work,
       round(sum(other) / (6 * count(*))) / 10 AS other,
       row_number() OVER (ORDER BY working, sex, age)::INTEGER AS sort_no
FROM ({_LABELS_AND_MINUTES}) WHERE status <= 4 GROUP BY working, sex, age
"""
