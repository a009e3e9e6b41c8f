"""Small cases at the edges of each job's rule, with rows worked out by hand. All people and files are made up."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import sqrt

import pytest

from hireloom.plans import (
    audits,
    breakdowns,
    conflicts,
    corrections,
    load_steps,
    quality,
    repairs,
    timelines,
)
from hireloom.plans import report_steps as steps
from tests.builders import UPLOADED_AT, as_bytes, write_tables
from tests.comparison import sort_rows, collect_sorted_rows

A, B, C = (f"{folder}/hired_employees.csv" for folder in "abc")


def make_hiring_tables(*posts, **tables):
    """Stored tables whose hires, numbered from 1, have the given date text, department and job."""
    return {
        "departments": [(1, "Sales"), (2, None), (3, "Idle")],
        "jobs": [(1, "Cook"), (2, "Usher"), (3, None), (4, "Guard")],
        "hired_employees": [
            (number, "Ana", *post) for number, post in enumerate(posts, 1)
        ],
        **tables,
    }


def make_delivery(files, uploads=None):
    objects = [
        (key, (uploads or {}).get(key, UPLOADED_AT), as_bytes(text))
        for key, text in files.items()
    ]
    return {"bucket_objects": objects}


def make_may_hires(department, *jobs):
    return [("2021-05-05", department, job) for job in jobs]


YEAR_BOUNDARY_TABLES = make_hiring_tables(
    ("2021-01-01T00:30:00+02:00", 1, 1),
    ("2021-12-31T23:30:00-05:00", 1, 9),
    ("2021-04-01", 2, 2),
    ("2022-01-01", 9, 1),
    ("2021", None, 1),
)
MIXED_FILES = make_delivery(
    {
        "a/jobs.csv": "1,QA\n2,NA\n",
        "b/jobs.csv.csv": "01,x\n3,QA\n,y",
        "c/jobs.csv": b"\xff",
        "job.csv": "",
        "txt": "",
    }
)

# Each job with its tables, the columns to look at (all if none are named), and the rows expected.
EXAMPLES = {
    audits.malformed_fields: (
        make_delivery({A: f'7.0,a,,007, 7\nNA,b,,7.5,{2**63}\n" x",c,,,{-(2**63)}'}),
        "record_no column_name problem raw_text",
        [
            (2, "id", "null_id", None),
            (2, "department_id", "not_integer", "7.5"),
            (2, "job_id", "out_of_range", str(2**63)),
            (3, "id", "not_integer", " x"),
        ],
    ),
    conflicts.repeated_ids: (
        make_delivery(
            {
                A: "1,a\n7,b,,1\n8,c\n9,d",
                B: "007,b,NA,1.0\n8,c \n8,c\n9,d,,x",
                "jobs.csv": "1,a",
            }
        ),
        "id record_count file_count version_count first_object_key first_record_no",
        [(7, 2, 2, 1, A, 2), (8, 3, 2, 2, A, 3)],
    ),
    conflicts.repeated_lookup_labels: (
        make_delivery(
            {
                "jobs.csv": "5,QA\n2,QA\n2,QA\n3,qa\n4,QA \n6,\n7,NA\nx,qa",
                "departments.csv": "1,qa",
            }
        ),
        "",
        [("jobs", "QA", 3, 2, 5)],
    ),
    audits.raw_column_profile: (
        make_delivery({"jobs.csv": '7,😀é\n7.0,NA\nx\n"7",a'}),
        "table_name column_name record_count null_count malformed_count distinct_count max_length",
        [
            ("jobs", "id", 4, 0, 1, 3, 3),
            ("jobs", "title", 4, 2, 0, 2, 2),
            *(("departments", name, 0, 0, 0, 0, None) for name in ("id", "name")),
            *(
                ("hired_employees", name, 0, 0, 0, 0, None)
                for name in "id name datetime department_id job_id".split()
            ),
        ],
    ),
    audits.reload_changes: (
        make_hiring_tables(
            (None, 1, None), ("2021-01-01", 1, 1), (None, 1, 1), departments=[], jobs=[]
        )
        | make_delivery({A: "1,Ana,NA,1\n2,Ana,2021-01-01T00:00:00,1,2\n4,Bo"}),
        "id change_type changed_columns",
        [(2, "changed", "datetime,job_id"), (3, "removed", None), (4, "added", None)],
    ),
    audits.misnamed_files: (
        make_delivery(
            {"a/Jobs (2).CSV": "", "a/job.csv": "", "a/jobs.csv": "", "a/notes.csv": ""}
        ),
        "",
        [("a/Jobs (2).CSV", "jobs", "a/jobs.csv"), ("a/job.csv", "jobs", "a/jobs.csv")],
    ),
    conflicts.blocking_files: (
        make_delivery({A: "1\n2", B: "2\n1\n3", C: "3\n4\n4"}),
        "",
        [(B, 1, A, 2, "hired_employees id 1")],
    ),
    audits.delivery_scorecard: (
        MIXED_FILES,
        "folder loaded_files rejected_files unreadable_files unknown_table_files rows_read rows_lost",
        [
            ("", 0, 0, 0, 1, 0, 0),
            ("a/", 1, 0, 0, 0, 2, 0),
            ("b/", 0, 1, 0, 0, 3, 3),
            ("c/", 0, 0, 1, 0, 0, 0),
        ],
    ),
    audits.quarter_completeness: (
        make_delivery(
            {A: "1,a,2021-01-01", B: "2,b,2021-03-31", C: "3,c,2021-02-02\n4,d,soon"},
            {
                A: datetime(2021, 3, 31, 23, 59),
                B: datetime(2021, 4, 30),
                C: datetime(2021, 5, 1),
            },
        ),
        "",
        [(2021, 1, 3, 1, 2, 3, datetime(2021, 5, 1))],
    ),
    repairs.lost_corrections: (
        make_delivery(
            {A: "1\n2,b\n3,c", B: "1\n2,B,,,5", C: "3,C"},
            {B: datetime(2022, 1, 1), C: datetime(2020, 1, 1)},
        ),
        "",
        [(2, A, B, 2, "name,job_id")],
    ),
    corrections.quarter_report_as_of: (
        make_hiring_tables(
            *make_may_hires(1, 1, 1),
            hire_feed=[
                (
                    1,
                    datetime(2021, 12, 31, 23, 59, 59),
                    None,
                    1,
                    "Ana",
                    "2021-12-01",
                    1,
                    1,
                ),
                (2, datetime(2022, 1, 1), None, 2, "Ana", "2021-01-01", 1, 1),
            ],
        ),
        "",
        [("Sales", "Cook", 0, 1, 0, 1)],
    ),
    quality.orphan_references: (
        make_hiring_tables(
            ("soon", 9, 9), ("2021-12-31", 9, None), ("2022-01-01", 9, 1)
        ),
        "",
        [("department_id", 9, 3, 1, 1), ("job_id", 9, 1, 0, 1)],
    ),
    quality.zone_sensitive_hires: (
        make_hiring_tables(
            ("2021-04-01T01:59:00+02:00", 1, 1),
            ("2021-04-01T02:00:00+02:00", 1, 1),
            ("2021-12-31T19:00:00-05:00", None, None),
        ),
        "id utc_time year_changes",
        [(1, datetime(2021, 3, 31, 23, 59), False), (3, datetime(2022, 1, 1), True)],
    ),
    quality.idle_departments_and_jobs: (
        make_hiring_tables(
            ("2021-01-01", 1, 9),
            *make_may_hires(9, 1, 2),
            ("2020-12-31", 2, 3),
            ("2019-01-01", 2, 1),
            ("2022-01-01", 2, 1),
        ),
        "",
        [
            ("departments", 2, None, datetime(2020, 12, 31), datetime(2022, 1, 1)),
            ("departments", 3, "Idle", None, None),
            ("jobs", 3, None, datetime(2020, 12, 31), None),
            ("jobs", 4, "Guard", None, None),
        ],
    ),
    breakdowns.hiring_rollup: (
        make_hiring_tables(
            ("2021-03-31", 2, 3), ("2021-04-01", 2, 1), ("2021-04-01", 2, 9)
        ),
        "grain hire_year department job q1 q2 total_hired",
        [
            ("job", 2021, None, None, 1, 0, 1),
            ("job", 2021, None, "Cook", 0, 1, 1),
            ("department", 2021, None, None, 1, 1, 2),
            ("year", 2021, None, None, 1, 1, 2),
            ("all", None, None, None, 1, 1, 2),
        ],
    ),
    breakdowns.jobs_above_department_mean: (
        make_hiring_tables(
            *make_may_hires(1, 1, 2, 2, 3, 3, 3, 9), *make_may_hires(2, 1, 2)
        ),
        "department_id job_id total_hired mean_hired",
        [(1, 3, 3, 2.0)],
    ),
    breakdowns.top_jobs_per_department: (
        make_hiring_tables(*make_may_hires(1, 4, 4, 3, 2, 1, 9)),
        "job_rank job_id hires hire_share",
        [(1, 4, 2, 0.4), (2, 1, 1, 0.2), (3, 2, 1, 0.2)],
    ),
    breakdowns.similar_departments: (
        make_hiring_tables(
            *make_may_hires(1, 1, 1, 1, 2, 2, 2, 2, 9),
            (None, 2, 1),
            *make_may_hires(3, 4, 9),
        ),
        "",
        [(1, 2, 1, 0.6)],
    ),
    timelines.above_mean_streaks: (
        make_hiring_tables(
            *(
                (day, unit, 9)
                for day in ("2020-12-31", "2021-01-01", "2021-07-01")
                for unit in (1, 1, 2)
            )
        ),
        "department_id hire_year hire_quarter total_hired mean_hired streak",
        [(1, 2020, 4, 2, 1.5, 1), (1, 2021, 1, 2, 1.5, 2), (1, 2021, 3, 2, 1.5, 1)],
    ),
    timelines.quarterly_hiring_growth: (
        make_hiring_tables(
            *(
                (day, 1, None)
                for day in ("2020-01-01", "2020-03-31", "2020-12-31", "2021-01-01")
            )
        ),
        "hire_year hire_quarter hires previous_quarter_hires previous_year_hires yearly_growth",
        [(2020, 1, 2, 0, 0, None), (2020, 4, 1, 0, 0, None), (2021, 1, 1, 1, 2, -0.5)],
    ),
    timelines.daily_running_hires: (
        make_hiring_tables(
            *((day, 1, None) for day in ("2020-12-31", "2021-01-27", "2021-01-28"))
        ),
        "hire_day year_to_date trailing_28_days",
        [
            (date(2020, 12, 31), 1, 1),
            (date(2021, 1, 27), 1, 2),
            (date(2021, 1, 28), 2, 2),
        ],
    ),
    timelines.hiring_spike_days: (
        make_hiring_tables(*[("2020-02-29", 1, None)] * 3, *make_may_hires(2, 1, 1)),
        "department_id hire_day hires daily_mean z_score",
        [(1, date(2020, 2, 29), 3, 3 / 366, sqrt(365))],
    ),
    timelines.hiring_waves: (
        make_hiring_tables(
            *(
                (day, 1, 1)
                for day in (
                    "2020-12-25",
                    "2021-01-08T23:59:59",
                    "2021-01-08",
                    "2021-01-23",
                )
            )
        ),
        "first_day last_day hires",
        [
            (date(2020, 12, 25), date(2021, 1, 8), 3),
            (date(2021, 1, 23), date(2021, 1, 23), 1),
        ],
    ),
    steps.hires_of_year: (YEAR_BOUNDARY_TABLES, "id", [(1,), (2,), (3,)]),
    steps.hire_years: (
        YEAR_BOUNDARY_TABLES,
        "id hire_year",
        [(1, 2021), (2, 2021), (3, 2021), (4, 2022), (5, None)],
    ),
    steps.hire_quarters: (
        YEAR_BOUNDARY_TABLES,
        "id hire_quarter",
        [(1, 1), (2, 4), (3, 2), (4, 1), (5, None)],
    ),
    steps.hire_quarter_flags: (
        YEAR_BOUNDARY_TABLES,
        "id q1 q4",
        [(1, 1, 0), (2, 0, 1), (3, 0, 0), (4, 1, 0), (5, 0, 0)],
    ),
    steps.hires_with_department: (
        YEAR_BOUNDARY_TABLES,
        "id department",
        [(1, "Sales"), (2, "Sales"), (3, None)],
    ),
    steps.hires_with_department_and_job: (
        YEAR_BOUNDARY_TABLES,
        "id department job",
        [(1, "Sales", "Cook"), (3, None, "Usher")],
    ),
    steps.hires_per_department: (
        YEAR_BOUNDARY_TABLES,
        "department_id total_hired",
        [(1, 2), (2, 1)],
    ),
    steps.mean_hires_per_department: (YEAR_BOUNDARY_TABLES, "mean_hired", [(1.5,)]),
    steps.departments_beside_mean: (
        YEAR_BOUNDARY_TABLES,
        "department_id mean_hired",
        [(1, 1.5), (2, 1.5)],
    ),
    steps.totals_above_mean: (
        make_hiring_tables(
            *make_may_hires(1, 1, 1, 1), *make_may_hires(2, 1, 1), *make_may_hires(3, 1)
        ),
        "department_id",
        [(1,)],
    ),
    load_steps.object_stems: (
        MIXED_FILES,
        "is_csv stem",
        [(False, None), (True, "job"), *[(True, "jobs")] * 3],
    ),
    load_steps.list_csv_files: (MIXED_FILES, "size_bytes", [(10,), (12,), (1,), (0,)]),
    load_steps.route_csv_files: (
        MIXED_FILES,
        "table_name",
        [(None,), *[("jobs",)] * 3],
    ),
    load_steps.file_readability: (
        MIXED_FILES,
        "file_fault record_count",
        [(None, 2), (None, 3), ("invalid_utf8", 0), ("unknown_table", 0)],
    ),
    load_steps.records_per_table: (MIXED_FILES, "", [("jobs", 2, 5)]),
    load_steps.file_fields: (
        make_delivery(
            {A: '1,"a,b",soon', "jobs.csv": "2,Cook", "departments.csv": "3,Sales"}
        ),
        "id_text name_text title_text datetime_text",
        [
            ("1", "a,b", None, "soon"),
            ("2", None, "Cook", None),
            ("3", "Sales", None, None),
        ],
    ),
    load_steps.null_marker_usage: (
        MIXED_FILES,
        "",
        [("jobs", 1, "", 1), ("jobs", 2, "NA", 1)],
    ),
    load_steps.typed_records: (
        MIXED_FILES,
        "id fault",
        [*((n, None) for n in (1, 1, 2, 3)), (None, "null_id")],
    ),
    load_steps.primary_key_violations: (
        MIXED_FILES,
        "record_no violation",
        [(1, "repeated_id"), (3, "null_id")],
    ),
    load_steps.unique_label_violations: (
        MIXED_FILES,
        "object_key record_no",
        [("b/jobs.csv.csv", 2)],
    ),
    load_steps.batch_outcomes: (
        MIXED_FILES,
        "object_key kept",
        [("a/jobs.csv", True), ("b/jobs.csv.csv", False)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Runs the selected examples side by side. One alone would leave most cores idle."""
    folder = tmp_path_factory.mktemp("examples")

    def run(job):
        tables, columns, _ = EXAMPLES[job]
        return collect_sorted_rows(
            job(spark, write_tables(folder / job.__name__, **tables)), *columns.split()
        )

    selected = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run, job) for job in selected}


@pytest.mark.parametrize("job", EXAMPLES)
def test_a_job_gives_the_rows_worked_out_by_hand(results, job):
    assert results[job].result() == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sort_rows(EXAMPLES[job][2])
    ]
